"""Temporal joins: as-of, nearest-time and time-band joins, and arg-min per key.

Spark has no public as-of join, and a window over the union of both sides
would put each key (for example one busy feed cell) into a single task. These
operators instead turn the small, keyed observation side into *validity
ranges* of epoch microseconds, explode each range into fixed time buckets and
equi-join on (key, bucket). The large probe side is neither sorted nor
exploded: each probe row falls in exactly one bucket, so it meets a handful of
candidate ranges and an exact range condition keeps the right one.

The range side is written once, so Spark knows its size in bytes: it broadcasts
a small one and shuffles both sides on (key, bucket) otherwise, which also
spreads a hot key over its time buckets; adaptive execution splits any
partition that is still skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.runtime import cut_lineage, written

MICROS = 1_000_000


def _bucket(micros: Column, bucket_us: int) -> Column:
    return F.floor(micros / F.lit(float(bucket_us))).cast("long")


def _explode_buckets(ranges: DataFrame, lo: Column, hi: Column, bucket_us: int) -> DataFrame:
    """One row per time bucket that the inclusive range [lo, hi] touches; empty ranges drop."""
    return ranges.where(lo <= hi).withColumn(
        "_bucket", F.explode(F.sequence(_bucket(lo, bucket_us), _bucket(hi, bucket_us)))
    )


def _prepare_right(right: DataFrame, by: Sequence[str], on: str, payload: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Right rows with non-null keys and time, their neighbours' times and the payload struct."""
    keyed = right.where(F.col(on).isNotNull())
    for b in by:
        keyed = keyed.where(F.col(b).isNotNull())
    r = keyed.select(
        *[F.col(b).alias(f"_r_{b}") for b in by],
        F.unix_micros(F.col(on)).alias("_t"),
        *[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)],
        F.struct(F.col(on), *[F.col(p) for p in payload]).alias("_m"),
    )
    w = Window.partitionBy(*[f"_r_{b}" for b in by]).orderBy("_t", *[f"_o{i}" for i in range(len(order))])
    return r.withColumn("_prev", F.lag("_t").over(w)).withColumn("_next", F.lead("_t").over(w))


def _with_clamped_probe(left: DataFrame, right: DataFrame, by: Sequence[str], clamp_low: bool) -> DataFrame:
    """Add each left row's key range [_first, _last] of right times (one small row per key)."""
    summary = right.groupBy(*[f"_r_{b}" for b in by]).agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"))
    cond = [left[b] == summary[f"_r_{b}"] for b in by]
    joined = left.join(summary, cond, "left").drop(*[f"_r_{b}" for b in by])
    probe = F.least(F.col("_lt"), F.col("_last"))
    if clamp_low:
        probe = F.greatest(probe, F.col("_first"))
    # least() and greatest() skip nulls, but a row without a time matches nothing.
    return joined.withColumn("_probe", F.when(F.col("_lt").isNotNull(), probe)).drop("_first", "_last")


def _range_join(
    left: DataFrame,
    ranges: DataFrame,
    by: Sequence[str],
    member: Column,
    bucket_us: int,
    how: str,
    match: str,
) -> DataFrame:
    """Join probes to written, bucketed ranges."""
    left = left.withColumn("_bucket", _bucket(F.col("_probe"), bucket_us))
    side = ranges.select(*[f"_r_{b}" for b in by], "_bucket", "_t", "_prev", "_next", "_m")
    side = side.withColumnRenamed("_bucket", "_r_bucket")
    cond = [left[b] == side[f"_r_{b}"] for b in by] + [left["_bucket"] == side["_r_bucket"], member]
    out = left.join(side, cond, how)
    return out.withColumn(match, F.col("_m")).drop(
        "_m", "_t", "_prev", "_next", "_bucket", "_r_bucket", "_lt", "_probe", *[f"_r_{b}" for b in by]
    )


def nearest_ranges(
    right: DataFrame,
    by: Sequence[str],
    right_on: str,
    payload: Sequence[str],
    tolerance_s: float | None = None,
    tie_order: Sequence[str] = (),
    bucket_s: int = 3600,
) -> DataFrame:
    """The region of each right row in which it is the nearest, exploded to time buckets.

    A right row at t owns the instants closer to it than to its neighbours:
    from just after the midpoint with the previous row (a tie goes to the
    earlier row) to the midpoint with the next row, clipped to t +- tolerance.
    Without a tolerance the first and last rows own only up to their own
    time; match_nearest clamps probes outside a key's span onto it. The ranges
    are written out, so several matches can use them.
    """
    bucket_us = int(bucket_s * MICROS)
    tol = None if tolerance_s is None else int(round(tolerance_s * MICROS))
    r = _prepare_right(right, by, right_on, payload, tie_order)
    slack = F.lit(tol if tol is not None else 0)
    mid_lo = F.shiftright(F.col("_prev") + F.col("_t"), 1)
    mid_hi = F.shiftright(F.col("_t") + F.col("_next"), 1)
    lo = F.when(F.col("_prev").isNull(), F.col("_t") - slack).otherwise(mid_lo)
    hi = F.when(F.col("_next").isNull(), F.col("_t") + slack).otherwise(mid_hi)
    if tol is not None:
        lo = F.greatest(lo, F.col("_t") - slack)
        hi = F.least(hi, F.col("_t") + slack)
    return written(_explode_buckets(r, lo, hi, bucket_us).select(*[f"_r_{b}" for b in by], "_bucket", "_t", "_prev", "_next", "_m"))


def match_nearest(
    left: DataFrame,
    ranges: DataFrame,
    by: Sequence[str],
    left_on: str,
    tolerance_s: float | None = None,
    how: str = "left",
    match: str = "match",
    bucket_s: int = 3600,
) -> DataFrame:
    """Join left rows, also those of a stream, to nearest_ranges of the same tolerance and bucket size."""
    bucket_us = int(bucket_s * MICROS)
    tol = None if tolerance_s is None else int(round(tolerance_s * MICROS))
    slack = F.lit(tol if tol is not None else 0)
    lft = left.withColumn("_lt", F.unix_micros(F.col(left_on)))
    if tol is None:
        lft = _with_clamped_probe(lft, ranges, by, clamp_low=True)
    else:
        lft = lft.withColumn("_probe", F.col("_lt"))
    p = F.col("_probe")
    after_prev = F.when(F.col("_prev").isNull(), p >= F.col("_t") - slack).otherwise(p * 2 > F.col("_prev") + F.col("_t"))
    before_next = F.when(F.col("_next").isNull(), p <= F.col("_t") + slack).otherwise(p * 2 <= F.col("_t") + F.col("_next"))
    member = after_prev & before_next
    if tol is not None:
        member = member & (F.abs(p - F.col("_t")) <= slack)
    return _range_join(lft, ranges, by, member, bucket_us, how, match)


def nearest_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_on: str,
    right_on: str,
    payload: Sequence[str],
    tolerance_s: float | None = None,
    how: str = "left",
    match: str = "match",
    tie_order: Sequence[str] = (),
    bucket_s: int = 3600,
) -> DataFrame:
    """Give each left row the right row of the same key nearest in time.

    The nearest row has the least absolute difference between left_on and
    right_on; on a tie the earlier right row wins. With tolerance_s, a right
    row further away than that (inclusive bound) does not match. The result
    has every left column plus a struct column ``match`` holding right_on and
    the payload columns, null when nothing matches (how='left') or with such
    rows removed (how='inner'). Left rows are never merged or duplicated.

    Right rows should be unique per key and time; tie_order orders duplicates.
    """
    ranges = nearest_ranges(right, by, right_on, payload, tolerance_s, tie_order, bucket_s)
    return match_nearest(left, ranges, by, left_on, tolerance_s, how, match, bucket_s)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_on: str,
    right_on: str,
    payload: Sequence[str],
    tolerance_s: float | None = None,
    how: str = "left",
    match: str = "match",
    tie_order: Sequence[str] = (),
    bucket_s: int = 3600,
) -> DataFrame:
    """Give each left row the latest right row of the same key at or before it.

    An equal time matches. The whole right row is taken (nulls kept, never
    filled from older rows). With tolerance_s the right row may be at most
    that far back. The result is left plus a struct column ``match``.
    """
    bucket_us = int(bucket_s * MICROS)
    tol = None if tolerance_s is None else int(round(tolerance_s * MICROS))
    r = _prepare_right(right, by, right_on, payload, tie_order)

    hi = F.when(F.col("_next").isNull(), F.col("_t")).otherwise(F.col("_next") - 1)
    if tol is not None:
        hi = F.least(hi, F.col("_t") + F.lit(tol))
    ranges = written(_explode_buckets(r, F.col("_t"), hi, bucket_us))

    lft = left.withColumn("_lt", F.unix_micros(F.col(left_on)))
    if tol is None:
        lft = _with_clamped_probe(lft, ranges, by, clamp_low=False)
    else:
        lft = lft.withColumn("_probe", F.col("_lt"))

    p = F.col("_probe")
    member = (p >= F.col("_t")) & (F.col("_next").isNull() | (p < F.col("_next")))
    if tol is not None:
        member = member & (F.col("_lt") - F.col("_t") <= F.lit(tol))
    return _range_join(lft, ranges, by, member, bucket_us, how, match)


def time_band_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_on: str,
    right_on: str,
    payload: Sequence[str],
    before_s: float = 3600,
    after_s: float = 3600,
    bucket_s: int = 3600,
) -> DataFrame:
    """Pair each left row with every right row of its key in [t - before, t + after].

    Bounds are inclusive and exact to the microsecond. Only the small right
    side is exploded into the buckets its band covers; left rows without a
    partner give nothing, and repeated left rows repeat their pairs.
    """
    bucket_us = int(bucket_s * MICROS)
    b_us, a_us = int(round(before_s * MICROS)), int(round(after_s * MICROS))
    keyed = right.where(F.col(right_on).isNotNull())
    for b in by:
        keyed = keyed.where(F.col(b).isNotNull())
    r = keyed.select(
        *[F.col(b).alias(f"_r_{b}") for b in by],
        F.unix_micros(F.col(right_on)).alias("_t"),
        F.col(right_on).alias(f"_r_{right_on}") if right_on in left.columns else F.col(right_on),
        *[F.col(p).alias(f"_r_{p}") if p in left.columns else F.col(p) for p in payload],
    )
    ranges = _explode_buckets(r, F.col("_t") - F.lit(a_us), F.col("_t") + F.lit(b_us), bucket_us)
    side = written(ranges).withColumnRenamed("_bucket", "_r_bucket")
    lft = left.withColumn("_lt", F.unix_micros(F.col(left_on))).withColumn("_bucket", _bucket(F.col("_lt"), bucket_us))
    cond = [lft[b] == side[f"_r_{b}"] for b in by] + [
        lft["_bucket"] == side["_r_bucket"],
        lft["_lt"] >= side["_t"] - F.lit(a_us),
        lft["_lt"] <= side["_t"] + F.lit(b_us),
    ]
    return lft.join(side, cond, "inner").drop("_t", "_lt", "_bucket", "_r_bucket", *[f"_r_{b}" for b in by])


def closest_per_key(candidates: DataFrame, key: Sequence[str], gap: str, order: str, keep: Sequence[str]) -> DataFrame:
    """Arg-min per key: the whole candidate row with the least |gap|, then the least order.

    A min over a struct, so Spark combines candidates map-side before the
    shuffle on the key.
    """
    best = F.min(F.struct(F.abs(F.col(gap)).alias("_g"), F.col(order).alias("_o"), *[F.col(c) for c in keep])).alias("_b")
    return candidates.groupBy(*key).agg(best).select(*key, *[F.col("_b")[c].alias(c) for c in keep])


def series_blocks(rows: DataFrame, by: Sequence[str], order: Sequence[str], before: int, block_rows: int = 100_000) -> DataFrame:
    """Cuts each key's series into blocks, so that windows over few rows need not hold a whole key in one task.

    Adds place (the row's number in its series), block, and lead: the last `before`
    rows of a block are in the next block as well, there with lead true. A window over
    (by, block) in order of place that looks back at most `before` rows is then
    right for every row with lead false; rows with lead true are to be left out after it.
    Nulls come first in the order.
    """
    if before > block_rows:
        raise ValueError("a block must hold all rows that a window looks back at")
    numbered = order_series(rows.withColumn("_order", F.struct(*order)), by, "_order", "place", "long").drop("_order")
    block, left = F.floor((F.col("place") - 1) / block_rows), F.pmod(-F.col("place"), F.lit(block_rows))
    own = F.struct(block.alias("block"), F.lit(False).alias("lead"))
    places = F.when(left < before, F.array(own, F.struct((block + 1).alias("block"), F.lit(True).alias("lead")))).otherwise(F.array(own))
    return numbered.withColumn("_in", F.explode(places)).select("*", "_in.block", "_in.lead").drop("_in")


def order_series(obs: DataFrame, by: Sequence[str], on: str, name: str = "rn", kind: str = "int") -> DataFrame:
    """Number each key's rows 1, 2, ... in ascending time order.

    A key may hold a large share of the rows, so no key is numbered in one
    task: the rows are range-partitioned on (key, time), which splits a big
    key over consecutive partitions, numbered within each partition and
    key, and shifted by the key's row count in earlier partitions (one small
    row per partition and key). The partitioned rows are checkpointed so a
    recomputation after a lost executor gives the same numbers.
    """
    d = cut_lineage(obs.repartitionByRange(*by, on).withColumn("_p", F.spark_partition_id()))
    local = d.withColumn("_i", F.row_number().over(Window.partitionBy("_p", *by).orderBy(F.col(on).asc())))
    earlier = Window.partitionBy(*by).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        d.groupBy("_p", *by)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_off", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .select(F.col("_p").alias("_o_p"), *[F.col(b).alias(f"_o_{b}") for b in by], "_off")
    )
    offsets = written(offsets)
    cond = [local["_p"] == offsets["_o_p"]] + [local[b].eqNullSafe(offsets[f"_o_{b}"]) for b in by]
    out = local.join(offsets, cond).withColumn(name, (F.col("_off") + F.col("_i")).cast(kind))
    return out.drop("_p", "_i", "_off", "_o_p", *[f"_o_{b}" for b in by])


def union_batches(*frames: DataFrame) -> DataFrame:
    """Stack frames by column name (UNION ALL): every row kept, missing columns null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
