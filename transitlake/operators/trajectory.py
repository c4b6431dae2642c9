"""Trajectory operators: stop offsets, segments, validation, interpolation, resampling
and locating probes on their route.

Timetables are small per route (tens of stops), so per-route windows are
cheap. Probes are many and skewed (one route can carry a large share), so
probes are matched to segments by an equi-join on (route, elapsed-time
bucket) rather than on the route alone: a hot route spreads over its
buckets, and each probe meets only the few segments overlapping its bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.geo import interpolation_ratio, lerp
from transitlake.functions.time import parse_event_time
from transitlake.sources.routes import read_routes, with_parsed_stops

MICROS = 1_000_000
GRID_STEP_S = 30
SEGMENT_BUCKET_S = 300


def route_offsets(stops: DataFrame) -> DataFrame:
    """Each stop's time since the stop at seq 0 of its route.

    Adds first_us (the first stop's instant), offset_us (long microseconds)
    and offset_s (double seconds); null
    when either time is null, negative when a timetable goes backwards.
    """
    first = F.max(F.when(F.col("seq") == 0, F.unix_micros("stop_ts"))).over(Window.partitionBy("route_id"))
    with_us = stops.withColumn("first_us", first).withColumn("offset_us", F.unix_micros("stop_ts") - F.col("first_us"))
    return with_us.withColumn("offset_s", F.col("offset_us") / F.lit(float(MICROS)))


def route_segments(offsets: DataFrame) -> DataFrame:
    """Stop i paired with stop i + 1 of the same route: n stops give n - 1 segments.

    Columns: route_id, seg (= i), t1, t2 (offsets in seconds), t1_us, t2_us,
    lat1, lon1, lat2, lon2 and first_us. Nulls pass through.
    """
    w = Window.partitionBy("route_id").orderBy("seq")
    nxt = F.lead(F.struct("seq", "offset_us", "offset_s", "stopLat", "stopLon")).over(w)
    return (
        offsets.withColumn("_n", nxt)
        .where(F.col("_n").isNotNull())
        .select(
            "route_id",
            F.col("seq").alias("seg"),
            F.col("offset_s").alias("t1"),
            F.col("_n.offset_s").alias("t2"),
            F.col("offset_us").alias("t1_us"),
            F.col("_n.offset_us").alias("t2_us"),
            F.col("stopLat").alias("lat1"),
            F.col("stopLon").alias("lon1"),
            F.col("_n.stopLat").alias("lat2"),
            F.col("_n.stopLon").alias("lon2"),
            "first_us",
        )
    )


def stop_flags(stops: DataFrame) -> DataFrame:
    """Stops plus per-route validity flags, from windows over each route (seq order).

    _null: some stop of the route lacks a time or coordinates.
    _dec: some stop is earlier than the one before it.
    Each stop's time is parsed once; the flags are window aggregates, so
    no expression is evaluated more than once per stop.
    """
    order = Window.partitionBy("route_id").orderBy("seq")
    route = Window.partitionBy("route_id")
    us = F.unix_micros("stop_ts")
    flagged = stops.withColumn("_dec_here", F.coalesce(us < F.lag(us).over(order), F.lit(False)))
    missing = F.col("stop_ts").isNull() | F.col("stopLat").isNull() | F.col("stopLon").isNull()
    return flagged.withColumn("_null", F.max(missing).over(route)).withColumn("_dec", F.max("_dec_here").over(route)).drop("_dec_here")


def route_status(route_files: DataFrame) -> DataFrame:
    """Per route file: stops (array size, null when unparsable) and the first failing check.

    status is 'unparsable', 'one_stop' (fewer than two stops), 'null_field'
    (a stop without time or coordinates), 'backwards' (a stop earlier than
    the previous one) or 'ok'. Equal consecutive times are ok.
    """
    parsed = route_files if "stops" in route_files.columns else with_parsed_stops(route_files)
    flags = (
        stop_flags(read_routes(parsed))
        .groupBy("route_id")
        .agg(F.max("_null").alias("_null"), F.max("_dec").alias("_dec"))
    )
    rows = parsed.select(
        "route_id", "file_name", F.when(F.col("stops").isNotNull(), F.size("stops")).cast("int").alias("stops")
    )
    status = (
        F.when(F.col("stops").isNull(), F.lit("unparsable"))
        .when(F.col("stops") < 2, F.lit("one_stop"))
        .when(F.col("_null"), F.lit("null_field"))
        .when(F.col("_dec"), F.lit("backwards"))
        .otherwise(F.lit("ok"))
    )
    return rows.join(flags, "route_id", "left").select("route_id", "file_name", "stops", status.alias("status"))


def valid_stops(stops: DataFrame) -> DataFrame:
    """Stops of routes that can be resampled or streamed: no null field, times never decrease."""
    return stop_flags(stops).where(~F.col("_null") & ~F.col("_dec")).drop("_null", "_dec")


def interpolate_midpoints(segments: DataFrame) -> DataFrame:
    """Each segment's position at its middle time, interpolated on plain degrees."""
    valid = segments.where(
        F.col("t1").isNotNull() & F.col("t2").isNotNull() & F.col("lat1").isNotNull() & F.col("lon1").isNotNull()
        & F.col("lat2").isNotNull() & F.col("lon2").isNotNull()
    )
    e = (F.col("t1") + F.col("t2")) / 2
    r = interpolation_ratio(e, "t1", "t2")
    return valid.select(
        "route_id", "seg", e.alias("elapsed_s"), r.alias("ratio"),
        lerp(r, "lat1", "lat2").alias("lat"), lerp(r, "lon1", "lon2").alias("lon"),
    )


def resample(segments: DataFrame, step_s: int = GRID_STEP_S) -> DataFrame:
    """Positions on a regular grid: one row per route and k with step*k <= duration.

    Grid point e = step*k lies in the segment with t1 < e <= t2, or in the
    first segment when e = 0. Segments must come from valid routes (times
    never decrease, no nulls). Each segment generates only its own grid
    points, so there is no join and no shuffle beyond the route windows.
    """
    step_us = step_s * MICROS
    k0 = F.when(F.col("seg") == 0, F.ceil(F.col("t1_us") / F.lit(float(step_us)))).otherwise(
        F.floor(F.col("t1_us") / F.lit(float(step_us))) + 1
    )
    k1 = F.floor(F.col("t2_us") / F.lit(float(step_us)))
    grid = segments.withColumn("_k0", k0.cast("long")).withColumn("_k1", k1.cast("long")).where(F.col("_k0") <= F.col("_k1"))
    grid = grid.withColumn("_k", F.explode(F.sequence("_k0", "_k1")))
    e = F.col("_k") * F.lit(step_s)
    r = F.when(F.col("t2_us") == F.col("t1_us"), F.lit(0.0)).otherwise((e - F.col("t1")) / (F.col("t2") - F.col("t1")))
    return grid.select(
        "route_id",
        e.cast("long").alias("elapsed_s"),
        F.timestamp_micros(F.col("first_us") + F.col("_k") * F.lit(step_us)).alias("ts"),
        lerp(r, "lat1", "lat2").alias("lat"),
        lerp(r, "lon1", "lon2").alias("lon"),
    )


def _bucket(us: Column, bucket_us: int) -> Column:
    return F.floor(us / F.lit(float(bucket_us))).cast("long")


def probe_elapsed(probes: DataFrame) -> DataFrame:
    """Probes with a time, plus e_us (microseconds since the run started) and elapsed_s."""
    return (
        probes.where(F.col("ts").isNotNull())
        .withColumn("e_us", F.unix_micros("ts") - F.unix_micros("start_ts"))
        .withColumn("elapsed_s", F.col("e_us") / F.lit(float(MICROS)))
    )


def segment_candidates(
    probes: DataFrame,
    segments: DataFrame,
    closed_first_only: bool,
    bucket_s: int = SEGMENT_BUCKET_S,
    segment_cols: Sequence[str] = ("seg", "t1", "t2", "lat1", "lon1", "lat2", "lon2"),
) -> DataFrame:
    """Pairs of a probe (with e_us) and a segment of its route containing its elapsed time.

    closed_first_only=True: t1 < e <= t2, or t1 <= e <= t2 for seg 0, so a
    time on a stop belongs to the earlier segment and a route whose times
    never decrease gives at most one match (no ranking needed, so it
    streams). False: closed ranges t1 <= e <= t2 on every segment.
    The join key is (route_id, elapsed bucket); segments are exploded over
    the buckets they cover.
    """
    bucket_us = bucket_s * MICROS
    seg = segments.where(F.col("t1_us").isNotNull() & F.col("t2_us").isNotNull() & (F.col("t1_us") <= F.col("t2_us")))
    extra = ["closed_lo"] if closed_first_only and "closed_lo" in segments.columns else []
    seg = seg.select(
        F.col("route_id").alias("_s_route"), "t1_us", "t2_us", *segment_cols, *extra
    ).withColumn("_s_bucket", F.explode(F.sequence(_bucket(F.col("t1_us"), bucket_us), _bucket(F.col("t2_us"), bucket_us))))
    p = probes.withColumn("_p_bucket", _bucket(F.col("e_us"), bucket_us))
    e, t1, t2 = F.col("e_us"), F.col("t1_us"), F.col("t2_us")
    if closed_first_only:
        closed = F.col("closed_lo") if "closed_lo" in segments.columns else (F.col("seg") == 0)
        inside = ((t1 < e) | (closed & (t1 == e))) & (e <= t2)
    else:
        inside = (t1 <= e) & (e <= t2)
    cond = (F.col("route_id") == F.col("_s_route")) & (F.col("_p_bucket") == F.col("_s_bucket")) & inside
    return p.join(seg, cond, "inner").drop("_s_route", "_s_bucket", "_p_bucket", *extra)


def first_segment(candidates: DataFrame, key: str = "probe_id", keep: Sequence[str] = ()) -> DataFrame:
    """Per probe, the candidate with the least seg (a min over a struct)."""
    best = F.min(F.struct("seg", *keep)).alias("_b")
    return candidates.groupBy(key).agg(best).select(key, F.col("_b.seg").alias("seg"), *[F.col("_b")[c].alias(c) for c in keep])


def locate(matched: DataFrame) -> DataFrame:
    """Interpolated stopLat, stopLon of matched probes (elapsed_s within t1..t2)."""
    r = interpolation_ratio("elapsed_s", "t1", "t2")
    return matched.withColumn("stopLat", lerp(r, "lat1", "lat2")).withColumn("stopLon", lerp(r, "lon1", "lon2"))
