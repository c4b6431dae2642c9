"""Readings of neighbouring cells for pings whose own cell has none in reach."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.operators.temporal import match_nearest
from transitlake.plans.enrich import DEFAULT_TOLERANCE_S
from transitlake.schemas import CELL, MEASURES


def recover_from_neighbours(unmatched: DataFrame, ranges: DataFrame, tolerance_s: float = DEFAULT_TOLERANCE_S) -> DataFrame:
    """unmatched (stopId, event_ts, lat_key, lon_key) with the best air hour of the eight cells around, and its measures.

    ranges are observation_ranges of the same tolerance. A cell that shares a side
    comes before one that shares a corner; then the least time gap wins, the earlier
    hour, the lower lat_key and the lower lon_key. Rows without such an hour are
    dropped, repeated rows stay. The choice depends on cell and time only, so it is
    made once for each distinct pair and the pings themselves are not multiplied.
    """
    steps = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1) if i or j])
    wanted = unmatched.select(F.col("lat_key").alias("_lat"), F.col("lon_key").alias("_lon"), "event_ts").distinct()
    around = wanted.withColumn("_step", F.explode(steps)).select(
        "_lat", "_lon", "event_ts", (F.abs("_step.i") + F.abs("_step.j")).alias("_corner"), (F.col("_lat") + F.col("_step.i")).alias("lat_key"), (F.col("_lon") + F.col("_step.j")).alias("lon_key")
    )
    # In each cell only the nearest hour can win.
    near = match_nearest(around, ranges, CELL, "event_ts", tolerance_s, how="inner", match="obs")
    gap = F.abs(F.unix_micros("event_ts") - F.unix_micros("obs.datetime_utc"))
    best = F.min(F.struct("_corner", gap.alias("gap"), F.col("obs.datetime_utc").alias("air_utc"), F.col("lat_key").alias("air_lat_key"), F.col("lon_key").alias("air_lon_key"), "obs")).alias("_best")
    chosen = near.groupBy("_lat", "_lon", F.col("event_ts").alias("_ts")).agg(best)
    same = (F.col("lat_key") == F.col("_lat")) & (F.col("lon_key") == F.col("_lon")) & (F.col("event_ts") == F.col("_ts"))
    return unmatched.join(chosen, same).select(
        "stopId", "event_ts", *CELL, "_best.air_lat_key", "_best.air_lon_key", "_best.air_utc", *[F.col("_best.obs")[m].alias(m) for m in MEASURES]
    )
