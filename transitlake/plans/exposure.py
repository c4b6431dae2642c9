"""The air that passengers breathe over whole bus rides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions import cell_key
from transitlake.operators.temporal import match_nearest, nearest_ranges
from transitlake.plans.enrich import DEFAULT_TOLERANCE_S
from transitlake.runtime import written
from transitlake.schemas import CELL

EXPOSURES = {"co": "carbon_monoxide", "no2": "nitrogen_dioxide"}


def ride_exposure(rides: DataFrame, grid: DataFrame, air_hours: DataFrame, tolerance_s: float = DEFAULT_TOLERANCE_S) -> DataFrame:
    """Mean and greatest carbon monoxide and nitrogen dioxide over the positions of each distinct ride (route_id, start_ts).

    grid has the positions of each route (route_id, elapsed_s, lat, lon); a ride passes
    them elapsed_s after its start. Each takes the air hour of its cell nearest in time
    within the tolerance. positions counts all of them and matched those with an air
    hour; null values are left out of means and maxima. Rides of routes without positions give no row.
    """
    ranges = nearest_ranges(air_hours, CELL, "datetime_utc", list(EXPOSURES.values()), tolerance_s)
    at = F.timestamp_micros(F.unix_micros("start_ts") + F.col("elapsed_s") * 1_000_000)
    places = written(grid.select("route_id", "elapsed_s", cell_key("lat").alias("lat_key"), cell_key("lon").alias("lon_key")), "grid_cells")
    passed = rides.select("route_id", "start_ts").distinct().join(places, "route_id")
    found = match_nearest(passed.withColumn("at", at), ranges, CELL, "at", tolerance_s)
    stats = [f(F.col("match")[m]).alias(f"{name}_{kind}") for name, m in EXPOSURES.items() for kind, f in (("mean", F.avg), ("max", F.max))]
    return found.groupBy("route_id", "start_ts").agg(F.count("*").alias("positions"), F.count("match").alias("matched"), *stats)
