"""Inputs shared by the jobs: each job reads the tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlake.runtime import work_dir
from transitlake.sources import read_input
from transitlake.sources.feeds import land_air_hourly, land_weather_hourly
from transitlake.sources.pings import delivered_pings


def pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered ping rows (files named *.csv) from the folder's ping table."""
    return delivered_pings(read_input(spark, data_dir, "pings"))


def landed_hours(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Land one feed's responses to an hourly table in the shared work folder and read it back.

    Writing the small hourly table once cuts its lineage, gives the joins that
    use it an exact size, and lets later stages re-read it instead of
    recomputing it.
    """
    responses = read_input(spark, data_dir, f"{feed}_responses")
    hours = land_air_hourly(responses) if feed == "air" else land_weather_hourly(responses)
    path = work_dir(spark, f"{feed}_hourly")
    hours.write.parquet(path)
    return spark.read.parquet(path)
