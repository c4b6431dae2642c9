"""Jobs over the hourly feed responses: explode, land, validate and summarise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.functions import time_axis as axis_expr
from transitlake.jobs import expected_sql as X
from transitlake.operators import temporal
from transitlake.runtime import work_dir
from transitlake.schemas import AIR_MEASURES, CELL, WEATHER_MEASURES
from transitlake.sources import feeds, read_input

F_CTES = "WITH " + X.FEED_HOURS_CTES


def air_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid air response exploded to one row per instant (overlaps kept)."""
    return feeds.air_hourly(read_input(spark, data_dir, "air_responses"))


AIR_HOURLY_SQL = F_CTES + " SELECT * FROM air_rows"


def weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid weather response exploded to one row per instant (overlaps kept)."""
    return feeds.weather_hourly(read_input(spark, data_dir, "weather_responses"))


WEATHER_HOURLY_SQL = F_CTES + " SELECT * FROM weather_rows"


def _land(spark: SparkSession, data_dir: str, feed: str, measures: list[str]) -> DataFrame:
    responses = read_input(spark, data_dir, f"{feed}_responses")
    out = work_dir(spark, f"{feed}_hourly")
    feeds.land_hourly(responses, measures).write.parquet(f"{out}/hours")
    feeds.rejected_responses(responses, measures).write.parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/hours")


def land_air_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly air table (latest valid response per cell and instant) and its rejects."""
    return _land(spark, data_dir, "air", AIR_MEASURES)


LAND_AIR_HOURLY_SQL = F_CTES + " SELECT * FROM air_hours"


def land_weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly weather table (latest valid response per cell and instant) and its rejects."""
    return _land(spark, data_dir, "weather", WEATHER_MEASURES)


LAND_WEATHER_HOURLY_SQL = F_CTES + " SELECT * FROM weather_hours"


def air_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every published value of each air hour with the time it was current, to repeat or explain an earlier enrichment."""
    out = work_dir(spark, "air_history")
    feeds.value_history(read_input(spark, data_dir, "air_responses"), AIR_MEASURES).write.parquet(out)
    return spark.read.parquet(out)


# Equal values have equal text; adding zero makes -0.0 and 0.0 the same.
_VALUES = "concat_ws('|', " + ", ".join(f"coalesce(CAST({m} + 0.0 AS VARCHAR), '-')" for m in AIR_MEASURES) + ")"
AIR_VALUE_HISTORY_SQL = F_CTES + (
    f", answers AS (SELECT *, {_VALUES} AS held FROM air_rows QUALIFY row_number() OVER "
    "(PARTITION BY lat_key, lon_key, datetime_utc, fetched_at ORDER BY response_id DESC) = 1), "
    "changes AS (SELECT * FROM answers QUALIFY lag(held) OVER (PARTITION BY lat_key, lon_key, datetime_utc ORDER BY fetched_at) "
    "IS DISTINCT FROM held) SELECT lat_key, lon_key, datetime_utc, fetched_at AS valid_from, "
    "(SELECT min(n.fetched_at) FROM changes n WHERE n.lat_key = c.lat_key AND n.lon_key = c.lon_key "
    f"AND n.datetime_utc = c.datetime_utc AND n.fetched_at > c.fetched_at) AS valid_to, {', '.join(AIR_MEASURES)} FROM changes c"
)


def time_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The instants of every air and weather response window."""
    def axis(name: str) -> DataFrame:
        df = read_input(spark, data_dir, f"{name}_responses")
        return df.select(F.lit(name).alias("feed"), "response_id", axis_expr("start_s", "end_s", "step_s").alias("instants")).withColumn(
            "n", F.size("instants")
        )

    return axis("air").unionByName(axis("weather"))


TIME_AXIS_SQL = (
    "SELECT feed, response_id, list_transform(range(n), lambda i: to_timestamp(start_s + i * step_s)) AS instants, "
    "CAST(n AS INTEGER) AS n FROM (SELECT 'air' AS feed, *, CASE WHEN end_s > start_s AND step_s > 0 "
    "THEN CAST(ceil((end_s - start_s) / step_s) AS BIGINT) ELSE 0 END AS n FROM air_responses "
    "UNION ALL BY NAME SELECT 'weather' AS feed, *, CASE WHEN end_s > start_s AND step_s > 0 "
    "THEN CAST(ceil((end_s - start_s) / step_s) AS BIGINT) ELSE 0 END AS n FROM weather_responses)"
)


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Air and weather hourly rows stacked by column name into one observation set."""
    air = air_hourly(spark, data_dir).withColumn("feed", F.lit("air"))
    weather = weather_hourly(spark, data_dir).withColumn("feed", F.lit("weather"))
    cols = ["feed", "response_id", "lat_key", "lon_key", "fetched_at", "datetime_utc", *AIR_MEASURES, *WEATHER_MEASURES]
    return temporal.union_batches(air, weather).select(*cols)


UNION_BATCHES_SQL = F_CTES + (
    " SELECT 'air' AS feed, * FROM air_rows UNION ALL BY NAME SELECT 'weather' AS feed, * FROM weather_rows"
)


def order_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cell's landed air hours numbered in ascending time order."""
    hours = feeds.land_air_hourly(read_input(spark, data_dir, "air_responses"))
    return temporal.order_series(hours, CELL, "datetime_utc").select(*CELL, "datetime_utc", "rn")


ORDER_SERIES_SQL = F_CTES + (
    " SELECT lat_key, lon_key, datetime_utc, CAST(row_number() OVER (PARTITION BY lat_key, lon_key "
    "ORDER BY datetime_utc) AS INTEGER) AS rn FROM air_hours"
)


def approx_co_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell, the exact count and estimated median and 90th percentile of hourly carbon monoxide.

    percentile_approx keeps a mergeable sketch per cell with rank error
    about n/10,000, well inside one percent.
    """
    hours = feeds.land_air_hourly(read_input(spark, data_dir, "air_responses")).where(F.col("carbon_monoxide").isNotNull())
    q = F.percentile_approx("carbon_monoxide", [0.5, 0.9], 10000)
    return hours.groupBy(*CELL).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        *CELL, "n", F.col("_q")[0].alias("co_p50"), F.col("_q")[1].alias("co_p90")
    )


# The cells' sorted carbon monoxide values, for checking the estimated quantiles' ranks.
CELL_CO_VALUES_SQL = F_CTES + (
    " SELECT lat_key, lon_key, list_sort(list(carbon_monoxide)) AS co FROM air_hours "
    "WHERE carbon_monoxide IS NOT NULL GROUP BY ALL"
)
