"""SQL reports over the sensor table, of the kind analysts run once it is registered.

Each report is Spark SQL text over a view of the table that adds the parsed
event instant, the local (+07:00) hour and day, and the feed cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlake.functions import cell_key, local_date, local_hour, parse_event_time
from transitlake.jobs import expected_sql as X
from transitlake.jobs.enrichment import build_sensor_table
from transitlake.operators.temporal import series_blocks
from transitlake.schemas import CELL
from transitlake.tables.sensor import read_table

VIEW = "sensor_readings"


def readings_view(spark: SparkSession, data_dir: str) -> str:
    """Build the sensor table and expose it, with derived time and cell columns, as a view."""
    path, _ = build_sensor_table(spark, data_dir)
    t = read_table(spark, path).withColumn("event_ts", parse_event_time("datetime"))
    t = t.withColumns(
        {
            "hour_local": local_hour("event_ts"),
            "day_local": local_date("event_ts"),
            "lat_key": cell_key("stopLat"),
            "lon_key": cell_key("stopLon"),
        }
    )
    t.createOrReplaceTempView(VIEW)
    return VIEW


HOURLY_AIR = f"""
SELECT hour_local, count(*) AS pings, count(DISTINCT stopName) AS stop_names,
       min(carbon_monoxide) AS co_min, max(carbon_monoxide) AS co_max
FROM {VIEW}
GROUP BY hour_local
HAVING count(*) >= 2
"""

STOP_DAY_ROLLUP = f"""
SELECT CAST(grouping(stopName) + grouping(day_local) AS INT) AS level,
       stopName AS stop_name, day_local AS day, count(*) AS readings
FROM {VIEW}
GROUP BY ROLLUP (stopName, day_local)
"""

WORST_STOPS = f"""
SELECT day, rank, stop_name, co_max FROM (
  SELECT day_local AS day, stopName AS stop_name, max(carbon_monoxide) AS co_max,
         CAST(row_number() OVER (PARTITION BY day_local ORDER BY max(carbon_monoxide) DESC, stopName ASC) AS INT) AS rank
  FROM {VIEW}
  WHERE stopName IS NOT NULL AND stopName <> 'random' AND carbon_monoxide IS NOT NULL
  GROUP BY day_local, stopName
) WHERE rank <= 3
"""

BLOCKS = "cell_reading_blocks"
# A busy cell's readings lie in many blocks; each begins with a copy of the four rows before it.
READING_CHANGE = f"""
SELECT stopId, event_ts, lat_key, lon_key, carbon_monoxide, co_change, co_moving_max FROM (
  SELECT *, carbon_monoxide - lag(carbon_monoxide) OVER w AS co_change,
         max(carbon_monoxide) OVER (
           PARTITION BY lat_key, lon_key, block ORDER BY place ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS co_moving_max
  FROM {BLOCKS}
  WINDOW w AS (PARTITION BY lat_key, lon_key, block ORDER BY place)
) WHERE NOT lead
"""

STOP_OVERLAP = f"""
WITH named AS (SELECT * FROM {VIEW} WHERE stopName IS NOT NULL AND stopName <> 'random'),
     high_co AS (SELECT stopName FROM named WHERE carbon_monoxide >= 800),
     high_no2 AS (SELECT stopName FROM named WHERE nitrogen_dioxide >= 40)
SELECT stopName AS stop_name, 'both' AS category FROM (SELECT * FROM high_co INTERSECT SELECT * FROM high_no2)
UNION ALL
SELECT stopName AS stop_name, 'co_only' AS category FROM (SELECT * FROM high_co EXCEPT SELECT * FROM high_no2)
"""

# One row per named stop and local day. The moving average pools the readings
# of the seven local days ending that day (days without readings add nothing),
# so a busy day weighs more than a quiet one. Readings with no parseable time
# have no day and stay out of the trend. Each stop's window holds one row per
# day, so its size is bounded by the time span, not by the reading volume.
STOP_DAILY_TREND = f"""
WITH daily AS (
  SELECT stopName AS stop_name, day_local AS day, count(*) AS readings,
         avg(carbon_monoxide) AS co_mean, sum(carbon_monoxide) AS co_sum,
         count(carbon_monoxide) AS co_count
  FROM {VIEW}
  WHERE stopName IS NOT NULL AND stopName <> 'random' AND day_local IS NOT NULL
  GROUP BY stopName, day_local
)
SELECT stop_name, day, readings, co_mean,
       sum(co_sum) OVER w / nullif(sum(co_count) OVER w, 0) AS co_mean_7d
FROM daily
WINDOW w AS (PARTITION BY stop_name ORDER BY unix_date(day) RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


def _report(spark: SparkSession, data_dir: str, text: str) -> DataFrame:
    readings_view(spark, data_dir)
    return spark.sql(text)


def sql_hourly_air(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings, distinct stop names and the carbon monoxide range per local hour (busy hours only)."""
    return _report(spark, data_dir, HOURLY_AIR)


def sql_stop_day_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings by stop and local day, with per-stop subtotals and a grand total."""
    return _report(spark, data_dir, STOP_DAY_ROLLUP)


def sql_worst_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three named stops with the highest carbon monoxide on each local day."""
    return _report(spark, data_dir, WORST_STOPS)


def sql_reading_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell in time order: change in carbon monoxide and a five-reading moving maximum."""
    readings = spark.table(readings_view(spark, data_dir)).select("stopId", "event_ts", *CELL, "carbon_monoxide")
    series_blocks(readings, CELL, ["event_ts", "stopId", "carbon_monoxide"], before=4).createOrReplaceTempView(BLOCKS)
    return spark.sql(READING_CHANGE)


def sql_stop_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops with high carbon monoxide, split by whether nitrogen dioxide is also high."""
    return _report(spark, data_dir, STOP_OVERLAP)


def stop_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean carbon monoxide per named stop with a seven-day moving average, to spot stops getting worse."""
    return _report(spark, data_dir, STOP_DAILY_TREND)


_READINGS_CTE = (
    X.ENRICHMENT_CTES
    + f", readings AS (SELECT *, {X.event_ts_sql('datetime')} AS event_ts FROM sensor_rows), "
    "local AS (SELECT *, make_timestamp(epoch_us(event_ts) + 25200000000) AS wall, "
    f"{X.key_sql('stopLat', 2)} AS lat_key, {X.key_sql('stopLon', 2)} AS lon_key FROM readings)"
)

SQL_HOURLY_AIR_SQL = _READINGS_CTE + (
    " SELECT CAST(hour(wall) AS INTEGER) AS hour_local, count(*) AS pings, count(DISTINCT stopName) AS stop_names, "
    "min(carbon_monoxide) AS co_min, max(carbon_monoxide) AS co_max FROM local GROUP BY 1 HAVING count(*) > 1"
)
SQL_STOP_DAY_ROLLUP_SQL = _READINGS_CTE + (
    " SELECT 0 AS level, stopName AS stop_name, CAST(wall AS DATE) AS day, count(*) AS readings FROM local GROUP BY 2, 3 "
    "UNION ALL SELECT 1, stopName, NULL, count(*) FROM local GROUP BY stopName "
    "UNION ALL SELECT 2, NULL, NULL, count(*) FROM local"
)
SQL_WORST_STOPS_SQL = _READINGS_CTE + (
    " SELECT day, CAST(rank AS INTEGER) AS rank, stop_name, co_max FROM (SELECT day, stop_name, co_max, "
    "row_number() OVER (PARTITION BY day ORDER BY co_max DESC, stop_name) AS rank FROM "
    "(SELECT CAST(wall AS DATE) AS day, stopName AS stop_name, max(carbon_monoxide) AS co_max FROM local "
    "WHERE stopName IS NOT NULL AND stopName <> 'random' AND carbon_monoxide IS NOT NULL GROUP BY 1, 2)) WHERE rank <= 3"
)
SQL_READING_CHANGE_SQL = _READINGS_CTE + (
    " SELECT stopId, event_ts, lat_key, lon_key, carbon_monoxide, carbon_monoxide - lag(carbon_monoxide) OVER w AS co_change, "
    "max(carbon_monoxide) OVER (PARTITION BY lat_key, lon_key ORDER BY event_ts, stopId, carbon_monoxide NULLS FIRST "
    "ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS co_moving_max FROM local "
    "WINDOW w AS (PARTITION BY lat_key, lon_key ORDER BY event_ts, stopId, carbon_monoxide NULLS FIRST)"
)
SQL_STOP_OVERLAP_SQL = _READINGS_CTE + (
    " SELECT stopName AS stop_name, CASE WHEN bool_or(nitrogen_dioxide >= 40) THEN 'both' ELSE 'co_only' END AS category "
    "FROM local WHERE stopName IS NOT NULL AND stopName <> 'random' GROUP BY stopName HAVING bool_or(carbon_monoxide >= 800)"
)
STOP_DAILY_TREND_SQL = _READINGS_CTE + (
    ", daily AS (SELECT stopName AS stop_name, CAST(wall AS DATE) AS day, count(*) AS readings, "
    "avg(carbon_monoxide) AS co_mean, sum(carbon_monoxide) AS co_sum, count(carbon_monoxide) AS co_count FROM local "
    "WHERE stopName IS NOT NULL AND stopName <> 'random' AND wall IS NOT NULL GROUP BY 1, 2) "
    "SELECT stop_name, day, readings, co_mean, (SELECT sum(p.co_sum) / nullif(sum(p.co_count), 0) FROM daily p "
    "WHERE p.stop_name = d.stop_name AND p.day BETWEEN d.day - 6 AND d.day) AS co_mean_7d FROM daily d"
)
