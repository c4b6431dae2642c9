"""Jobs over the published sensor table: loads, time travel, profiling, export and SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.jobs import expected_sql as X
from transitlake.jobs.enrichment import build_sensor_table
from transitlake.runtime import cut_lineage, work_dir
from transitlake.schemas import MEASURES, SENSOR_COLUMNS
from transitlake.tables import publish, sensor

E = X.ENRICHMENT_CTES
NAMESPACE = "bus_lake"
TABLE = f"{NAMESPACE}.bus_sensor"
AS_OF_LOAD = 9
PROFILED = ["stopLat", "stopLon", *MEASURES]


def append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append enriched batches as numbered loads, repeat one, skip an empty one; read the table back.

    Load 0 creates the table; the other loads follow as one batch (each its
    own partition); load 0 is then appended again and replaces itself; an
    empty batch with a new load id adds nothing.
    """
    built, _ = build_sensor_table(spark, data_dir)
    rows = sensor.read_table(spark, built)
    target = work_dir(spark, "bus_sensor_appends")
    first = rows.where(F.col("load_id") == 0)
    sensor.append_load(first, target)
    sensor.append_load(rows.where(F.col("load_id") > 0), target)
    sensor.append_load(first, target)
    top = rows.agg(F.max("load_id")).first()[0]
    sensor.append_load(rows.limit(0), target, load_id=(top or 0) + 1)
    return sensor.read_table(spark, target)


SENSOR_TABLE_SQL = E + " SELECT * FROM sensor_rows"


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current sensor table with every load."""
    path, _ = build_sensor_table(spark, data_dir)
    return sensor.read_table(spark, path)


def read_as_of(spark: SparkSession, data_dir: str, load_id: int = AS_OF_LOAD) -> DataFrame:
    """The sensor table as it stood after load 9: later load partitions are never read."""
    path, _ = build_sensor_table(spark, data_dir)
    return sensor.read_as_of(spark, path, load_id)


READ_AS_OF_SQL = E + f" SELECT * FROM sensor_rows WHERE load_id <= {AS_OF_LOAD}"


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only carbon_dioxide of every table row; the scan reads no other column."""
    path, _ = build_sensor_table(spark, data_dir)
    return sensor.project_columns(sensor.read_table(spark, path), ["carbon_dioxide"])


PROJECT_COLUMNS_SQL = E + " SELECT carbon_dioxide FROM sensor_rows"


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load and numeric column: rows, minimum, maximum and null count."""
    path, _ = build_sensor_table(spark, data_dir)
    return sensor.column_profile(sensor.read_table(spark, path), PROFILED)


COLUMN_PROFILE_SQL = E + (
    " SELECT load_id, column_name, rows, min_value, max_value, null_count FROM (SELECT load_id, count(*) AS rows, "
    + ", ".join(f"min({c}) AS min_{c}, max({c}) AS max_{c}, count(*) - count({c}) AS nul_{c}" for c in PROFILED)
    + " FROM sensor_rows GROUP BY load_id) t, LATERAL (VALUES "
    + ", ".join(f"('{c}', min_{c}, max_{c}, nul_{c})" for c in PROFILED)
    + ") v(column_name, min_value, max_value, null_count)"
)


def audit_sensor_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written table's version, files and history by load, after load 0 was written once more."""
    path, _ = build_sensor_table(spark, data_dir)
    # The rows are taken out of the table before their load is replaced.
    sensor.append_load(cut_lineage(sensor.read_table(spark, path).where("load_id = 0")), path)
    return sensor.table_loads(spark, path)


# The part of the audit that does not depend on the storage.
AUDITED_LOADS_SQL = E + (
    " SELECT load_id, (SELECT max(load_id) FROM sensor_rows) AS version, count(*) AS records FROM sensor_rows GROUP BY load_id"
)


def compact_sensor_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the table's many small loads to a second table of few files by day, and report its days."""
    path, _ = build_sensor_table(spark, data_dir)
    target = work_dir(spark, "bus_sensor_days")
    sensor.compact_by_day(spark, path, target)
    return sensor.table_days(spark, target)


# The part of the report that does not depend on the storage.
COMPACTED_DAYS_SQL = E + (
    f" SELECT CAST(make_timestamp(epoch_us({X.event_ts_sql('datetime')}) + 25200000000) AS DATE) AS event_date, "
    "count(*) AS records, count(DISTINCT load_id) AS loads FROM sensor_rows GROUP BY ALL"
)


def export_table(spark: SparkSession, data_dir: str, file_format: str = "csv") -> DataFrame:
    """Publish the table as CSV under a storage folder and read the folder back."""
    path, _ = build_sensor_table(spark, data_dir)
    target = work_dir(spark, "export")
    publish.export_table(sensor.read_table(spark, path), target, file_format)
    return publish.read_export(spark, target, file_format).select(*SENSOR_COLUMNS)


def publish_sensor_table(spark: SparkSession, data_dir: str, file_format: str = "parquet") -> DataFrame:
    """Publish the table to a storage folder, register it in a namespace and read it with SQL."""
    path, _ = build_sensor_table(spark, data_dir)
    root = work_dir(spark, "published")
    target = f"{root}/bus_sensor"
    publish.export_table(sensor.read_table(spark, path), target, file_format)
    publish.create_schema(spark, NAMESPACE, f"{root}/{NAMESPACE}.db")
    publish.register_table(spark, TABLE, target, file_format)
    return spark.sql(f"SELECT {', '.join(SENSOR_COLUMNS)} FROM {TABLE}")


def _registered(spark: SparkSession, data_dir: str, times: int = 1) -> None:
    path, _ = build_sensor_table(spark, data_dir)
    for _ in range(times):
        publish.create_schema(spark, NAMESPACE)
        publish.register_table(spark, TABLE, path)


def register_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the table over its load-partitioned files (twice, harmlessly) and count rows per load with SQL."""
    _registered(spark, data_dir, times=2)
    return spark.sql(f"SELECT load_id, count(*) AS rows FROM {TABLE} GROUP BY load_id")


REGISTER_TABLE_SQL = E + " SELECT load_id, count(*) AS rows FROM sensor_rows GROUP BY load_id"

# An example of ad-hoc SQL a user runs over the registered table.
STOP_READINGS_QUERY = (
    f"SELECT stopName AS stop_name, count(*) AS readings, max(carbon_monoxide) AS co_max, "
    f"min(nitrogen_dioxide) AS no2_min FROM {TABLE} GROUP BY stopName"
)


def sensor_sql(spark: SparkSession, data_dir: str, text: str = STOP_READINGS_QUERY) -> DataFrame:
    """Run ad-hoc SQL text over the registered sensor table."""
    _registered(spark, data_dir)
    return publish.sensor_sql(spark, text)


SENSOR_SQL_SQL = E + (
    " SELECT stopName AS stop_name, count(*) AS readings, max(carbon_monoxide) AS co_max, "
    "min(nitrogen_dioxide) AS no2_min FROM sensor_rows GROUP BY stopName"
)
