"""Publishing the sensor table: exports to a storage folder and catalog registration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from transitlake.schemas import SENSOR_SCHEMA
from transitlake.tables.sensor import LOAD

EXPORT_FORMATS = ("csv", "parquet")
CSV_OPTIONS = {
    "header": "true",
    "escape": "\"",
    "quote": "\"",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_table(df: DataFrame, uri: str, file_format: str, partition_by: str | None = LOAD) -> None:
    """Write the table under a storage folder (any Hadoop file system URI).

    Formats other than csv and parquet raise ValueError before anything is
    written. CSV gets a header row, and text with commas, quotes or line
    breaks is quoted so it reads back intact.
    """
    if file_format not in EXPORT_FORMATS:
        raise ValueError(f"unsupported export format {file_format!r}; use one of {EXPORT_FORMATS}")
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if file_format == "csv":
        writer = writer.options(**CSV_OPTIONS)
    writer.format(file_format).save(uri)


def read_export(spark: SparkSession, uri: str, file_format: str, schema: T.StructType = SENSOR_SCHEMA) -> DataFrame:
    """Read an exported folder back with the table's schema."""
    reader = spark.read.schema(schema)
    if file_format == "csv":
        reader = reader.options(**CSV_OPTIONS)
    return reader.format(file_format).load(uri)


def _ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def create_schema(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a namespace (at a location) if it is missing."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{name}`{loc}")


def register_table(
    spark: SparkSession,
    name: str,
    location: str,
    file_format: str = "parquet",
    schema: T.StructType = SENSOR_SCHEMA,
    partition_by: str = LOAD,
) -> None:
    """Declare a table over existing files, partitioned by load, and make every load visible.

    Running it again is harmless. An existing entry that points at other files
    is re-pointed: only the catalog entry is replaced, no file is touched.
    """
    if file_format not in EXPORT_FORMATS:
        raise ValueError(f"unsupported table format {file_format!r}; use one of {EXPORT_FORMATS}")
    if spark.catalog.tableExists(name):
        current = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
        if current and current[0]["data_type"].rstrip("/") not in (location.rstrip("/"), "file:" + location.rstrip("/")):
            spark.sql(f"DROP TABLE {name}")
    options = ""
    if file_format == "csv":
        options = " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in CSV_OPTIONS.items()) + ")"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_ddl_columns(schema)}) USING {file_format}{options} "
        f"PARTITIONED BY ({partition_by}) LOCATION '{location}'"
    )
    spark.catalog.recoverPartitions(name)


def sensor_sql(spark: SparkSession, text: str) -> DataFrame:
    """Run ad-hoc SQL text over registered tables."""
    return spark.sql(text)
