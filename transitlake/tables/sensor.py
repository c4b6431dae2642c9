"""The enriched sensor table: Parquet files partitioned by load_id.

The table is append-only in intent. Each load is one partition, so reading
the table "as of" a load is a partition filter, and writing a load again
replaces only that partition (dynamic partition overwrite). There is a
single writer and no transaction log: readers can see a load being written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from transitlake.functions import local_date, parse_event_time
from transitlake.schemas import SENSOR_SCHEMA

LOAD = "load_id"


class SchemaMismatch(ValueError):
    """A batch whose columns or types differ from the table's."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(df: DataFrame, expected: T.StructType = SENSOR_SCHEMA) -> None:
    """Raise SchemaMismatch unless df has exactly the expected names, order and types."""
    if _shape(df.schema) != _shape(expected):
        raise SchemaMismatch(f"batch schema {_shape(df.schema)} differs from table schema {_shape(expected)}")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether the folder holds any table data files."""
    try:
        spark.read.option("pathGlobFilter", "*.parquet").parquet(path).schema
    except AnalysisException:
        return False
    return True


def write_loads(df: DataFrame, path: str, expected: T.StructType = SENSOR_SCHEMA) -> None:
    """Write every load present in df as its own partition, replacing those loads only.

    The schema is checked against the declared table schema and, when the
    table already exists, against the stored one. Loads absent from df are
    left untouched; a load with no rows writes nothing.
    """
    check_schema(df, expected)
    spark = df.sparkSession
    # Rebalance on the load: rows of a load go to one writer task, so a load
    # is a few files rather than one per input task, while adaptive execution
    # merges small loads into one task and splits a hot load (say, one file
    # holding a third of all rows) over several tasks of the advisory size.
    df = df.hint("rebalance", LOAD)
    if not table_exists(spark, path):
        # A new table has no loads to replace: write it directly, without staging.
        df.write.mode("append").partitionBy(LOAD).parquet(path)
        return
    stored = spark.read.option("pathGlobFilter", "*.parquet").parquet(path).schema
    if _shape(stored) != _shape(expected):
        raise SchemaMismatch(f"stored table schema {_shape(stored)} differs from {_shape(expected)}")
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(LOAD)
        .parquet(path)
    )


def append_load(df: DataFrame, path: str, load_id: int | None = None, expected: T.StructType = SENSOR_SCHEMA) -> bool:
    """Append a batch to the table as numbered loads; create the table on first use.

    With load_id every row of the batch becomes that load; without it the
    batch carries its own load_id column and may hold several loads, each
    written as its own partition. An empty batch is skipped (no new load,
    returns False). Appending a load id again replaces that load. A batch
    whose schema differs from the table's raises SchemaMismatch.
    """
    batch = df if load_id is None else df.withColumn(LOAD, F.lit(load_id).cast(expected[LOAD].dataType))
    check_schema(batch, expected)
    if batch.isEmpty():
        return False
    write_loads(batch, path, expected)
    return True


def read_table(spark: SparkSession, path: str, schema: T.StructType = SENSOR_SCHEMA) -> DataFrame:
    """Scan the current table with all its loads; only Parquet data files are read."""
    return spark.read.schema(schema).option("pathGlobFilter", "*.parquet").parquet(path)


def read_as_of(spark: SparkSession, path: str, load_id: int, schema: T.StructType = SENSOR_SCHEMA) -> DataFrame:
    """The table as it stood after load `load_id`: a partition filter, so later loads are never read."""
    return read_table(spark, path, schema).where(F.col(LOAD) <= F.lit(load_id))


def table_loads(spark: SparkSession, path: str) -> DataFrame:
    """The table's own state, one row per load: its rows, the data files that hold it now, their size and newest time.

    version is the table's current version, the greatest load_id. Files that a
    repeated load has replaced are gone. Only file metadata is read, no column.
    """
    rows = read_table(spark, path).select(LOAD, "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = rows.groupBy(LOAD, "file_path", "file_size", "file_modification_time").agg(F.count("*").alias("records"))
    loads = files.groupBy(LOAD).agg(
        F.sum("records").alias("records"),
        F.sort_array(F.collect_list("file_path")).alias("files"),
        F.sum("file_size").alias("bytes"),
        F.max("file_modification_time").alias("written_at"),
    )
    version = loads.agg(F.max(LOAD).alias("version"))
    # One row, whatever the table's size.
    return loads.join(F.broadcast(version)).select(LOAD, "version", "records", "files", "bytes", "written_at")


DAY = "event_date"
# Rows take some 50 bytes or more on disk, so full files have 100 MB or more.
ROWS_PER_FILE = 2_000_000


def compact_by_day(spark: SparkSession, path: str, target: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Copy the table at path to target as few larger files, partitioned by the local day of each ping's own time.

    Every row is kept, with its load_id; the table at path is only read. A day has at
    most one file for each rows_per_file rows begun; Spark merges small ones. Its rows are dealt over them by their place
    in the old files, so equal rows spread as well and a repeated task writes the same rows.
    """
    rows = read_table(spark, path)
    rows = rows.select("*", local_date(parse_event_time("datetime")).alias(DAY), F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("_place"))
    files = rows.groupBy(F.col(DAY).alias("_day")).agg(F.ceil(F.count("*") / rows_per_file).alias("_files"))
    dealt = rows.join(files, F.col(DAY).eqNullSafe(F.col("_day"))).withColumn("_file", F.pmod("_place", "_files"))
    dealt.repartition(DAY, "_file").drop("_place", "_day", "_files", "_file").write.partitionBy(DAY).parquet(target)


def table_days(spark: SparkSession, path: str) -> DataFrame:
    """One row per day of a table that compact_by_day wrote: its rows, the loads they came with, its files and their size."""
    rows = spark.read.schema(T.StructType([*SENSOR_SCHEMA.fields, T.StructField(DAY, T.DateType())])).parquet(path)
    parts = rows.select(DAY, LOAD, "_metadata.file_path", "_metadata.file_size").groupBy(DAY, "file_path", "file_size", LOAD).agg(F.count("*").alias("n"))
    files = parts.groupBy(DAY, "file_path", "file_size").agg(F.sum("n").alias("n"), F.collect_set(LOAD).alias("loads"))
    return files.groupBy(DAY).agg(
        F.sum("n").alias("records"),
        F.size(F.array_distinct(F.flatten(F.collect_list("loads")))).cast("long").alias("loads"),
        F.count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
    )


def project_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Only the named columns; on a Parquet scan no other column is read."""
    return df.select(*columns)


def column_profile(df: DataFrame, columns: list[str], by: str = LOAD) -> DataFrame:
    """Per group and column: row count, minimum, maximum and null count.

    One aggregation pass computes every statistic in wide form (combined
    map-side), then the small aggregated rows are unpivoted to long form.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs += [
            F.min(c).alias(f"_min{i}"),
            F.max(c).alias(f"_max{i}"),
            F.count_if(F.col(c).isNull()).alias(f"_nul{i}"),
        ]
    wide = df.groupBy(by).agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_min{i}").cast("double").alias("min_value"),
                F.col(f"_max{i}").cast("double").alias("max_value"),
                F.col(f"_nul{i}").alias("null_count"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return wide.select(by, F.col("_rows").alias("rows"), F.inline(entries)).select(
        by, "column_name", "rows", "min_value", "max_value", "null_count"
    )
