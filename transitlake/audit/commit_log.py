"""Audits of existing append-only tables, read from their JSON commit logs as plain data.

Each log line is one JSON object with one key: protocol, metaData, add or
commitInfo. Lines are parsed once with a declared schema; every audit is a
projection or a small keyed aggregation over the parsed lines, so it scales
with the number of commits, not with table data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType(
    [
        T.StructField("protocol", T.StructType([T.StructField("minReaderVersion", T.IntegerType())])),
        T.StructField(
            "metaData",
            T.StructType(
                [
                    T.StructField("id", T.StringType()),
                    T.StructField("schemaString", T.StringType()),
                    T.StructField("partitionColumns", T.ArrayType(T.StringType())),
                    T.StructField("createdTime", T.LongType()),
                ]
            ),
        ),
        T.StructField(
            "add",
            T.StructType(
                [
                    T.StructField("path", T.StringType()),
                    T.StructField("size", T.LongType()),
                    T.StructField("modificationTime", T.LongType()),
                    T.StructField("dataChange", T.BooleanType()),
                    T.StructField("stats", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "commitInfo",
            T.StructType(
                [
                    T.StructField("timestamp", T.LongType()),
                    T.StructField("operation", T.StringType()),
                    T.StructField("operationParameters", T.MapType(T.StringType(), T.StringType())),
                    T.StructField("clientVersion", T.StringType()),
                ]
            ),
        ),
    ]
)

SCHEMA_STRING = T.StructType(
    [
        T.StructField(
            "fields",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("name", T.StringType()),
                        T.StructField("type", T.StringType()),
                        T.StructField("nullable", T.BooleanType()),
                    ]
                )
            ),
        )
    ]
)


def parse_lines(log: DataFrame) -> DataFrame:
    """table_name, version, entry_id and the parsed line as struct columns."""
    parsed = F.from_json("line", LINE_SCHEMA)
    return log.select("table_name", "version", "entry_id", parsed.alias("j")).select(
        "table_name", "version", "entry_id", "j.protocol", "j.metaData", "j.add", "j.commitInfo"
    )


def schema_fields(schema_string) -> F.Column:
    """The fields array of a schemaString (JSON text)."""
    return F.from_json(schema_string, SCHEMA_STRING).getField("fields")


def _num_records(stats) -> F.Column:
    return F.get_json_object(stats, "$.numRecords").cast("long")


def table_version(lines: DataFrame) -> DataFrame:
    """The current (largest) version of each table."""
    return lines.groupBy("table_name").agg(F.max("version").alias("version"))


def latest_metadata(lines: DataFrame) -> DataFrame:
    """Per table, the metaData line with the largest version (then the last entry)."""
    md = lines.where(F.col("metaData").isNotNull())
    best = F.max(F.struct("version", "entry_id", F.col("metaData.schemaString").alias("s"))).alias("_b")
    return md.groupBy("table_name").agg(best).select("table_name", F.col("_b.version").alias("version"), F.col("_b.s").alias("schemaString"))


def table_schema(lines: DataFrame) -> DataFrame:
    """Each table's current columns: position, name, type as written and nullability."""
    latest = latest_metadata(lines)
    return latest.select("table_name", F.posexplode(schema_fields("schemaString")).alias("position", "f")).select(
        "table_name",
        F.col("position").cast("int").alias("position"),
        F.col("f.name").alias("column_name"),
        F.col("f.type").alias("data_type"),
        F.col("f.nullable").alias("nullable"),
    )


def table_files(lines: DataFrame) -> DataFrame:
    """Every added data file with its size, record count (null without stats) and time."""
    adds = lines.where(F.col("add").isNotNull())
    return adds.select(
        "table_name",
        "version",
        F.col("add.path").alias("path"),
        F.col("add.size").alias("size"),
        _num_records(F.col("add.stats")).alias("num_records"),
        F.timestamp_millis(F.col("add.modificationTime")).alias("modified_at"),
    )


def _adds_per_commit(lines: DataFrame) -> DataFrame:
    adds = lines.where(F.col("add").isNotNull())
    return adds.groupBy("table_name", "version").agg(
        F.count(F.lit(1)).alias("files_added"),
        F.sum(_num_records(F.col("add.stats"))).alias("records_added"),
    )


def table_history(lines: DataFrame) -> DataFrame:
    """One row per commit: time, operation, write mode and what it added."""
    commits = lines.where(F.col("commitInfo").isNotNull()).select(
        "table_name",
        "version",
        F.timestamp_millis(F.col("commitInfo.timestamp")).alias("committed_at"),
        F.col("commitInfo.operation").alias("operation"),
        F.col("commitInfo.operationParameters").getItem("mode").alias("mode"),
    )
    return commits.join(_adds_per_commit(lines), ["table_name", "version"], "left").select(
        "table_name", "version", "committed_at", "operation", "mode",
        F.coalesce(F.col("files_added"), F.lit(0)).alias("files_added"), "records_added",
    )


def audit_tables(lines: DataFrame) -> DataFrame:
    """Per table: version, current schema width, commits and their time span, files and records."""
    per_table = lines.groupBy("table_name").agg(
        F.max("version").alias("version"),
        F.count("commitInfo").alias("commits"),
        F.timestamp_millis(F.min("commitInfo.timestamp")).alias("first_commit"),
        F.timestamp_millis(F.max("commitInfo.timestamp")).alias("last_commit"),
        F.count("add").alias("files"),
        F.sum(_num_records(F.col("add.stats"))).alias("records"),
        F.count_if(F.col("add").isNotNull() & F.col("add.stats").isNull()).alias("files_without_stats"),
    )
    width = latest_metadata(lines).select("table_name", F.size(schema_fields("schemaString")).alias("columns"))
    return per_table.join(width, "table_name", "left").select(
        "table_name", "version", F.col("columns").cast("int").alias("columns"), "commits",
        "first_commit", "last_commit", "files", "records", "files_without_stats",
    )


def schema_changes(lines: DataFrame) -> DataFrame:
    """Every metaData line: its schema width and the columns added or removed since the previous one."""
    md = lines.where(F.col("metaData").isNotNull()).select(
        "table_name", "version", "entry_id", schema_fields("metaData.schemaString").getField("name").alias("names")
    )
    prev = F.lag("names").over(Window.partitionBy("table_name").orderBy("version", "entry_id"))
    md = md.withColumn("_prev", prev)
    added = F.when(F.col("_prev").isNull(), F.col("names")).otherwise(
        F.filter("names", lambda n: ~F.array_contains(F.col("_prev"), n))
    )
    removed = F.when(F.col("_prev").isNull(), F.array().cast("array<string>")).otherwise(
        F.filter("_prev", lambda n: ~F.array_contains(F.col("names"), n))
    )
    return md.select(
        "table_name", "version", F.size("names").cast("int").alias("columns"), added.alias("added"), removed.alias("removed")
    )
