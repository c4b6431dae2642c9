"""JSON-lines sink for position records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_jsonl(df: DataFrame, path: str) -> None:
    """Append one JSON object per line to a folder; never overwrites earlier lines.

    Null fields are written as null rather than omitted, and non-ASCII text
    (such as Vietnamese letters) is written as itself, not as escapes.
    """
    df.write.mode("append").option("ignoreNullFields", "false").json(path)


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder of JSON lines with a declared schema."""
    return spark.read.schema(schema).json(path)
