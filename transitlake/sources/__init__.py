"""Readers and landing steps for every input of the pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table stored as <data_dir>/<name>.parquet."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def input_pattern(data_dir: str, name: str) -> str:
    """The path of an input table for a file stream, whether the table is one file or a folder of files.

    A file stream takes a plain path for a folder, and a pattern for either. This one matches the table alone.
    """
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def file_stream(spark: SparkSession, schema: StructType, file_pattern: str, max_files: int | None) -> DataStreamReader:
    """A reader of files as they arrive, max_files in a batch at most; without it a batch takes all that are there."""
    stream = spark.readStream.schema(schema).option("pathGlobFilter", file_pattern)
    return stream if max_files is None else stream.option("maxFilesPerTrigger", max_files)
