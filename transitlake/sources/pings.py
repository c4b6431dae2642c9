"""Ping sources: delivered CSV files, or a table holding their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.schemas import PING_COLUMNS, PING_CSV_SCHEMA

DELIVERED_SUFFIX = ".csv"


def read_pings(spark: SparkSession, folder: str, multiline: bool = False) -> DataFrame:
    """Scan the ping files of one folder: only names ending in .csv, no recursion.

    The schema is declared, never inferred; text passes through unchanged
    (no trimming, no parsing of datetime or tags). Quoted values may contain
    commas and doubled quotes. source_file is the name of the file a row came
    from, so rows stay traceable to their delivery.
    """
    df = (
        spark.read.schema(PING_CSV_SCHEMA)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("pathGlobFilter", f"*{DELIVERED_SUFFIX}")
        .option("recursiveFileLookup", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(folder)
    )
    return df.select(*PING_CSV_SCHEMA.fieldNames(), F.col("_metadata.file_name").alias("source_file"))


def delivered_pings(pings: DataFrame) -> DataFrame:
    """Rows of a ping table whose source file is a finished delivery (name ends in .csv).

    Unfinished uploads such as '....csv.tmp' are skipped, the same rule
    read_pings applies to file names.
    """
    return pings.where(F.col("source_file").endswith(DELIVERED_SUFFIX)).select(*PING_COLUMNS)
