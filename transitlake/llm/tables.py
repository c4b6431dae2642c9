"""Intermediate tables, removed once they have served, and taking rows out of a table."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.runtime import work_dir

# The folders that `saved` has written on the way to the result being made, if `saved_result` makes one.
_on_the_way: ContextVar[list[str] | None] = ContextVar("on_the_way", default=None)


# Whether Spark removes a query's shuffle files when it ends, not at some later garbage collection of the driver.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Writes df to a new folder under the session's shared folder; returns the table read back, and the folder.

    The shuffle files of the write go at once: a job of many such steps would fill the disks with them.
    """
    spark, path = df.sparkSession, work_dir(df.sparkSession, name)
    before = spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path), path


def remove(spark: SparkSession, path: str) -> None:
    """Removes a folder that `stored` has written in this run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Writes df out and reads it back, which cuts its lineage."""
    table, path = stored(df, name)
    if (folders := _on_the_way.get()) is not None:
        folders.append(path)
    return table


def saved_result(spark: SparkSession, make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Saves the table that make returns, then removes all tables that were saved on the way to it."""
    folders: list[str] = []
    outer = _on_the_way.set(folders)
    try:
        table, path = stored(make(), name)
    finally:
        _on_the_way.reset(outer)
        for folder in folders:
            remove(spark, folder)
    if (outside := _on_the_way.get()) is not None:
        outside.append(path)
    return table


def without_rows(docs: DataFrame, found: DataFrame) -> DataFrame:
    """docs without the rows whose doc_id and text hash (version, by xxhash64) are in found; null ids match each other.

    found grows with docs, so it is never sent to all executors.
    """
    keyed = docs.withColumn("_version", F.xxhash64("text"))
    found = found.select("doc_id", "version").distinct()
    same = keyed["_version"].eqNullSafe(found["version"]) & keyed["doc_id"].eqNullSafe(found["doc_id"])
    return keyed.join(found.hint("merge"), same, "left_anti").drop("_version")
