"""Keeps an enriched table up to date when feed responses come late or are revised.

A table kept this way has one load for each delivered file, and a register of
which load holds which file in a folder beside its loads. A refresh enriches the
pings with the readings known now and compares every file's rows with its load
through counts and sums of row hashes, which need no shuffle of the rows. Only
loads that differ are compared row by row, and only those are written again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.operators.ranking import rank_distinct
from transitlake.plans.enrich import classify_with, sensor_rows, split_failed
from transitlake.runtime import cut_lineage, written
from transitlake.schemas import MEASURES, PING_FIELDS, SENSOR_COLUMNS
from transitlake.tables.sensor import LOAD, read_table, write_loads

# Spark leaves folders that begin with an underscore out of a table.
REGISTER = "_files"
FILE = "source_file"


def _register(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{FILE} string, {LOAD} int").parquet(f"{path}/{REGISTER}")


def _kept(pings: DataFrame, ranges: DataFrame) -> DataFrame:
    """The table rows of all kept pings, written once for the steps that read them."""
    kept, _ = split_failed(classify_with(pings, ranges))
    return written(sensor_rows(kept), "enriched_rows")


def _write(rows: DataFrame, files: DataFrame, path: str) -> None:
    write_loads(rows.join(files, FILE).select(*SENSOR_COLUMNS), path)


def build_table(pings: DataFrame, ranges: DataFrame, path: str) -> None:
    """Writes the enriched table (see observation_ranges for `ranges`) with its register of files."""
    rows = _kept(pings, ranges)
    rank_distinct(rows, FILE, LOAD).write.parquet(f"{path}/{REGISTER}")
    _write(rows, _register(pings.sparkSession, path), path)


def _hashes(by: str, rows: DataFrame) -> DataFrame:
    """Count and two sums of 64-bit hashes of each group's rows: equal for equal rows in any order."""
    columns = [F.col(c) + 0.0 if dict(rows.dtypes)[c] == "double" else F.col(c) for c in PING_FIELDS + MEASURES]
    # Adding zero makes -0.0 equal to 0.0, and as hashes skip nulls, where they are is hashed too.
    parts = [*columns, F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in PING_FIELDS + MEASURES])]
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), *parts).cast("decimal(38,0)"))
    return rows.groupBy(by).agg(F.count("*").alias("rows"), total(1).alias("one"), total(2).alias("two"))


def _is(when: str, value: Column) -> Column:
    return F.when(F.col("_when") == when, value)


def _changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """Per file, how many rows are added, revised and unchanged; both sides hold FILE and the table's columns.

    Rows of a file that agree in all ping fields have the same time and place, so they have the same measures too.
    """
    columns = [FILE, *PING_FIELDS, *MEASURES]
    both = before.select(*columns, F.lit("before").alias("_when")).union(now.select(*columns, F.lit("now").alias("_when")))
    measures = F.struct(*[F.col(m) for m in MEASURES])
    rows = both.groupBy(FILE, *PING_FIELDS).agg(
        F.count(_is("before", F.lit(1))).alias("was"), F.count(_is("now", F.lit(1))).alias("n"),
        F.max(_is("before", measures)).alias("old"), F.max(_is("now", measures)).alias("new"),
    )
    same = F.lit(True)
    for m in MEASURES:
        same = same & F.col(f"old.{m}").eqNullSafe(F.col(f"new.{m}"))
    kind = F.when(F.col("was") == 0, "added").when(same, "unchanged").otherwise("revised")
    count = lambda name: F.sum(F.when(kind == name, F.col("n")).otherwise(0)).alias(name)
    return rows.groupBy(FILE).agg(count("added"), count("revised"), count("unchanged"))


def refresh_table(pings: DataFrame, ranges: DataFrame, path: str) -> DataFrame:
    """Brings a table of build_table up to date with new observation ranges and returns what changed.

    The result has one row for each file with added or revised rows: source_file,
    added, revised, unchanged. Loads of other files are not touched, and without a
    difference nothing is written. A file that had no load yet gets the next number.
    Should a refresh break off, the next one finds and writes what is missing.
    """
    spark = pings.sparkSession
    files = _register(spark, path)
    stored = _hashes(LOAD, read_table(spark, path)).join(files, LOAD).drop(LOAD)
    enriched = _kept(pings, ranges)
    now = _hashes(FILE, enriched).withColumnRenamed(FILE, "_file")
    differs = F.lit(False)
    for c in ("rows", "one", "two"):
        differs = differs | ~now[c].eqNullSafe(stored[c])
    changed = cut_lineage(now.join(stored, now["_file"] == stored[FILE], "left").where(differs).select(F.col("_file").alias(FILE)))
    if changed.isEmpty():
        return spark.createDataFrame([], f"{FILE} string, added long, revised long, unchanged long")

    new_files = changed.join(files, FILE, "left_anti")
    if not new_files.isEmpty():
        next_load = (files.agg(F.max(LOAD)).first()[0] if not files.isEmpty() else -1) + 1
        numbered = rank_distinct(new_files, FILE, LOAD).withColumn(LOAD, (F.col(LOAD) + next_load).cast("int"))
        numbered.write.mode("append").parquet(f"{path}/{REGISTER}")
        files = _register(spark, path)
    touched = files.join(changed, FILE)
    rows = enriched.join(changed, FILE, "left_semi")
    # The old rows are read before their loads are replaced.
    report = cut_lineage(_changes(read_table(spark, path).join(touched, LOAD), rows))
    _write(rows, touched, path)
    return report
