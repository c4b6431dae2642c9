"""Global ordinal numbering without a single-task sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.runtime import cut_lineage


def rank_distinct(values: DataFrame, column: str, name: str) -> DataFrame:
    """0-based ascending rank of each distinct non-null value of `column`.

    The distinct values are range-partitioned and numbered within each
    partition; the row counts of all earlier partitions (one small row per
    partition, a bounded broadcast) give each partition's offset. No task
    holds more than one range of values. The distinct values are
    materialised first, so the input is scanned once (range partitioning
    samples the small distinct set, not the input), and the partition
    assignment is checkpointed so that a recomputation after a lost executor
    gives the same numbers.
    """
    d = cut_lineage(values.select(column).where(F.col(column).isNotNull()).distinct())
    d = cut_lineage(d.repartitionByRange(column).withColumn("_p", F.spark_partition_id()))
    local = d.withColumn("_i", F.row_number().over(Window.partitionBy("_p").orderBy(column)) - 1)
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        d.groupBy("_p")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .select("_p", "_off")
    )
    return local.join(F.broadcast(offsets), "_p").select(column, (F.col("_off") + F.col("_i")).cast("int").alias(name))
