"""Locates probes that arrive out of order, up to a limit on how late they may be.

How late a probe is depends on every probe that arrived before it, in this batch
or an earlier one. Spark's own watermark only moves between batches, so its
result would change with their borders. Here three values are kept after each
batch: the latest arrival time, the greatest event time among probes that
arrived before it, and the greatest among those that arrived at it. Together
with a running maximum inside the batch they give each probe its own watermark,
whichever way the probes are cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from transitlake.plans.positions import POSITION_COLUMNS, positions_streaming, static_segments
from transitlake.runtime import cut_lineage
from transitlake.schemas import ARRIVAL_SCHEMA
from transitlake.sources import file_stream

MICROS = 1_000_000
STATE = T.StructType([T.StructField(n, T.LongType()) for n in ("arrived_us", "before_us", "at_us")])
LATE_POSITION_COLUMNS = [*POSITION_COLUMNS, "arrived_at"]


def greatest_before(rows: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """Adds the greatest non-null `value` among all rows whose `order` (a long) is strictly smaller.

    The rows are range-partitioned by `order`, which keeps equal ones together. Each
    partition has a running maximum of its own, and the greatest values of the
    partitions before it, one number each, complete it; so no task sees all rows.
    """
    placed = cut_lineage(rows.repartitionByRange(order).withColumn("_p", F.spark_partition_id()))
    earlier = Window.partitionBy("_p").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    tops = placed.groupBy("_p").agg(F.max(value).alias("_top"))
    tops = tops.withColumn("_earlier", F.max("_top").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1))).drop("_top")
    found = placed.withColumn("_own", F.max(value).over(earlier)).join(F.broadcast(tops), "_p")
    return found.withColumn(name, F.greatest("_own", "_earlier")).drop("_p", "_own", "_earlier")


def split_late(batch: DataFrame, state: tuple | None, delay_s: float) -> tuple[DataFrame, tuple | None]:
    """The probes of a batch that are in time, and the state after it.

    A probe's watermark is the greatest ts of all probes with an earlier arrived_at,
    less delay_s. It is in time unless its ts is before that. Batches must follow
    each other in order of arrived_at; equal times may be split over them.
    """
    timed = batch.withColumns({"_a": F.unix_micros("arrived_at"), "_t": F.unix_micros("ts")})
    seen = greatest_before(timed, "_a", "_t", "_seen")
    arrived, before, at = state or (None, None, None)
    # What arrived at the last batch's latest time counts only for later arrivals.
    known = F.when(F.col("_a") > F.lit(arrived), F.greatest(F.lit(before).cast("long"), F.lit(at).cast("long"))).otherwise(F.lit(before).cast("long"))
    mark = F.greatest("_seen", known) - F.lit(int(delay_s * MICROS))
    in_time = seen.where(F.col("ts").isNotNull() & (mark.isNull() | (F.col("_t") >= mark))).drop("_a", "_t", "_seen")

    latest = timed.agg(F.max("_a")).first()[0]
    if latest is None:
        return in_time, state
    sums = timed.agg(F.max(F.when(F.col("_a") < latest, F.col("_t"))), F.max(F.when(F.col("_a") == latest, F.col("_t")))).first()
    most = lambda *values: max((v for v in values if v is not None), default=None)
    if arrived is not None and latest == arrived:
        return in_time, (latest, most(before, sums[0]), most(at, sums[1]))
    return in_time, (latest, most(before, at, sums[0]), sums[1])


def _state_after(spark: SparkSession, folder: str, batch_id: int) -> tuple | None:
    if batch_id < 0:
        return None
    rows = spark.read.schema(STATE).parquet(f"{folder}/batch={batch_id}").collect()
    return tuple(rows[0]) if rows and rows[0].arrived_us is not None else None


def read_arrivals(spark: SparkSession, folder: str, file_pattern: str = "*.parquet", max_files: int | None = 1) -> DataFrame:
    """Probes with their arrival time, from files that arrive in a folder in that order.

    Without max_files a batch takes all files that are there, whose order then does not matter.
    """
    return file_stream(spark, ARRIVAL_SCHEMA, file_pattern, max_files).parquet(folder)


def start_late_positions(arrivals: DataFrame, route_files: DataFrame, places: DataFrame, out: str, delay_s: float = 3600,
                         interval: str | None = None) -> StreamingQuery:
    """Appends the positions of probes that are in time to <out>/data, one folder for each batch.

    The checkpoint and the state after each batch lie beside the data. A batch that
    is run again starts from the state before it and replaces its own folder, so a
    restart goes on from the watermark reached and adds only rows of new probes.
    Without an interval the stream ends when all files are read.
    """
    spark = arrivals.sparkSession
    segs, names = cut_lineage(static_segments(route_files)), cut_lineage(places)

    def append(batch: DataFrame, batch_id: int) -> None:
        in_time, state = split_late(batch, _state_after(spark, f"{out}/state", batch_id - 1), delay_s)
        positions_streaming(in_time, segs, names, keep=["arrived_at"]).write.mode("overwrite").parquet(f"{out}/data/batch={batch_id}")
        kept = spark.createDataFrame([state or (None, None, None)], STATE)
        kept.coalesce(1).write.mode("overwrite").parquet(f"{out}/state/batch={batch_id}")

    writer = arrivals.writeStream.foreachBatch(append).option("checkpointLocation", f"{out}/checkpoint")
    return (writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)).start()
