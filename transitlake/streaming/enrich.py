"""Incremental enrichment: ping files are enriched as they arrive and appended as loads.

Each micro-batch reads one delivered file, matches its pings against the
static observation ranges (built and size-checked once, before the stream
starts) and writes the kept rows as the load numbered by the batch id, into
the folder load_id=<batch id> of the table. A
retried batch rewrites the same load, so the table never doubles rows.

A checkpoint is tied to one table: its first use records the table, a later
use with another table is refused, and a new checkpoint is refused on a
table that already holds data (its batch ids would restart at 0 and replace
existing loads).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from transitlake.plans.enrich import DEFAULT_TOLERANCE_S, classify_with, observation_ranges, sensor_rows, split_failed
from transitlake.schemas import PING_CSV_SCHEMA
from transitlake.sources.pings import DELIVERED_SUFFIX
from transitlake.tables.sensor import LOAD, table_exists

OWNER = "_owner_table"


class CheckpointConflict(RuntimeError):
    """A checkpoint used with a table it does not belong to."""


def claim_checkpoint(spark: SparkSession, checkpoint: str, table_path: str) -> None:
    """Tie a checkpoint to one output table, refusing unsafe combinations."""
    marker = f"{checkpoint.rstrip('/')}/{OWNER}"
    try:
        owner = [r.value for r in spark.read.text(marker).collect()]
    except AnalysisException:
        owner = []
    if owner:
        if owner[0] != table_path:
            raise CheckpointConflict(f"checkpoint {checkpoint} belongs to table {owner[0]}, not {table_path}")
        return
    if table_exists(spark, table_path):
        raise CheckpointConflict(f"refusing a new checkpoint on non-empty table {table_path}")
    spark.createDataFrame([(table_path,)], "value string").coalesce(1).write.text(marker)


def read_ping_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Delivered ping files (*.csv only, declared schema) as a stream, one file per batch by default."""
    stream = (
        spark.readStream.schema(PING_CSV_SCHEMA)
        .option("header", True)
        .option("escape", '"')
        .option("pathGlobFilter", f"*{DELIVERED_SUFFIX}")
        .option("maxFilesPerTrigger", files_per_batch)
        .csv(landing)
    )
    return stream.withColumn("source_file", F.col("_metadata.file_name"))


def stream_enrich(
    spark: SparkSession,
    landing: str,
    air_hours: DataFrame,
    weather_hours: DataFrame,
    table_path: str,
    checkpoint: str,
    tolerance_s: float = DEFAULT_TOLERANCE_S,
    available_now: bool = True,
    interval: str = "30 seconds",
) -> StreamingQuery:
    """Start enriching files arriving in `landing` into the load-partitioned table at table_path."""
    claim_checkpoint(spark, checkpoint, table_path)
    ranges = observation_ranges(air_hours, weather_hours, tolerance_s)
    # The enrichment plan is declared once on the stream (a stream-static join
    # against the written ranges); each micro-batch only writes its rows.
    kept, _ = split_failed(classify_with(read_ping_stream(spark, landing), ranges, tolerance_s))
    rows = sensor_rows(kept).drop("source_file")
    root = table_path.rstrip("/")

    def append(batch: DataFrame, batch_id: int) -> None:
        # The batch's load folder is replaced whole, so a retried batch rewrites the same load.
        batch.write.mode("overwrite").parquet(f"{root}/{LOAD}={batch_id}")

    writer = rows.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
