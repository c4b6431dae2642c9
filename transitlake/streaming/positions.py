"""Streaming positions: probes arrive as a stream; timetables and place names are static.

The stream plan is a chain of stream-static joins (probe to segment, position
to place name) with no aggregation, so it keeps no per-probe state between
micro-batches. Only routes whose stop times never decrease are used: their
half-open segment ranges match each probe at most once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from transitlake.functions import cell_key
from transitlake.operators.temporal import match_nearest
from transitlake.plans.enrich import DEFAULT_TOLERANCE_S, observation_ranges
from transitlake.plans.positions import positions_streaming, static_segments, to_ping_records
from transitlake.runtime import written
from transitlake.schemas import CELL, MEASURES, PROBE_SCHEMA
from transitlake.sources import file_stream

TICK = "30 seconds"


def read_probe_stream(spark: SparkSession, folder: str, file_pattern: str = "*.parquet", max_files: int | None = 1) -> DataFrame:
    """Probe rows from Parquet files arriving in a folder, a few files per micro-batch (None: all that are there)."""
    return file_stream(spark, PROBE_SCHEMA, file_pattern, max_files).parquet(folder)


def stream_positions(probes: DataFrame, route_files: DataFrame, places: DataFrame) -> DataFrame:
    """Named positions of streaming probes (same columns as the batch positions).

    Timetables and place names are worked out once, before the stream starts.
    """
    return positions_streaming(probes, written(static_segments(route_files)), written(places))


def start_positions(positions: DataFrame, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append positions to a Parquet folder, exactly once per probe through the checkpoint."""
    writer = positions.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=TICK)
    return writer.start(path)


def stream_to_jsonl(positions: DataFrame, path: str, checkpoint: str, interval: str = TICK,
                    available_now: bool = False) -> StreamingQuery:
    """Append the ping records of located probes to a folder of JSON lines every `interval`.

    The file sink commits each micro-batch exactly once through the
    checkpoint, so a restart adds only records of new probes. Null fields
    are written as null and non-ASCII text unescaped.
    """
    writer = (
        to_ping_records(positions)
        .writeStream.format("json")
        .option("ignoreNullFields", "false")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start(path)


ENRICHED_POSITION_COLUMNS = ["probe_id", "route_id", "ts", "stopLat", "stopLon", "place_name"]


def enrich_positions(positions: DataFrame, air_hours: DataFrame, weather_hours: DataFrame, tolerance_s: float = DEFAULT_TOLERANCE_S) -> DataFrame:
    """Streaming positions with the air hour of their cell nearest to ts and that hour's weather; others are left out.

    The hours are turned into ranges once, before the stream starts; each position
    then falls in one range at most, so nothing has to be kept between batches.
    """
    ranges = observation_ranges(air_hours, weather_hours, tolerance_s)
    located = positions.withColumns({"lat_key": cell_key("stopLat"), "lon_key": cell_key("stopLon")})
    found = match_nearest(located, ranges, CELL, "ts", tolerance_s, how="inner", match="obs")
    return found.select(*ENRICHED_POSITION_COLUMNS, *[F.col("obs")[m].alias(m) for m in MEASURES])
