"""Route timetables: JSON arrays of stops whose array position is the stop order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.functions.text import json_value
from transitlake.functions.time import parse_event_time
from transitlake.schemas import ROUTE_STOP_SCHEMA

_STOPS = T.ArrayType(ROUTE_STOP_SCHEMA)


def read_route_files(spark: SparkSession, path: str) -> DataFrame:
    """Load route files (one JSON array per file) as rows of route_id, file_name, body.

    route_id is the file name without its .json suffix.
    """
    df = spark.read.text(path, wholetext=True)
    name = F.col("_metadata.file_name")
    return df.select(
        F.regexp_replace(name, r"\.json$", "").alias("route_id"),
        name.alias("file_name"),
        F.col("value").alias("body"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )


def parsed_stops(body) -> F.Column:
    """The stop array of a route body, or null unless it is a JSON array of objects."""
    b = F.col(body) if isinstance(body, str) else body
    arr = F.from_json(b, _STOPS, {"mode": "PERMISSIVE"})
    # The parser alone would accept a single object, or text after the array.
    is_array = b.rlike(r"^\s*\[") & json_value(b).isNotNull()
    return F.when(is_array & F.forall(arr, lambda s: s.isNotNull()), arr)


def with_parsed_stops(route_files: DataFrame) -> DataFrame:
    """route_files plus a 'stops' array column (null when the body does not parse)."""
    return route_files.withColumn("stops", parsed_stops("body"))


def read_routes(route_files: DataFrame) -> DataFrame:
    """One row per timetabled stop: route_id, seq (0-based array position) and its fields.

    Bodies that are not JSON arrays of objects give no rows; list them with
    unparsable_routes. stop_ts is the stop's datetime parsed to a UTC instant.
    Rows that already carry a parsed 'stops' column are not parsed again.
    """
    parsed = route_files if "stops" in route_files.columns else with_parsed_stops(route_files)
    exploded = parsed.select("route_id", F.posexplode("stops").alias("seq", "stop"))
    return exploded.select(
        "route_id",
        F.col("seq").cast("int").alias("seq"),
        F.col("stop.stopId").alias("stopId"),
        F.col("stop.stopName").alias("stopName"),
        F.col("stop.stopLat").alias("stopLat"),
        F.col("stop.stopLon").alias("stopLon"),
        F.col("stop.datetime").alias("datetime"),
        F.col("stop.tags.name").alias("tags_name"),
        parse_event_time("stop.datetime").alias("stop_ts"),
    )


def unparsable_routes(route_files: DataFrame) -> DataFrame:
    """Route files whose body is not a JSON array of objects, by file_name."""
    parsed = route_files if "stops" in route_files.columns else with_parsed_stops(route_files)
    return (
        parsed.where(F.col("stops").isNull())
        .select("route_id", "file_name", F.lit("unparsable").alias("reason"))
    )
