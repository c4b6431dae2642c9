"""Streaming jobs: probes located as they arrive, positions appended as JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlake.jobs.routes import POSITIONS_AT_PROBES_SQL, _places, _route_files
from transitlake.jobs import expected_sql as X
from transitlake.jobs.common import landed_hours
from transitlake.runtime import work_dir
from transitlake.schemas import PING_RECORD_SCHEMA
from transitlake.sources import input_pattern
from transitlake.streaming import late_probes
from transitlake.streaming import positions as stream
from transitlake.tables.jsonl import read_jsonl


def _probe_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream.read_probe_stream(spark, input_pattern(data_dir, "probes"), max_files=None)


def stream_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate probes arriving as a stream on the static timetables; read the appended positions back."""
    positions = stream.stream_positions(_probe_stream(spark, data_dir), _route_files(spark, data_dir), _places(spark, data_dir))
    out = work_dir(spark, "stream_positions")
    query = stream.start_positions(positions, f"{out}/data", f"{out}/checkpoint", available_now=True)
    query.awaitTermination()
    return spark.read.parquet(f"{out}/data")


_FORWARD = " WHERE route_id NOT IN (SELECT route_id FROM route_flags WHERE has_backwards)"
STREAM_POSITIONS_SQL = POSITIONS_AT_PROBES_SQL + _FORWARD


def stream_positions_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate streaming probes and append their ping records as JSON lines every 30 seconds."""
    positions = stream.stream_positions(_probe_stream(spark, data_dir), _route_files(spark, data_dir), _places(spark, data_dir))
    out = work_dir(spark, "stream_jsonl")
    query = stream.stream_to_jsonl(positions, f"{out}/data", f"{out}/checkpoint")
    query.processAllAvailable()
    query.stop()
    return read_jsonl(spark, f"{out}/data", PING_RECORD_SCHEMA)


STREAM_POSITIONS_JSONL_SQL = (
    X.ROUTE_QUERY_CTES
    + " SELECT stopId, 'VNM' AS countryIso, 'vietnam' AS countryUrl, 'random' AS stopName, 'bus' AS stopTypeGroup, "
    "stopLat, stopLon, '' AS stopDesc, datetime, {'name': place_name} AS tags FROM positions" + _FORWARD
)


def late_probe_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate probes as they arrive, out of order; those more than an hour behind what was seen before give no row."""
    arrivals = late_probes.read_arrivals(spark, input_pattern(data_dir, "probe_arrivals"), max_files=None)
    out = work_dir(spark, "late_positions")
    late_probes.start_late_positions(arrivals, _route_files(spark, data_dir), _places(spark, data_dir), out).awaitTermination()
    return spark.read.parquet(f"{out}/data").select(*late_probes.LATE_POSITION_COLUMNS)


# Probes that are not late, in place of all probes.
_IN_TIME = (
    "WITH in_time AS (SELECT * FROM (SELECT *, max(ts) OVER (ORDER BY arrived_at RANGE BETWEEN UNBOUNDED PRECEDING "
    "AND INTERVAL 1 MICROSECOND PRECEDING) AS seen FROM probe_arrivals) WHERE seen IS NULL OR ts >= seen - INTERVAL 3600 SECOND), "
)
LATE_PROBE_POSITIONS_SQL = (
    "SELECT f.*, a.arrived_at FROM ("
    + STREAM_POSITIONS_SQL.replace("WITH ", _IN_TIME, 1).replace("FROM probes p", "FROM in_time p")
    + ") f JOIN probe_arrivals a USING (probe_id)"
)


def stream_enriched_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate probes as they arrive and append each position with the air and weather around it."""
    positions = stream.stream_positions(_probe_stream(spark, data_dir), _route_files(spark, data_dir), _places(spark, data_dir))
    enriched = stream.enrich_positions(positions, landed_hours(spark, data_dir, "air"), landed_hours(spark, data_dir, "weather"))
    out = work_dir(spark, "enriched_positions")
    stream.start_positions(enriched, f"{out}/data", f"{out}/checkpoint", available_now=True).awaitTermination()
    return spark.read.parquet(f"{out}/data")


STREAM_ENRICHED_POSITIONS_SQL = (
    f"WITH located AS ({STREAM_POSITIONS_SQL}), hours AS ({X.ENRICHMENT_CTES} SELECT * FROM observations) "
    f"SELECT p.probe_id, p.route_id, p.ts, p.stopLat, p.stopLon, p.place_name, {', '.join(f'o.{m}' for m in X.AIR + X.WEATHER)} "
    f"FROM located p JOIN hours o ON o.lat_key = {X.key_sql('p.stopLat', 2)} AND o.lon_key = {X.key_sql('p.stopLon', 2)} "
    "AND abs(epoch_us(p.ts) - epoch_us(o.datetime_utc)) <= 3600000000 "
    "QUALIFY row_number() OVER (PARTITION BY p.probe_id ORDER BY abs(epoch_us(p.ts) - epoch_us(o.datetime_utc)), o.datetime_utc) = 1"
)
