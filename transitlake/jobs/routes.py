"""Jobs of the positioning flow: timetables, probes and place names.

A bus position at a requested instant is interpolated linearly between the
two timetabled stops around the elapsed time of its run, named from the
place table by its six-decimal coordinate key, and shaped as a ping record.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.functions import (
    elapsed_seconds as elapsed_expr,
    format_local_iso as local_iso_expr,
    ping_id as ping_id_expr,
    place_name as place_name_expr,
    seconds_of_day as seconds_expr,
)
from transitlake.jobs import expected_sql as X
from transitlake.jobs.common import landed_hours
from transitlake.operators import lookup, trajectory
from transitlake.operators.spatial import physical_stops as group_stops
from transitlake.plans import exposure, positions as plan
from transitlake.runtime import work_dir, written
from transitlake.schemas import PING_RECORD_SCHEMA
from transitlake.sources import read_input
from transitlake.sources.routes import read_routes as parse_routes, unparsable_routes, with_parsed_stops
from transitlake.tables.jsonl import read_jsonl, write_jsonl as append_jsonl

W = X.ROUTE_QUERY_CTES


def _route_files(spark, data_dir):
    return read_input(spark, data_dir, "route_files")


def _probes(spark, data_dir):
    return read_input(spark, data_dir, "probes")


def _places(spark, data_dir):
    return lookup.refresh_place_names(read_input(spark, data_dir, "place_responses"))


def _stops(spark, data_dir):
    return parse_routes(_route_files(spark, data_dir))


def _grid(spark, data_dir):
    return plan.resampled(_route_files(spark, data_dir))


def _parsed_files(spark, data_dir):
    """The route files with their stops, parsed once for the results and the rejects."""
    return written(with_parsed_stops(_route_files(spark, data_dir)).drop("body"), "parsed_routes")


def _with_rejects(kept: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """Writes kept rows and rejects to two folders side by side, and reads the kept ones back."""
    out = work_dir(kept.sparkSession, name)
    kept.write.parquet(f"{out}/kept")
    rejected.write.parquet(f"{out}/rejected")
    return kept.sparkSession.read.schema(kept.schema).parquet(f"{out}/kept")


def read_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every timetabled stop with its 0-based array position as seq; files that do not parse are listed beside the stops."""
    files = _parsed_files(spark, data_dir)
    return _with_rejects(parse_routes(files), unparsable_routes(files), "route_stops")


READ_ROUTES_SQL = W + " SELECT route_id, seq, stopId, stopName, stopLat, stopLon, datetime, tags_name, stop_ts FROM route_stops"


def route_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stop's seconds since the first stop of its route."""
    return trajectory.route_offsets(_stops(spark, data_dir)).select("route_id", "seq", "offset_s")


ROUTE_OFFSETS_SQL = W + " SELECT route_id, seq, offset_us / 1e6 AS offset_s FROM route_offsets"


def route_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive stop pairs of every route."""
    return plan.segments(_route_files(spark, data_dir)).select(
        "route_id", "seg", "t1", "t2", "lat1", "lon1", "lat2", "lon2"
    )


ROUTE_SEGMENTS_SQL = W + " SELECT route_id, CAST(seg AS INTEGER) AS seg, t1, t2, lat1, lon1, lat2, lon2 FROM route_segments"


def route_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each route file's stop count and status ('ok' or why it is quarantined)."""
    return trajectory.route_status(_route_files(spark, data_dir))


ROUTE_VALIDATION_SQL = W + " SELECT route_id, file_name, stops, status FROM route_validation"


def resample_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid route on a 30-second grid of interpolated positions; other routes are listed beside it with the reason."""
    files = _parsed_files(spark, data_dir)
    rejected = trajectory.route_status(files).where("status <> 'ok'").select("route_id", "file_name", F.col("status").alias("reason"))
    # One stop gives no segment and so no position.
    return _with_rejects(plan.resampled(files), rejected, "route_grid")


RESAMPLE_ROUTES_SQL = W + " SELECT route_id, elapsed_s, ts, lat, lon FROM resampled"


def interpolate_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each segment's interpolated position at its middle time."""
    return trajectory.interpolate_midpoints(plan.segments(_route_files(spark, data_dir)))


INTERPOLATE_POSITIONS_SQL = W + (
    " SELECT route_id, CAST(seg AS INTEGER) AS seg, (t1 + t2) / 2 AS elapsed_s, "
    "CASE WHEN t2 = t1 THEN 0.0 ELSE ((t1 + t2) / 2 - t1) / (t2 - t1) END AS ratio, "
    "lat1 + (CASE WHEN t2 = t1 THEN 0.0 ELSE ((t1 + t2) / 2 - t1) / (t2 - t1) END) * (lat2 - lat1) AS lat, "
    "lon1 + (CASE WHEN t2 = t1 THEN 0.0 ELSE ((t1 + t2) / 2 - t1) / (t2 - t1) END) * (lon2 - lon1) AS lon "
    "FROM route_segments WHERE t1 IS NOT NULL AND t2 IS NOT NULL AND lat1 IS NOT NULL AND lon1 IS NOT NULL "
    "AND lat2 IS NOT NULL AND lon2 IS NOT NULL"
)


def segment_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each probe's containing segment on routes whose times never decrease (one match at most)."""
    segs = plan.forward_segments(plan.segments(_route_files(spark, data_dir)))
    probes = trajectory.probe_elapsed(_probes(spark, data_dir))
    return trajectory.segment_candidates(probes, segs, closed_first_only=True).select(
        "probe_id", "route_id", "seg", "elapsed_s", "t1", "t2"
    )


SEGMENT_JOIN_SQL = W + (
    " SELECT p.probe_id, p.route_id, CAST(s.seg AS INTEGER) AS seg, (epoch_us(p.ts) - epoch_us(p.start_ts)) / 1e6 AS elapsed_s, "
    "s.t1, s.t2 FROM probes p JOIN route_segments s ON p.route_id = s.route_id AND p.ts IS NOT NULL "
    "AND (s.t1_us < epoch_us(p.ts) - epoch_us(p.start_ts) OR (s.seg = 0 AND s.t1_us <= epoch_us(p.ts) - epoch_us(p.start_ts))) "
    "AND epoch_us(p.ts) - epoch_us(p.start_ts) <= s.t2_us "
    "WHERE p.route_id NOT IN (SELECT route_id FROM route_flags WHERE has_backwards)"
)


def first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each probe's lowest-numbered segment whose closed time range contains it."""
    segs = plan.segments(_route_files(spark, data_dir))
    probes = trajectory.probe_elapsed(_probes(spark, data_dir))
    cands = trajectory.segment_candidates(probes, segs, closed_first_only=False)
    return trajectory.first_segment(cands, keep=["route_id"]).select("probe_id", "route_id", "seg")


FIRST_MATCH_SQL = W + " SELECT probe_id, route_id, CAST(seg AS INTEGER) AS seg FROM probe_matches"


def within_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each probe's time lies within its route's timetable, ends included."""
    probes = _probes(spark, data_dir)
    segs = plan.segments(_route_files(spark, data_dir))
    cands = trajectory.segment_candidates(trajectory.probe_elapsed(probes), segs, closed_first_only=False)
    hits = cands.select("probe_id").distinct().withColumn("inside", F.lit(True))
    return probes.join(hits, "probe_id", "left").select(
        "probe_id", "route_id", F.coalesce(F.col("inside"), F.lit(False)).alias("inside")
    )


WITHIN_ROUTE_SQL = W + (
    " SELECT p.probe_id, p.route_id, m.probe_id IS NOT NULL AS inside FROM probes p "
    "LEFT JOIN probe_matches m ON p.probe_id = m.probe_id"
)


def positions_at_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each probe's interpolated, named position at its requested instant."""
    return plan.positions_at(_probes(spark, data_dir), _route_files(spark, data_dir), _places(spark, data_dir))


POSITIONS_AT_PROBES_SQL = W + " SELECT * FROM positions"


def to_ping_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located positions as ten-field ping records."""
    return plan.to_ping_records(positions_at_probes(spark, data_dir))


PING_RECORDS_SELECT = (
    "SELECT stopId, 'VNM' AS countryIso, 'vietnam' AS countryUrl, 'random' AS stopName, 'bus' AS stopTypeGroup, "
    "stopLat, stopLon, '' AS stopDesc, datetime, {'name': place_name} AS tags FROM "
)
TO_PING_RECORDS_SQL = W + " " + PING_RECORDS_SELECT + "positions"


def ride_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """The air over each whole ride that some probe belongs to, from first stop to last."""
    return exposure.ride_exposure(_probes(spark, data_dir), _grid(spark, data_dir), landed_hours(spark, data_dir, "air"))


RIDE_EXPOSURE_SQL = "WITH " + ", ".join([X.FEED_HOURS_CTES, X.ROUTE_CTES, X.RESAMPLE_CTES]) + (
    ", passed AS (SELECT row_number() OVER () AS n, p.route_id, p.start_ts, epoch_us(p.start_ts) + r.elapsed_s * 1000000 AS at_us, "
    f"{X.key_sql('r.lat', 2)} AS lat_key, {X.key_sql('r.lon', 2)} AS lon_key "
    "FROM (SELECT DISTINCT route_id, start_ts FROM probes) p JOIN resampled r ON r.route_id = p.route_id), "
    "found AS (SELECT p.n, a.carbon_monoxide AS co, a.nitrogen_dioxide AS no2 FROM passed p JOIN air_hours a "
    "ON a.lat_key = p.lat_key AND a.lon_key = p.lon_key AND abs(p.at_us - epoch_us(a.datetime_utc)) <= 3600000000 "
    "QUALIFY row_number() OVER (PARTITION BY p.n ORDER BY abs(p.at_us - epoch_us(a.datetime_utc)), a.datetime_utc) = 1) "
    "SELECT route_id, start_ts, count(*) AS positions, count(f.n) AS matched, avg(co) AS co_mean, max(co) AS co_max, "
    "avg(no2) AS no2_mean, max(no2) AS no2_max FROM passed LEFT JOIN found f USING (n) GROUP BY ALL"
)


def physical_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every timetabled stop record with the physical stop it belongs to: records at most 25 m apart, also through others."""
    return group_stops(_stops(spark, data_dir))


PHYSICAL_STOPS_SQL = "WITH RECURSIVE " + X.ROUTE_CTES + (
    ", records AS (SELECT row_number() OVER (ORDER BY route_id, seq) AS n, route_id, seq, stopLat, stopLon FROM route_stops "
    "WHERE stopLat IS NOT NULL AND stopLon IS NOT NULL), "
    "links AS MATERIALIZED (SELECT a.n AS a, b.n AS b FROM records a JOIN records b ON abs(a.stopLat - b.stopLat) < 0.001 AND 2 * 6371000 * asin(sqrt("
    "pow(sin(radians(b.stopLat - a.stopLat) / 2), 2) + cos(radians(a.stopLat)) * cos(radians(b.stopLat)) "
    "* pow(sin(radians(b.stopLon - a.stopLon) / 2), 2))) <= 25), "
    "reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b), "
    "named AS (SELECT a AS n, min(b) AS root FROM reached GROUP BY a), "
    "sizes AS (SELECT root, count(*) AS stops, count(DISTINCT route_id) AS routes, avg(stopLat) AS lat, avg(stopLon) AS lon "
    "FROM named JOIN records USING (n) GROUP BY root) "
    "SELECT r.route_id, r.seq, f.route_id AS first_route_id, f.seq AS first_seq, s.stops, s.routes, s.lat, s.lon "
    "FROM records r JOIN named USING (n) JOIN sizes s USING (root) JOIN records f ON f.n = root"
)


def write_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the ping records twice to a folder of JSON lines and read the folder back."""
    records = to_ping_records(spark, data_dir)
    out = work_dir(spark, "positions_jsonl")
    append_jsonl(records, out)
    append_jsonl(records, out)
    return read_jsonl(spark, out, PING_RECORD_SCHEMA)


WRITE_JSONL_SQL = W + " " + PING_RECORDS_SELECT + "positions, range(2)"


def grid_ping_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every route's 30-second grid positions as named ping records, appended as JSON lines."""
    records = plan.grid_records(_route_files(spark, data_dir), _places(spark, data_dir))
    out = work_dir(spark, "grid_records")
    append_jsonl(records, out)
    return read_jsonl(spark, out, PING_RECORD_SCHEMA)


GRID_PING_RECORDS_SQL = W + (
    f" SELECT {X.ping_id_sql('r.route_id', 'r.ts')} AS stopId, 'VNM' AS countryIso, 'vietnam' AS countryUrl, "
    "'random' AS stopName, 'bus' AS stopTypeGroup, r.lat AS stopLat, r.lon AS stopLon, '' AS stopDesc, "
    f"{X.local_iso_sql('r.ts')} AS datetime, {{'name': coalesce(pl.name, 'Unknown location')}} AS tags "
    f"FROM resampled r LEFT JOIN places pl ON pl.lat_key = {X.key_sql('r.lat', 6)} AND pl.lon_key = {X.key_sql('r.lon', 6)}"
)


def elapsed_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each probe's signed seconds since its run started."""
    return _probes(spark, data_dir).select("probe_id", elapsed_expr("ts", "start_ts").alias("elapsed_s"))


ELAPSED_SECONDS_SQL = "SELECT probe_id, (epoch_us(ts) - epoch_us(start_ts)) / 1e6 AS elapsed_s FROM probes"


def seconds_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each probe's wall-clock seconds since local midnight at +07:00."""
    return _probes(spark, data_dir).select("probe_id", seconds_expr("ts").alias("seconds"))


SECONDS_OF_DAY_SQL = (
    "SELECT probe_id, CAST(((epoch_us(ts) // 1000000 + 25200) % 86400 + 86400) % 86400 AS INTEGER) AS seconds FROM probes"
)


def format_local_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each probe's instant as ISO 8601 text at +07:00."""
    return _probes(spark, data_dir).select("probe_id", local_iso_expr("ts").alias("datetime"))


FORMAT_LOCAL_ISO_SQL = f"SELECT probe_id, {X.local_iso_sql('ts')} AS datetime FROM probes"


def ping_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each timed probe's deterministic record id from its route and instant."""
    return _probes(spark, data_dir).where(F.col("ts").isNotNull()).select(
        "probe_id", ping_id_expr("route_id", "ts").alias("stopId")
    )


PING_ID_SQL = f"SELECT probe_id, {X.ping_id_sql('route_id', 'ts')} AS stopId FROM probes WHERE ts IS NOT NULL"


def place_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reverse-geocoding reply's place name, or 'Unknown location'."""
    return read_input(spark, data_dir, "place_responses").select(
        "response_id", place_name_expr("status", "body").alias("name")
    )


PLACE_NAME_SQL = (
    "SELECT response_id, CASE WHEN status = 200 AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT' "
    "AND json_type(body->'display_name') = 'VARCHAR' THEN body->>'display_name' ELSE 'Unknown location' END AS name "
    "FROM place_responses"
)


def refresh_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the place table (newest success per key, failures never stored) and read it back."""
    out = work_dir(spark, "places")
    _places(spark, data_dir).write.parquet(out)
    return spark.read.parquet(out)


REFRESH_PLACE_NAMES_SQL = W + " SELECT lat_key, lon_key, name, fetched_at FROM places"


def _resampled_keys(spark, data_dir):
    return lookup.with_coordinate_keys(_grid(spark, data_dir), "lat", "lon")


def lookup_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each resampled position named from the place table by its coordinate key."""
    named = lookup.lookup_places(_resampled_keys(spark, data_dir), _places(spark, data_dir))
    return named.select("route_id", "elapsed_s", "lat_key", "lon_key", "place_name")


LOOKUP_PLACES_SQL = W + (
    f" SELECT r.route_id, r.elapsed_s, {X.key_sql('r.lat', 6)} AS lat_key, {X.key_sql('r.lon', 6)} AS lon_key, "
    "coalesce(pl.name, 'Unknown location') AS place_name FROM resampled r LEFT JOIN places pl "
    f"ON pl.lat_key = {X.key_sql('r.lat', 6)} AND pl.lon_key = {X.key_sql('r.lon', 6)}"
)


def distinct_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """One lookup per distinct coordinate key of the resampled positions."""
    return lookup.distinct_lookup_keys(_resampled_keys(spark, data_dir))


DISTINCT_LOOKUP_KEYS_SQL = W + (
    f" SELECT {X.key_sql('lat', 6)} AS lat_key, {X.key_sql('lon', 6)} AS lon_key, count(*) AS positions "
    "FROM resampled GROUP BY ALL"
)


def missing_place_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinate keys of resampled positions with no stored place name."""
    keys = _resampled_keys(spark, data_dir).select("lat_key", "lon_key").distinct()
    return lookup.missing_keys(keys, _places(spark, data_dir))


MISSING_PLACE_KEYS_SQL = W + (
    f" SELECT DISTINCT {X.key_sql('lat', 6)} AS lat_key, {X.key_sql('lon', 6)} AS lon_key FROM resampled "
    "EXCEPT SELECT lat_key, lon_key FROM places"
)

COORDINATE_LABEL_SCHEMA = T.StructType([T.StructField("name", T.StringType())])


def coordinate_label(keys: pd.DataFrame) -> pd.DataFrame:
    """An offline place lookup: labels a key by its coordinates, for runs without a geocoder.

    Keys outside valid latitude and longitude raise, as a remote service
    would reject them.
    """
    lat = keys["lat_key"] / 1e6
    lon = keys["lon_key"] / 1e6
    if ((lat.abs() > 90) | (lon.abs() > 180)).any():
        raise ValueError("coordinates out of range")
    return pd.DataFrame({"name": [f"{a:.6f}, {b:.6f}" for a, b in zip(lat, lon)]})


def lookup_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every missing place key in parallel and land the answers (failures kept apart)."""
    missing = missing_place_keys(spark, data_dir)
    answers = lookup.lookup_partitions(missing, coordinate_label, COORDINATE_LABEL_SCHEMA, parallelism=8)
    out = work_dir(spark, "place_lookups")
    answers.write.parquet(out)
    return spark.read.parquet(out)

