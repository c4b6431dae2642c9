"""Jobs of the enrichment flow: ping files in, load-partitioned sensor table out.

Also the building blocks of that flow as separate jobs (time parsing, cells,
tags, the temporal joins, rejects) and the planning queries that decide which
feed cells and hours still need to be requested.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.functions import (
    coordinate_key as key_expr,
    format_tags as format_tags_expr,
    local_date,
    local_hour,
    parse_event_time as parse_expr,
    parse_tags as parse_tags_expr,
    request_window as window_expr,
)
from transitlake.jobs import expected_sql as X
from transitlake.jobs.common import landed_hours, pings
from transitlake.operators import lookup, temporal
from transitlake.operators.spatial import snap_to_stops
from transitlake.plans import enrich as plan
from transitlake.plans import refresh
from transitlake.plans.estimation import estimate_hours
from transitlake.plans.recovery import recover_from_neighbours
from transitlake.runtime import work_dir
from transitlake.schemas import CELL, PING_COLUMNS
from transitlake.sources import read_input
from transitlake.sources.feeds import land_air_hourly, land_weather_hourly
from transitlake.sources.routes import read_routes
from transitlake.tables.sensor import read_table, write_loads

E = X.ENRICHMENT_CTES
PING_COLS_SQL = ", ".join(PING_COLUMNS)


def _air(spark, data_dir):
    return land_air_hourly(read_input(spark, data_dir, "air_responses"))


def _weather(spark, data_dir):
    return land_weather_hourly(read_input(spark, data_dir, "weather_responses"))


def build_sensor_table(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    """Enrich every delivered ping, write one load per file, return (table path, rejects).

    The rejected pings stay beside the loads, in _outcomes/rejected=true, with their reasons.
    """
    path = work_dir(spark, "bus_sensor")
    air, weather = (landed_hours(spark, data_dir, feed) for feed in ("air", "weather"))
    rows, rejected = plan.enrich_pings(pings(spark, data_dir), air, weather, f"{path}/_outcomes")
    write_loads(rows, path)
    return path, rejected


def enrich_pings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered ping with its nearest air hour (within 1 h) and that hour's weather.

    Rows are appended as one load per delivered file (load_id is the file's
    rank by name among files with a kept row); the result is the written
    table read back.
    """
    path, _ = build_sensor_table(spark, data_dir)
    return read_table(spark, path)


ENRICHED_SENSOR_ROWS_SQL = E + " SELECT * FROM sensor_rows"


def read_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered ping rows, text exactly as stored; unfinished uploads skipped."""
    return pings(spark, data_dir)


READ_PINGS_SQL = f"SELECT {PING_COLS_SQL} FROM pings WHERE ends_with(source_file, '.csv')"


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ping's time text parsed to a UTC instant (null when unreadable)."""
    return read_input(spark, data_dir, "pings").select("stopId", "datetime", parse_expr("datetime").alias("event_ts"))


PARSE_EVENT_TIME_SQL = f"SELECT stopId, datetime, {X.event_ts_sql('datetime')} AS event_ts FROM pings"


def request_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each timed ping's feed request window, one hour either side, as UTC minute text."""
    timed = pings(spark, data_dir).withColumn("event_ts", parse_expr("datetime")).where(F.col("event_ts").isNotNull())
    start, end = window_expr("event_ts")
    return timed.select("stopId", "event_ts", start.alias("window_start"), end.alias("window_end"))


REQUEST_WINDOW_SQL = E + (
    " SELECT stopId, event_ts, strftime(make_timestamp(epoch_us(event_ts) - 3600000000), '%Y-%m-%dT%H:%M') AS window_start, "
    "strftime(make_timestamp(epoch_us(event_ts) + 3600000000), '%Y-%m-%dT%H:%M') AS window_end "
    "FROM ping_events WHERE event_ts IS NOT NULL"
)


def coordinate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ping's coordinates as six-decimal integer lookup keys."""
    return read_input(spark, data_dir, "pings").select(
        "stopId", "stopLat", "stopLon", key_expr("stopLat").alias("lat_key"), key_expr("stopLon").alias("lon_key")
    )


COORDINATE_KEY_SQL = (
    f"SELECT stopId, stopLat, stopLon, {X.key_sql('stopLat', 6)} AS lat_key, {X.key_sql('stopLon', 6)} AS lon_key FROM pings"
)


def parse_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ping's tag name, read from JSON or Python-dict text."""
    return read_input(spark, data_dir, "pings").select("stopId", "tags", parse_tags_expr("tags").alias("name"))


PARSE_TAGS_SQL = f"SELECT stopId, tags, {X.parse_tags_sql('tags')} AS name FROM pings"


def format_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed tag name written back as JSON text."""
    parsed = parse_tags(spark, data_dir)
    return parsed.select("stopId", "name", format_tags_expr("name").alias("tags_json"))


FORMAT_TAGS_SQL = (
    f"SELECT stopId, name, {X.format_tags_sql('name')} AS tags_json FROM "
    f"(SELECT stopId, {X.parse_tags_sql('tags')} AS name FROM pings)"
)


def conform_sensor_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered pings in the sensor table's ten-column form."""
    return plan.conform_sensor_schema(pings(spark, data_dir))


CONFORM_SENSOR_SCHEMA_SQL = (
    "SELECT stopId, countryIso, countryUrl, stopName, stopTypeGroup, stopLat, stopLon, "
    f"{X.description_number_sql('stopDesc')} AS stopDesc, datetime, {X.format_tags_sql(X.parse_tags_sql('tags'))} AS tags "
    "FROM pings WHERE ends_with(source_file, '.csv')"
)


def _classified(spark, data_dir):
    return plan.classify_pings(pings(spark, data_dir), _air(spark, data_dir), _weather(spark, data_dir))


def attach_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched pings with the eleven measures attached (reading time dropped)."""
    kept, _ = plan.split_failed(_classified(spark, data_dir))
    return plan.attach_measures(kept)


ATTACH_MEASURES_SQL = E + f" SELECT {PING_COLS_SQL}, {', '.join(X.AIR + X.WEATHER)} FROM ping_outcomes WHERE outcome = 'kept'"


def split_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings that enrichment rejects, each with the first reason that applies."""
    _, rejected = plan.split_failed(_classified(spark, data_dir))
    return rejected.select(*PING_COLUMNS, "reject_reason")


SPLIT_FAILED_SQL = E + f" SELECT {PING_COLS_SQL}, outcome AS reject_reason FROM ping_outcomes WHERE outcome <> 'kept'"


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept and rejected by reason, per delivered file."""
    return plan.reject_summary(_classified(spark, data_dir))


REJECT_SUMMARY_SQL = E + " SELECT source_file, outcome, count(*) AS rows FROM ping_outcomes GROUP BY ALL"


def route_exposure_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and greatest carbon monoxide and nitrogen dioxide per route and local hour of day, over the enriched pings."""
    kept, _ = plan.split_failed(_classified(spark, data_dir))
    values = [(name, F.col("obs")[measure]) for name, measure in (("co", "carbon_monoxide"), ("no2", "nitrogen_dioxide"))]
    stats = [f(value).alias(f"{name}_{kind}") for name, value in values for kind, f in (("mean", F.avg), ("max", F.max))]
    return kept.groupBy("route_id", local_hour("event_ts").alias("hour_local")).agg(F.count("*").alias("pings"), *stats)


ROUTE_EXPOSURE_BY_HOUR_SQL = E + (
    " SELECT route_id, CAST(hour(make_timestamp(epoch_us(event_ts) + 25200000000)) AS INTEGER) AS hour_local, count(*) AS pings, "
    "avg(carbon_monoxide) AS co_mean, max(carbon_monoxide) AS co_max, avg(nitrogen_dioxide) AS no2_mean, "
    "max(nitrogen_dioxide) AS no2_max FROM ping_outcomes WHERE outcome = 'kept' GROUP BY ALL"
)


def recover_unmatched_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings without a reading in their own cell, with the best reading of a neighbouring cell."""
    ranges = plan.observation_ranges(_air(spark, data_dir), _weather(spark, data_dir))
    _, rejected = plan.split_failed(plan.classify_with(pings(spark, data_dir), ranges))
    return recover_from_neighbours(rejected.where("reject_reason = 'no_reading'").select("stopId", "event_ts", *CELL), ranges)


RECOVER_UNMATCHED_PINGS_SQL = E + (
    " SELECT p.stopId, p.event_ts, p.lat_key, p.lon_key, o.lat_key AS air_lat_key, o.lon_key AS air_lon_key, "
    f"o.datetime_utc AS air_utc, {', '.join(f'o.{m}' for m in X.AIR + X.WEATHER)} FROM ping_outcomes p JOIN observations o "
    "ON abs(o.lat_key - p.lat_key) <= 1 AND abs(o.lon_key - p.lon_key) <= 1 "
    "AND abs(epoch_us(p.event_ts) - epoch_us(o.datetime_utc)) <= 3600000000 WHERE p.outcome = 'no_reading' "
    "QUALIFY row_number() OVER (PARTITION BY p.ping_row ORDER BY abs(o.lat_key - p.lat_key) + abs(o.lon_key - p.lon_key), "
    "abs(epoch_us(p.event_ts) - epoch_us(o.datetime_utc)), o.datetime_utc, o.lat_key, o.lon_key) = 1"
)


def snap_pings_to_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered ping with the nearest timetabled stop of its route, and how far away it is."""
    stops = read_routes(read_input(spark, data_dir, "route_files"))
    return snap_to_stops(pings(spark, data_dir), stops).select("stopId", "route_id", "seq", "stop_name", "distance_m")


SNAP_PINGS_TO_STOPS_SQL = (
    "WITH " + X.PING_EVENTS_CTE + ", " + X.ROUTE_CTES
    + ", near AS (SELECT p.ping_row, s.seq, s.stopName, 2 * 6371000 * asin(sqrt("
    "pow(sin(radians(s.stopLat - p.stopLat) / 2), 2) + cos(radians(p.stopLat)) * cos(radians(s.stopLat)) "
    "* pow(sin(radians(s.stopLon - p.stopLon) / 2), 2))) AS distance_m FROM ping_events p JOIN route_stops s "
    "ON s.route_id = p.route_id AND s.stopLat IS NOT NULL AND s.stopLon IS NOT NULL AND p.stopLat IS NOT NULL "
    "AND p.stopLon IS NOT NULL QUALIFY row_number() OVER (PARTITION BY p.ping_row ORDER BY distance_m, s.seq) = 1) "
    "SELECT p.stopId, p.route_id, n.seq, n.stopName AS stop_name, n.distance_m FROM ping_events p LEFT JOIN near n USING (ping_row)"
)

REFRESHED_FROM = datetime(2025, 10, 20, tzinfo=timezone.utc)


def refresh_sensor_table(spark: SparkSession, data_dir: str, as_of: datetime = REFRESHED_FROM) -> DataFrame:
    """Build the table from the responses known at as_of, bring it up to date with all of them, and report the change per file."""
    known = lambda feed: read_input(spark, data_dir, f"{feed}_responses").where(F.col("fetched_at") <= F.lit(as_of))
    path, rows = work_dir(spark, "bus_sensor"), pings(spark, data_dir)
    refresh.build_table(rows, plan.observation_ranges(land_air_hourly(known("air")), land_weather_hourly(known("weather"))), path)
    return refresh.refresh_table(rows, plan.observation_ranges(_air(spark, data_dir), _weather(spark, data_dir)), path)


_KNOWN = "(SELECT * FROM {}_responses WHERE fetched_at <= TIMESTAMPTZ '2025-10-20 00:00:00+00')"
_E_BEFORE = E.replace("FROM air_responses", "FROM " + _KNOWN.format("air")).replace("FROM weather_responses", "FROM " + _KNOWN.format("weather"))
REFRESH_SENSOR_TABLE_SQL = (
    f"WITH was AS ({_E_BEFORE} SELECT * FROM ping_outcomes), now AS ({E} SELECT * FROM ping_outcomes), "
    "kinds AS (SELECT n.source_file, w.outcome <> 'kept' AS added, "
    + " OR ".join(f"n.{m} IS DISTINCT FROM w.{m}" for m in X.AIR + X.WEATHER)
    + " AS differs FROM now n JOIN was w USING (ping_row) WHERE n.outcome = 'kept') "
    "SELECT source_file, count(*) FILTER (added) AS added, count(*) FILTER (NOT added AND differs) AS revised, "
    "count(*) FILTER (NOT added AND NOT differs) AS unchanged FROM kinds GROUP BY ALL HAVING bool_or(added OR differs)"
)


def _timed_cell_pings(spark, data_dir):
    located = plan.with_event_cell(pings(spark, data_dir))
    return located.where(F.col("event_ts").isNotNull() & F.col("lat_key").isNotNull() & F.col("lon_key").isNotNull())


def nearest_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each timed, located ping with the air hour of its cell nearest in time (no limit)."""
    j = temporal.nearest_join(
        _timed_cell_pings(spark, data_dir), _air(spark, data_dir), CELL, "event_ts", "datetime_utc", ["carbon_monoxide"], match="m"
    )
    return j.select(
        "stopId", "event_ts", "lat_key", "lon_key",
        F.col("m.datetime_utc").alias("air_utc"),
        ((F.unix_micros("event_ts") - F.unix_micros("m.datetime_utc")) / 1e6).alias("gap_s"),
        F.col("m.carbon_monoxide").alias("carbon_monoxide"),
    )


NEAREST_JOIN_SQL = E + (
    " SELECT p.stopId, p.event_ts, p.lat_key, p.lon_key, a.datetime_utc AS air_utc, "
    "(epoch_us(p.event_ts) - epoch_us(a.datetime_utc)) / 1e6 AS gap_s, a.carbon_monoxide "
    "FROM ping_events p LEFT JOIN air_hours a ON p.lat_key = a.lat_key AND p.lon_key = a.lon_key "
    "WHERE p.event_ts IS NOT NULL AND p.lat_key IS NOT NULL AND p.lon_key IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY p.ping_row "
    "ORDER BY abs(epoch_us(p.event_ts) - epoch_us(a.datetime_utc)), a.datetime_utc) = 1"
)


def asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each air hour with the latest weather hour of its cell at or before it."""
    return plan.air_with_weather(_air(spark, data_dir), _weather(spark, data_dir))


ASOF_JOIN_SQL = E + " SELECT * EXCLUDE (response_id) FROM observations"


def time_band_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a timed, located ping and an air hour of its cell within one hour."""
    j = temporal.time_band_join(
        _timed_cell_pings(spark, data_dir), _air(spark, data_dir), CELL, "event_ts", "datetime_utc", ["carbon_monoxide"]
    )
    return j.select("stopId", "event_ts", "lat_key", "lon_key", "datetime_utc", "carbon_monoxide")


TIME_BAND_JOIN_SQL = E + (
    " SELECT p.stopId, p.event_ts, p.lat_key, p.lon_key, a.datetime_utc, a.carbon_monoxide "
    "FROM ping_events p JOIN air_hours a ON p.lat_key = a.lat_key AND p.lon_key = a.lon_key "
    "AND abs(epoch_us(p.event_ts) - epoch_us(a.datetime_utc)) <= 3600000000"
)


def closest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct ping, the candidate reading within one hour with the least gap."""
    pairs = time_band_join(spark, data_dir).withColumn(
        "gap_s", (F.unix_micros("event_ts") - F.unix_micros("datetime_utc")) / 1e6
    )
    key = ["stopId", "event_ts", "lat_key", "lon_key"]
    best = temporal.closest_per_key(pairs, key, "gap_s", "datetime_utc", ["datetime_utc", "gap_s", "carbon_monoxide"])
    return best.select(*key, "datetime_utc", "gap_s", "carbon_monoxide")


CLOSEST_PER_KEY_SQL = E + (
    " SELECT DISTINCT p.stopId, p.event_ts, p.lat_key, p.lon_key, "
    "first(a.datetime_utc ORDER BY abs(epoch_us(p.event_ts) - epoch_us(a.datetime_utc)), a.datetime_utc) AS datetime_utc, "
    "first((epoch_us(p.event_ts) - epoch_us(a.datetime_utc)) / 1e6 ORDER BY abs(epoch_us(p.event_ts) - epoch_us(a.datetime_utc)), a.datetime_utc) AS gap_s, "
    "first(a.carbon_monoxide ORDER BY abs(epoch_us(p.event_ts) - epoch_us(a.datetime_utc)), a.datetime_utc) AS carbon_monoxide "
    "FROM ping_events p JOIN air_hours a ON p.lat_key = a.lat_key AND p.lon_key = a.lon_key "
    "AND abs(epoch_us(p.event_ts) - epoch_us(a.datetime_utc)) <= 3600000000 GROUP BY ALL"
)


def feed_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells and whole UTC hours within an hour of some ping that no valid air response covers."""
    hour_us = 3600 * 1_000_000
    t = F.unix_micros("event_ts")
    lo = F.ceil((t - F.lit(hour_us)) / F.lit(float(hour_us))).cast("long")
    hi = F.floor((t + F.lit(hour_us)) / F.lit(float(hour_us))).cast("long")
    needed = (
        _timed_cell_pings(spark, data_dir)
        .select(*CELL, F.explode(F.sequence(lo, hi)).alias("_h"))
        .groupBy(*CELL, "_h")
        .agg(F.count(F.lit(1)).alias("pings"))
        .withColumn("hour_utc", F.timestamp_seconds(F.col("_h") * 3600))
    )
    have = _air(spark, data_dir).select(*CELL, F.col("datetime_utc").alias("hour_utc"))
    return needed.join(have, [*CELL, "hour_utc"], "left_anti").select(*CELL, "hour_utc", "pings")


FEED_COVERAGE_GAPS_SQL = E + (
    ", needed AS (SELECT lat_key, lon_key, to_timestamp(h * 3600) AS hour_utc, count(*) AS pings FROM "
    "(SELECT lat_key, lon_key, unnest(range(CAST(ceil((epoch_us(event_ts) - 3600000000) / 3600000000.0) AS BIGINT), "
    "CAST(floor((epoch_us(event_ts) + 3600000000) / 3600000000.0) AS BIGINT) + 1)) AS h FROM ping_events "
    "WHERE event_ts IS NOT NULL AND lat_key IS NOT NULL AND lon_key IS NOT NULL) GROUP BY ALL) "
    "SELECT n.* FROM needed n WHERE NOT EXISTS (SELECT 1 FROM air_hours a WHERE a.lat_key = n.lat_key "
    "AND a.lon_key = n.lon_key AND a.datetime_utc = n.hour_utc)"
)


def estimate_missing_air(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated carbon monoxide for every hour that pings need and no answer covers, and for one known hour in five.

    Those known hours (held_out) are kept from the estimates, so they show how good the others are.
    """
    hours = (F.unix_seconds("datetime_utc") / 3600).cast("long")
    whole = landed_hours(spark, data_dir, "air").where((F.unix_micros("datetime_utc") % 3_600_000_000 == 0) & F.col("carbon_monoxide").isNotNull())
    known = whole.select(*CELL, F.col("datetime_utc").alias("hour_utc"), "carbon_monoxide", (F.pmod(F.col("lat_key") + F.col("lon_key") + hours, F.lit(5)) == 0).alias("held_out"))
    gaps = feed_coverage_gaps(spark, data_dir).select(*CELL, "hour_utc", F.lit(False).alias("held_out"))
    wanted = gaps.union(known.where("held_out").select(*gaps.columns))
    return estimate_hours(wanted, known.where("NOT held_out"), landed_hours(spark, data_dir, "weather"))


# The hours to estimate; held-out ones with their value and a plain guess, the mean of the other known values at that hour of day.
ESTIMATED_HOURS_SQL = (
    f"WITH gaps AS ({FEED_COVERAGE_GAPS_SQL}), hours AS ({E} SELECT lat_key, lon_key, datetime_utc AS hour_utc, carbon_monoxide AS co, "
    "epoch_us(datetime_utc) // 3600000000 AS h FROM air_hours WHERE carbon_monoxide IS NOT NULL AND epoch_us(datetime_utc) % 3600000000 = 0), "
    "guesses AS (SELECT h % 24 AS of_day, avg(co) AS guess FROM hours WHERE (lat_key + lon_key + h) % 5 <> 0 GROUP BY ALL) "
    "SELECT lat_key, lon_key, hour_utc, false AS held_out, NULL AS co, NULL AS guess FROM gaps UNION ALL "
    "SELECT lat_key, lon_key, hour_utc, true, co, guess FROM hours LEFT JOIN guesses ON of_day = h % 24 WHERE (lat_key + lon_key + h) % 5 = 0"
)


def feed_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive missing air hours per cell: first and last missing hour and the run length.

    Back-fill requests ask for a time range, so single missing hours are
    collapsed into runs. Each cell's missing hours are numbered in time order;
    hour index minus number is constant within a run and grows across runs, so
    a grouping on it yields the runs. The numbering splits a cell with many
    missing hours over several tasks.
    """
    gaps = feed_coverage_gaps(spark, data_dir).withColumn("_h", (F.unix_seconds("hour_utc") / 3600).cast("long"))
    numbered = temporal.order_series(gaps, CELL, "_h", "_rn")
    return (
        numbered.groupBy(*CELL, (F.col("_h") - F.col("_rn")).alias("_run"))
        .agg(
            F.min("hour_utc").alias("start_utc"),
            F.max("hour_utc").alias("end_utc"),
            F.count(F.lit(1)).alias("hours"),
        )
        .select(*CELL, "start_utc", "end_utc", "hours")
    )


FEED_GAP_RUNS_SQL = (
    f"WITH gaps AS ({FEED_COVERAGE_GAPS_SQL}), "
    "g AS (SELECT lat_key, lon_key, CAST(epoch(hour_utc) / 3600 AS BIGINT) AS h FROM gaps), "
    "starts AS (SELECT * FROM g WHERE NOT EXISTS (SELECT 1 FROM g p WHERE p.lat_key = g.lat_key "
    "AND p.lon_key = g.lon_key AND p.h = g.h - 1)), "
    "ends AS (SELECT * FROM g WHERE NOT EXISTS (SELECT 1 FROM g n WHERE n.lat_key = g.lat_key "
    "AND n.lon_key = g.lon_key AND n.h = g.h + 1)) "
    "SELECT s.lat_key, s.lon_key, to_timestamp(s.h * 3600) AS start_utc, to_timestamp(min(e.h) * 3600) AS end_utc, "
    "min(e.h) - s.h + 1 AS hours FROM starts s JOIN ends e ON e.lat_key = s.lat_key AND e.lon_key = s.lon_key "
    "AND e.h >= s.h GROUP BY s.lat_key, s.lon_key, s.h"
)

STALE_AS_OF = datetime(2025, 10, 20, tzinfo=timezone.utc)
STALE_TTL_S = 3600


def stale_feed_cells(spark: SparkSession, data_dir: str, as_of: datetime = STALE_AS_OF, ttl_s: int = STALE_TTL_S) -> DataFrame:
    """Cells pings need whose air answers are older than ttl_s at as_of (re-request these)."""
    needed = _timed_cell_pings(spark, data_dir).groupBy(*CELL).agg(F.count(F.lit(1)).alias("pings"))
    responses = read_input(spark, data_dir, "air_responses")
    at = F.lit(as_of).cast("timestamp")
    last = responses.where(F.col("fetched_at") <= at).groupBy(*CELL).agg(F.max("fetched_at").alias("last_fetched_at"))
    stale = lookup.missing_keys(needed, responses, as_of=at, ttl_s=ttl_s)
    return stale.join(last, CELL, "left").select(*CELL, "pings", "last_fetched_at")


STALE_FEED_CELLS_SQL = E + (
    ", needed AS (SELECT lat_key, lon_key, count(*) AS pings FROM ping_events WHERE event_ts IS NOT NULL "
    "AND lat_key IS NOT NULL AND lon_key IS NOT NULL GROUP BY ALL) "
    "SELECT n.lat_key, n.lon_key, n.pings, (SELECT max(fetched_at) FROM air_responses r WHERE r.lat_key = n.lat_key "
    "AND r.lon_key = n.lon_key AND r.fetched_at <= TIMESTAMPTZ '2025-10-20 00:00:00+00') AS last_fetched_at "
    "FROM needed n WHERE NOT EXISTS (SELECT 1 FROM air_responses r WHERE r.lat_key = n.lat_key AND r.lon_key = n.lon_key "
    "AND r.fetched_at BETWEEN TIMESTAMPTZ '2025-10-19 23:00:00+00' AND TIMESTAMPTZ '2025-10-20 00:00:00+00')"
)


def approx_distinct_place_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per local day, an estimate (within a few percent) of distinct six-decimal keys pings touch.

    HyperLogLog sketches merge map-side, so sizing place lookups costs one
    pass with no shuffle of the keys themselves.
    """
    timed = pings(spark, data_dir).withColumn("event_ts", parse_expr("datetime"))
    timed = timed.where(F.col("event_ts").isNotNull() & F.col("stopLat").isNotNull() & F.col("stopLon").isNotNull())
    keyed = lookup.with_coordinate_keys(timed, "stopLat", "stopLon").withColumn("day", local_date("event_ts"))
    return keyed.groupBy("day").agg(
        F.approx_count_distinct(F.struct("lat_key", "lon_key"), rsd=0.01).cast("double").alias("approx_keys"),
        F.count(F.lit(1)).alias("exact_rows"),
    )


# Exact counterpart of approx_distinct_place_keys, for checking the estimate.
EXACT_DISTINCT_PLACE_KEYS_SQL = E + (
    " SELECT CAST(make_timestamp(epoch_us(event_ts) + 25200000000) AS DATE) AS day, "
    f"count(DISTINCT ({X.key_sql('stopLat', 6)}, {X.key_sql('stopLon', 6)})) AS exact_keys, count(*) AS exact_rows "
    "FROM ping_events WHERE event_ts IS NOT NULL AND stopLat IS NOT NULL AND stopLon IS NOT NULL GROUP BY ALL"
)

