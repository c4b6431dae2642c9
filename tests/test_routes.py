"""Timetable, probe and place-name jobs against their expected-result SQL."""

import pytest
from expected_rows import assert_same_rows

from transitlake.jobs import routes

CASES = [
    ("read_routes", routes.READ_ROUTES_SQL),
    ("route_offsets", routes.ROUTE_OFFSETS_SQL),
    ("route_segments", routes.ROUTE_SEGMENTS_SQL),
    ("route_validation", routes.ROUTE_VALIDATION_SQL),
    ("resample_routes", routes.RESAMPLE_ROUTES_SQL),
    ("interpolate_positions", routes.INTERPOLATE_POSITIONS_SQL),
    ("segment_join", routes.SEGMENT_JOIN_SQL),
    ("first_match", routes.FIRST_MATCH_SQL),
    ("within_route", routes.WITHIN_ROUTE_SQL),
    ("positions_at_probes", routes.POSITIONS_AT_PROBES_SQL),
    ("to_ping_records", routes.TO_PING_RECORDS_SQL),
    ("write_jsonl", routes.WRITE_JSONL_SQL),
    ("grid_ping_records", routes.GRID_PING_RECORDS_SQL),
    ("elapsed_seconds", routes.ELAPSED_SECONDS_SQL),
    ("seconds_of_day", routes.SECONDS_OF_DAY_SQL),
    ("format_local_iso", routes.FORMAT_LOCAL_ISO_SQL),
    ("ping_id", routes.PING_ID_SQL),
    ("place_name", routes.PLACE_NAME_SQL),
    ("refresh_place_names", routes.REFRESH_PLACE_NAMES_SQL),
    ("lookup_places", routes.LOOKUP_PLACES_SQL),
    ("distinct_lookup_keys", routes.DISTINCT_LOOKUP_KEYS_SQL),
    ("missing_place_keys", routes.MISSING_PLACE_KEYS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_route_jobs_match_expected(spark, sf001, name, sql):
    assert_same_rows(getattr(routes, name)(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_route_jobs_odd_rows(spark, odd, name, sql):
    assert_same_rows(getattr(routes, name)(spark, odd), sql, odd)


@pytest.mark.parametrize("job,name", [(routes.read_routes, "route_stops"), (routes.resample_routes, "route_grid")])
def test_every_route_is_kept_or_rejected(spark, sf001, monkeypatch, job, name):
    folders = {}
    monkeypatch.setattr(routes, "work_dir", lambda s, n, made=routes.work_dir: folders.setdefault(n, made(s, n)))
    kept = {r.route_id for r in job(spark, sf001).select("route_id").distinct().collect()}
    rejected = {r.route_id: r.reason for r in spark.read.parquet(f"{folders[name]}/rejected").collect()}
    status = {r.route_id: r.status for r in routes.route_validation(spark, sf001).collect()}
    assert "unparsable" in rejected.values() and not kept & set(rejected)
    assert kept | set(rejected) == set(status)
    assert all(status[route] == reason for route, reason in rejected.items())
