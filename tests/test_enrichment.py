"""The enrichment jobs against their expected-result SQL."""

import pytest
from expected_rows import assert_same_rows, duck

from transitlake.jobs import enrichment

CASES = [
    ("enrich_pings_load", enrichment.ENRICHED_SENSOR_ROWS_SQL),
    ("read_pings", enrichment.READ_PINGS_SQL),
    ("parse_event_time", enrichment.PARSE_EVENT_TIME_SQL),
    ("request_window", enrichment.REQUEST_WINDOW_SQL),
    ("coordinate_key", enrichment.COORDINATE_KEY_SQL),
    ("parse_tags", enrichment.PARSE_TAGS_SQL),
    ("format_tags", enrichment.FORMAT_TAGS_SQL),
    ("conform_sensor_schema", enrichment.CONFORM_SENSOR_SCHEMA_SQL),
    ("attach_measures", enrichment.ATTACH_MEASURES_SQL),
    ("split_failed", enrichment.SPLIT_FAILED_SQL),
    ("reject_summary", enrichment.REJECT_SUMMARY_SQL),
    ("nearest_join", enrichment.NEAREST_JOIN_SQL),
    ("asof_join", enrichment.ASOF_JOIN_SQL),
    ("time_band_join", enrichment.TIME_BAND_JOIN_SQL),
    ("closest_per_key", enrichment.CLOSEST_PER_KEY_SQL),
    ("feed_coverage_gaps", enrichment.FEED_COVERAGE_GAPS_SQL),
    ("feed_gap_runs", enrichment.FEED_GAP_RUNS_SQL),
    ("stale_feed_cells", enrichment.STALE_FEED_CELLS_SQL),
    ("recover_unmatched_pings", enrichment.RECOVER_UNMATCHED_PINGS_SQL),
    ("route_exposure_by_hour", enrichment.ROUTE_EXPOSURE_BY_HOUR_SQL),
    ("refresh_sensor_table", enrichment.REFRESH_SENSOR_TABLE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_enrichment_jobs_match_expected(spark, sf001, name, sql):
    assert_same_rows(getattr(enrichment, name)(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_enrichment_jobs_odd_rows(spark, odd, name, sql):
    assert_same_rows(getattr(enrichment, name)(spark, odd), sql, odd)


def test_closest_per_key_equals_nearest_with_limit(spark, sf001):
    """Time band then arg-min equals the nearest join limited to one hour, over distinct pings."""
    from pyspark.sql import functions as F

    near = enrichment.nearest_join(spark, sf001).where(F.abs("gap_s") <= 3600)
    near = near.select("stopId", "event_ts", "lat_key", "lon_key", F.col("air_utc").alias("datetime_utc"), "gap_s").distinct()
    best = enrichment.closest_per_key(spark, sf001).select("stopId", "event_ts", "lat_key", "lon_key", "datetime_utc", "gap_s")
    assert near.exceptAll(best).count() == 0 and best.exceptAll(near).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_distinct_place_keys_within_bound(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    got = {r["day"]: (r["approx_keys"], r["exact_rows"]) for r in enrichment.approx_distinct_place_keys(spark, data_dir).collect()}
    exact = duck(data_dir).sql(enrichment.EXACT_DISTINCT_PLACE_KEYS_SQL).fetchall()
    assert len(got) == len(exact)
    for day, keys, rows in exact:
        approx, n = got[day]
        assert n == rows
        assert abs(approx - keys) <= 0.05 * keys
