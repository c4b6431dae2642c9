"""Physical stops, exposure over rides, the history of air values and the table by day."""

import os
from datetime import datetime, timedelta, timezone

import pytest
from expected_rows import assert_same_rows

from transitlake.jobs import feeds, lake, routes
from transitlake.operators.graph import connected
from transitlake.operators.spatial import physical_stops
from transitlake.schemas import AIR_MEASURES, SENSOR_COLUMNS, SENSOR_SCHEMA
from transitlake.sources.feeds import land_hourly, value_history
from transitlake.tables import sensor

CASES = [
    (feeds.air_value_history, feeds.AIR_VALUE_HISTORY_SQL),
    (routes.ride_exposure, routes.RIDE_EXPOSURE_SQL),
    (routes.physical_stops, routes.PHYSICAL_STOPS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_expected(spark, folder, request, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_long_chains_are_connected(spark):
    """Made-up edges: a chain in mixed order, a ring, a star and a loop."""
    order = [(i * 37) % 101 for i in range(101)]
    edges = list(zip(order, order[1:])) + [(200 + i, 200 + (i + 1) % 9) for i in range(9)] + [(399, 300 + i) for i in range(50)] + [(500, 500)]
    got = dict(tuple(r) for r in connected(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 0 for i in range(101)} | {200 + i: 200 for i in range(9)} | {300 + i: 300 for i in range(50)} | {399: 300}


def test_stops_are_linked_through_others(spark):
    """Made-up stops: a row of them 20 m apart, one 30 m off, the date line, a pole, and records without a place."""
    step = 20 / 111_194.93
    rows = [("b", i, 21.0 + i * step, 105.0) for i in range(6)] + [("a", 7, 21.0 + 2 * step, 105.0), ("a", 8, 21.0 + 6.5 * step, 105.0)]
    rows += [("c", 0, 0.0, 179.99995), ("c", 1, 0.0, -179.99995), ("d", 0, 90.0, 0.0), ("d", 1, 89.9999, 120.0), ("e", 0, None, 1.0), ("e", 1, float("nan"), 1.0)]
    stops = spark.createDataFrame(rows, "route_id string, seq int, stopLat double, stopLon double")
    got = {(r.route_id, r.seq): (r.first_route_id, r.first_seq, r.stops, r.routes) for r in physical_stops(stops).collect()}
    row = {("b", i): ("a", 7, 7, 2) for i in range(6)} | {("a", 7): ("a", 7, 7, 2)}
    assert got == row | {("a", 8): ("a", 8, 1, 1), ("c", 0): ("c", 0, 2, 1), ("c", 1): ("c", 0, 2, 1), ("d", 0): ("d", 0, 2, 1), ("d", 1): ("d", 0, 2, 1)}
    assert physical_stops(stops.limit(0)).count() == 0


def test_history_gives_the_hours_of_any_time(spark):
    """Made-up answers for one hour: a repeated value, one that returns, two at once, and zeros of either sign."""
    t0 = datetime(2025, 10, 1, tzinfo=timezone.utc)
    values = [(1, 0, 5.0), (2, 1, 5.0), (3, 2, 6.0), (4, 3, 5.0), (5, 3, 0.0), (6, 4, -0.0), (7, 5, float("nan")), (8, 6, float("nan")), (9, 7, 1.0)]
    rows = [(i, 2100, 10500, t0 + timedelta(hours=h), 0, 3600, 3600, *[[v]] * 6) for i, h, v in values]
    keys = "response_id long, lat_key long, lon_key long, fetched_at timestamp, start_s long, end_s long, step_s long"
    responses = spark.createDataFrame(rows, f"{keys}, {', '.join(f'{m} array<float>' for m in AIR_MEASURES)}")
    history = value_history(responses, AIR_MEASURES).cache()
    assert history.count() == 5
    for hour in range(8):
        t = f"timestamp '{(t0 + timedelta(hours=hour)).isoformat()}'"
        valid = history.where(f"valid_from <= {t} and (valid_to is null or valid_to > {t})").select("carbon_monoxide").collect()
        assert valid == land_hourly(responses.where(f"fetched_at <= {t}"), AIR_MEASURES).select("carbon_monoxide").collect()


def test_compacted_days(spark, sf0001):
    days = lake.compact_sensor_table(spark, sf0001).cache()
    assert_same_rows(days, lake.COMPACTED_DAYS_SQL, sf0001, columns=["event_date", "records", "loads"])
    assert {r.files for r in days.collect()} == {1}


def test_large_days_have_several_files(spark, tmp_path):
    """Made-up rows: 900 equal ones on one local day and a late one of the day before."""
    ping = lambda at, load: tuple({"datetime": at, "load_id": load}.get(c) for c in SENSOR_COLUMNS)
    rows = [ping("2025-10-02T00:30:00+07:00", i % 3) for i in range(900)] + [ping("2025-10-01T16:59:59Z", 2)]
    source, target = str(tmp_path / "loads"), str(tmp_path / "days")
    sensor.write_loads(spark.createDataFrame(rows, SENSOR_SCHEMA), source)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        sensor.compact_by_day(spark, source, target, rows_per_file=100)
    finally:
        spark.conf.unset(merging)
    got = {str(r.event_date): (r.records, r.loads) for r in sensor.table_days(spark, target).collect()}
    assert got == {"2025-10-02": (900, 3), "2025-10-01": (1, 1)}
    assert 1 < len([f for f in os.listdir(f"{target}/event_date=2025-10-02") if f.endswith(".parquet")]) <= 9
    assert sorted(map(str, spark.read.parquet(target).select(*SENSOR_COLUMNS).collect())) == sorted(map(str, sensor.read_table(spark, source).collect()))
