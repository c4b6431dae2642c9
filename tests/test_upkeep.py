"""Refreshing and auditing the sensor table, and giving pings places and readings near them."""

import math
import os
from datetime import datetime, timedelta, timezone

import pytest
from expected_rows import assert_same_rows

from transitlake.functions import format_tags, parse_tags
from transitlake.jobs import enrichment, lake
from transitlake.operators.spatial import snap_to_stops
from transitlake.operators.temporal import nearest_ranges
from transitlake.plans import refresh
from transitlake.plans.enrich import observation_ranges
from transitlake.plans.recovery import recover_from_neighbours
from transitlake.schemas import AIR_MEASURES, CELL, MEASURES, PING_SCHEMA, WEATHER_MEASURES

T0 = datetime(2025, 10, 1, tzinfo=timezone.utc)


def table_files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def hours(spark, rows):
    """Made-up air and weather hours from (lat_key, lon_key, hour, carbon monoxide)."""
    keys = "lat_key long, lon_key long, datetime_utc timestamp"
    air = spark.createDataFrame([(a, b, T0 + timedelta(hours=h), *[co] * 6) for a, b, h, co in rows], f"{keys}, {', '.join(f'{m} double' for m in AIR_MEASURES)}")
    weather = spark.createDataFrame([(a, b, T0 + timedelta(hours=h), *[None] * 5) for a, b, h, _ in rows], f"{keys}, {', '.join(f'{m} double' for m in WEATHER_MEASURES)}")
    return observation_ranges(air, weather)


def test_refresh_rewrites_only_loads_that_change(spark, tmp_path):
    """Made-up files: one gets a revised hour, one its first hour, one stays, and one has a value that turns from 0.0 to -0.0."""
    ping = lambda lat, hour, file: ("s", None, None, None, None, lat, 105.0, None, f"2025-10-01T{hour:02}:10:00Z", None, "r", file)
    rows = [ping(21.0, 1, "a.csv")] * 3 + [ping(21.0, 5, "a.csv"), ping(22.0, 1, "b.csv"), ping(23.0, 1, "c.csv"), ping(24.0, 1, "d.csv"), ping(24.0, 9, "b.csv"), ping(25.0, 1, "e.csv")]
    pings, path = spark.createDataFrame(rows, PING_SCHEMA), str(tmp_path / "table")
    before = [(2100, 10500, 1, 1.0), (2100, 10500, 5, None), (2300, 10500, 1, 7.0), (2400, 10500, 1, 0.0)]
    after = [(2100, 10500, 1, 2.0), (2100, 10500, 5, None), (2200, 10500, 1, 3.0), (2300, 10500, 1, 7.0), (2400, 10500, 1, -0.0), (2400, 10500, 9, 4.0)]
    refresh.build_table(pings, hours(spark, before), path)
    old = table_files(path)
    report = {tuple(r) for r in refresh.refresh_table(pings, hours(spark, after), path).collect()}
    assert report == {("a.csv", 0, 3, 1), ("b.csv", 2, 0, 0)}
    new = table_files(path)
    assert {f for f in old if new.get(f) != old[f]} == {f for f in old if "load_id=0" in f}
    held = sorted((r.load_id, r.carbon_monoxide) for r in spark.read.parquet(path).select("load_id", "carbon_monoxide").collect() if r.carbon_monoxide is not None)
    assert held == [(0, 2.0)] * 3 + [(1, 7.0), (2, 0.0), (3, 3.0), (3, 4.0)]
    assert refresh.refresh_table(pings, hours(spark, after), path).count() == 0
    assert table_files(path) == new


def test_refreshed_table_equals_one_built_anew(spark, sf0001, monkeypatch):
    paths = []
    monkeypatch.setattr(enrichment, "work_dir", lambda s, name, made=enrichment.work_dir: paths.append(made(s, name)) or paths[-1])
    assert enrichment.refresh_sensor_table(spark, sf0001).count() > 0
    table = spark.read.parquet(paths[0]).select(*refresh.SENSOR_COLUMNS)
    sql = enrichment.ENRICHED_SENSOR_ROWS_SQL
    assert_same_rows(table.drop("load_id"), sql, sf0001)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_audit_after_a_repeated_load(spark, folder, request):
    path = request.getfixturevalue(folder)
    audit = lake.audit_sensor_table(spark, path).cache()
    assert_same_rows(audit.select("load_id", "version", "records"), lake.AUDITED_LOADS_SQL, path)
    rows = audit.collect()
    files = [f for r in rows for f in r.files]
    assert len(files) == len(set(files)) and all(r.files and r.bytes > 0 for r in rows)
    assert max(r.written_at for r in rows) == next(r.written_at for r in rows if r.load_id == 0)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_snapped_pings(spark, folder, request):
    path = request.getfixturevalue(folder)
    assert_same_rows(enrichment.snap_pings_to_stops(spark, path), enrichment.SNAP_PINGS_TO_STOPS_SQL, path, ["stopId", "route_id", "seq", "stop_name"])


def test_snapping_equals_brute_force(spark):
    """Ties, opposite points, missing coordinates, and a route with most points."""
    stops = [("r", i, f"S{i}", 21.0 + (i % 5) / 100, 105.0) for i in range(20)] + [("r", 20, None, None, 105.0), ("one", 3, "X", -21.0, -75.0), ("none", 0, "Y", None, None)]
    points = [("r", 20.9 + i / 1000, 105.001) for i in range(300)] + [("one", 21.0, 105.0), ("none", 21.0, 105.0), ("other", 21.0, 105.0), ("r", None, 105.0), ("r", 21.0, None), (None, 21.0, 105.0)]
    frame = spark.createDataFrame(points, "route_id string, stopLat double, stopLon double")
    got = snap_to_stops(frame, spark.createDataFrame(stops, "route_id string, seq int, stopName string, stopLat double, stopLon double")).collect()

    def metres(a, c, b, d):
        a, b, c, d = map(math.radians, (a, b, c, d))
        return 2 * 6_371_000 * math.asin(min(1, math.sqrt(math.sin((b - a) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin((d - c) / 2) ** 2)))

    assert len(got) == len(points)
    for r in got:
        near = [(metres(r.stopLat, r.stopLon, a, b), i, n) for route, i, n, a, b in stops if None not in (a, b, r.stopLat, r.stopLon) and route == r.route_id]
        want = min(near, default=(None, None, None))
        assert (r.seq, r.stop_name) == want[1:] and r.distance_m == pytest.approx(want[0], abs=1e-6)


def test_neighbours_are_ranked_at_every_level(spark):
    """Each ping has the candidates of one more level of the ranking taken away."""
    minute = lambda m: T0 + timedelta(minutes=m)
    # (lat_key, lon_key, minute) around cell (0, 0) for pings at minute 60, from the best to the worst.
    ranked = [(-1, 0, 40), (0, -1, 40), (1, 0, 80), (0, 1, 90), (-1, -1, 60), (1, 1, 120)]
    rows, pings, want = [], [], {}
    for k in range(len(ranked) + 1):
        far = 100 * k
        rows += [(a + far, b, minute(m), float(m)) for a, b, m in ranked[k:]] + [(far, 0, minute(60 + 61), 0.0), (far + 2, 0, minute(60), 0.0)]
        pings += [(str(k), minute(60), far, 0)] * 2
        if k < len(ranked):
            want[str(k)] = (ranked[k][0] + far, ranked[k][1], ranked[k][2])
    obs = spark.createDataFrame(rows, "lat_key long, lon_key long, datetime_utc timestamp, carbon_monoxide double").selectExpr("*", *[f"1D AS {m}" for m in MEASURES[1:]])
    ranges = nearest_ranges(obs, CELL, "datetime_utc", MEASURES, tolerance_s=3600)
    got = recover_from_neighbours(spark.createDataFrame(pings, "stopId string, event_ts timestamp, lat_key long, lon_key long"), ranges).collect()
    assert {r.stopId: (r.air_lat_key, r.air_lon_key, int(r.carbon_monoxide)) for r in got} == want and len(got) == 2 * len(want)


def test_rejected_pings_lie_beside_the_loads(spark, odd):
    path, rejected = enrichment.build_sensor_table(spark, odd)
    assert_same_rows(rejected, enrichment.SPLIT_FAILED_SQL, odd)
    left = spark.read.parquet(f"{path}/_outcomes/rejected=true").count()
    assert left == rejected.count() > 0
    assert left + spark.read.parquet(path).count() == enrichment.read_pings(spark, odd).count()


def counted(monkeypatch, module, name):
    """The calls of a module's function, which goes on working."""
    calls, run = [], getattr(module, name)
    monkeypatch.setattr(module, name, lambda *args: (calls.append(args), run(*args))[1])
    return calls


def test_a_refresh_enriches_the_pings_once(spark, sf0001, monkeypatch):
    matched, written = counted(monkeypatch, refresh, "classify_with"), counted(monkeypatch, refresh, "written")
    assert enrichment.refresh_sensor_table(spark, sf0001).count() > 0
    # Once for the first table and once for its refresh; all later steps read the rows written then.
    assert len(matched) == len(written) == 2


def test_registering_twice_is_over_the_same_files(spark, sf0001, monkeypatch):
    built, registered = counted(monkeypatch, lake, "build_sensor_table"), counted(monkeypatch, lake.publish, "register_table")
    assert lake.register_table(spark, sf0001).count() > 0
    assert len(built) == 1 and len(registered) == 2 and registered[0] == registered[1]


def test_tags_are_read_once_for_each_row(spark, capsys):
    """Made-up tags; a name that is asked for twice would be parsed twice."""
    rows = spark.createDataFrame([("{'name': 'A'}",), ('{"name": "B"}',), ("{}",), (None,)], "tags string")
    found = rows.select(format_tags(parse_tags("tags")).alias("tags"))
    assert [r.tags for r in found.collect()] == ['{"name":"A"}', '{"name":"B"}', None, None]
    found.explain()
    assert capsys.readouterr().out.count("from_json") == 1
