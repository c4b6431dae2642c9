"""Late probes and enriched positions over several files and restarts, against plain loops and the one-file result."""

import json
import os
import random
from datetime import datetime, timedelta, timezone

import pytest

from transitlake.jobs import streams
from transitlake.jobs.common import landed_hours
from transitlake.jobs.routes import _places, _route_files
from transitlake.schemas import AIR_MEASURES, ARRIVAL_SCHEMA, PROBE_SCHEMA, WEATHER_MEASURES
from transitlake.streaming import late_probes
from transitlake.streaming import positions as stream

T0 = datetime(2025, 10, 1, tzinfo=timezone.utc)


def in_time(rows, delay_s):
    """Ids of (probe_id, ts, arrived_at) that are not late."""
    found = []
    for i, ts, at in rows:
        seen = max((t for _, t, a in rows if a < at and t is not None), default=None)
        if ts is not None and (seen is None or ts >= seen - timedelta(seconds=delay_s)):
            found.append(i)
    return sorted(found)


@pytest.mark.parametrize("cuts", [[], [7], [1, 2, 3, 20, 21], [10, 10, 30]])
def test_late_probes_do_not_depend_on_batches(spark, cuts):
    """Made-up probes, many with equal arrival times, cut into batches at any place, one of which may be empty."""
    rng = random.Random(3)
    rows = sorted(((i, rng.choice([None] + [T0 + timedelta(minutes=rng.randrange(300))] * 9), T0 + timedelta(minutes=40 * rng.randrange(8))) for i in range(40)), key=lambda r: r[2])
    state, found = None, []
    for a, b in zip([0, *cuts], [*cuts, len(rows)], strict=True):
        batch = spark.createDataFrame([(i, "r", T0, ts, at) for i, ts, at in rows[a:b]], ARRIVAL_SCHEMA)
        # A batch that is run twice starts from the same state.
        late_probes.split_late(batch, state, 1800)
        kept, state = late_probes.split_late(batch, state, 1800)
        found += [r.probe_id for r in kept.collect()]
    assert sorted(found) == in_time(rows, 1800)


def _files(spark, table, order, schema, folder):
    """Yields after writing each third of a table as a file of its own."""
    rows = [tuple(r[c] for c in schema.fieldNames()) for r in table.orderBy(order).collect()]
    for k in range(3):
        part = spark.createDataFrame(rows[k * len(rows) // 3 : (k + 1) * len(rows) // 3], schema)
        part.coalesce(1).write.mode("append").parquet(folder)
        yield


def test_restarts_add_only_new_probes(spark, sf0001, tmp_path):
    routes, places = _route_files(spark, sf0001), _places(spark, sf0001)
    table = spark.read.parquet(os.path.join(sf0001, "probe_arrivals.parquet"))
    for _ in _files(spark, table, "arrived_at", ARRIVAL_SCHEMA, f"{tmp_path}/in"):
        late_probes.start_late_positions(late_probes.read_arrivals(spark, f"{tmp_path}/in"), routes, places, f"{tmp_path}/out").awaitTermination()
    got = spark.read.parquet(f"{tmp_path}/out/data").select(*late_probes.LATE_POSITION_COLUMNS).collect()
    assert sorted(got) == sorted(streams.late_probe_positions(spark, sf0001).collect())


def test_enriched_positions_over_restarts(spark, sf0001, tmp_path):
    table = spark.read.parquet(os.path.join(sf0001, "probes.parquet"))
    for _ in _files(spark, table, "ts", PROBE_SCHEMA, f"{tmp_path}/in"):
        found = stream.stream_positions(stream.read_probe_stream(spark, f"{tmp_path}/in"), _route_files(spark, sf0001), _places(spark, sf0001))
        found = stream.enrich_positions(found, landed_hours(spark, sf0001, "air"), landed_hours(spark, sf0001, "weather"))
        stream.start_positions(found, f"{tmp_path}/data", f"{tmp_path}/checkpoint", available_now=True).awaitTermination()
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(spark.read.parquet(f"{tmp_path}/data")) == rows(streams.stream_enriched_positions(spark, sf0001))


@pytest.fixture
def probe_folders(spark, tmp_path):
    """Made-up tables, all stored as folders; the later half of the probes lies in the first file."""
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
    stops = [{"stopId": str(i), "stopName": "S", "stopLat": 21.0 + i / 1000, "stopLon": 105.8, "datetime": f"2025-10-01T{7 + i:02d}:00:00+07:00"} for i in range(5)]
    write([("r", "r.json", json.dumps(stops), T0)], "route_id string, file_name string, body string, modified_at timestamp", "route_files")
    write([(1, 0, 0, 404, "", T0)], "response_id long, lat_key long, lon_key long, status int, body string, fetched_at timestamp", "place_responses")
    start, hours = int(T0.timestamp()), [1.0] * 4
    for feed, measures in (("air", AIR_MEASURES), ("weather", WEATHER_MEASURES)):
        columns = ", ".join(f"{m} array<float>" for m in measures)
        schema = f"response_id long, lat_key long, lon_key long, fetched_at timestamp, start_s long, end_s long, step_s long, {columns}"
        write([(1, 2100, 10580, T0, start, start + 4 * 3600, 3600, *[hours] * len(measures))], schema, f"{feed}_responses")
    # Probes 0 and 1 come last, when one over an hour ahead of them has been seen.
    rows = [(i, "r", T0, T0 + timedelta(minutes=30 * i), T0 + timedelta(minutes=30 * i if i > 1 else 170)) for i in range(6)]
    for part in (rows[3:], rows[:3]):
        write([r[:4] for r in part], PROBE_SCHEMA, "probes")
        write(part, ARRIVAL_SCHEMA, "probe_arrivals")
    return str(tmp_path)


@pytest.mark.parametrize(
    "job,ids",
    [("stream_positions", range(6)), ("stream_enriched_positions", range(6)), ("late_probe_positions", range(2, 6))],
)
def test_streams_read_tables_of_several_files(spark, probe_folders, job, ids):
    assert sorted(r.probe_id for r in getattr(streams, job)(spark, probe_folders).collect()) == list(ids)


def test_json_lines_of_probes_in_several_files(spark, probe_folders):
    assert streams.stream_positions_jsonl(spark, probe_folders).count() == 6
