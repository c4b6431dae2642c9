"""Incremental enrichment of arriving ping files: loads per micro-batch, restart and checkpoint rules."""

from __future__ import annotations

import csv
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.jobs.common import landed_hours
from transitlake.plans.enrich import classify_pings, enrich_pings
from transitlake.schemas import PING_CSV_SCHEMA
from transitlake.sources import read_input
from transitlake.streaming.enrich import CheckpointConflict, stream_enrich
from transitlake.tables.sensor import read_table

COLUMNS = PING_CSV_SCHEMA.fieldNames()


def _write_csv(path: str, rows: list[dict]) -> None:
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh, quoting=csv.QUOTE_NONNUMERIC, lineterminator="\n")
        w.writerow(COLUMNS)
        for r in rows:
            w.writerow(["" if r[c] is None else r[c] for c in COLUMNS])


def _plain(rows, cols):
    return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in (r[c] for c in cols)) for r in rows)


@pytest.fixture(scope="module")
def delivery(spark, sf0001):
    """Four ping files of the small tables: the second keeps no row, the first gets a repeated row."""
    pings = read_input(spark, sf0001, "pings").where(F.col("source_file").endswith(".csv"))
    classified = classify_pings(pings, landed_hours(spark, sf0001, "air"), landed_hours(spark, sf0001, "weather"))
    per_file = classified.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("reject_reason").isNull()).alias("kept")
    )
    kept = [r.source_file for r in per_file.where("kept > 0").orderBy(F.desc("n"), "source_file").limit(3).collect()]
    empty = per_file.where("kept = 0").orderBy(F.desc("n"), "source_file").first().source_file
    names = [kept[0], empty, kept[1], kept[2]]
    rows = {n: [r.asDict() for r in pings.where(F.col("source_file") == n).collect()] for n in names}
    rows[names[0]].append(dict(rows[names[0]][0]))
    return names, rows


def _folders():
    base = tempfile.mkdtemp(prefix="transitlake-stream-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    return landing, os.path.join(base, "table"), os.path.join(base, "checkpoint")


def _land(folder: str, names: list[str], rows: dict) -> None:
    for n in names:
        _write_csv(os.path.join(folder, n), rows[n])


def _expected(spark, sf0001, names, rows):
    data = [tuple(r[c] for c in COLUMNS) + (n,) for n in names for r in rows[n]]
    schema = T.StructType([*PING_CSV_SCHEMA.fields, T.StructField("source_file", T.StringType())])
    pings = spark.createDataFrame(data, schema)
    table, _ = enrich_pings(pings, landed_hours(spark, sf0001, "air"), landed_hours(spark, sf0001, "weather"), f"{tempfile.mkdtemp()}/outcomes")
    return table


def test_stream_appends_one_load_per_file_and_resumes(spark, sf0001, delivery):
    names, rows = delivery
    landing, table, checkpoint = _folders()
    air, weather = landed_hours(spark, sf0001, "air"), landed_hours(spark, sf0001, "weather")
    _land(landing, names[:2], rows)
    # An upload still in progress: never read.
    _write_csv(os.path.join(landing, names[3] + ".tmp"), rows[names[3]])
    stream_enrich(spark, landing, air, weather, table, checkpoint).awaitTermination()
    first = read_table(spark, table).collect()
    # One of the two files keeps no row, so only one of the two loads holds rows.
    first_loads = {r.load_id for r in first}
    assert len(first_loads) == 1 and first_loads <= {0, 1}

    # After a stop, two more files arrive; the restart adds only those.
    _land(landing, names[2:], rows)
    stream_enrich(spark, landing, air, weather, table, checkpoint).awaitTermination()
    got = read_table(spark, table).collect()
    assert {r.load_id for r in got} == first_loads | {2, 3}
    old = [r for r in got if r.load_id in first_loads]
    assert _plain(old, ["stopId", "datetime"]) == _plain(first, ["stopId", "datetime"])

    cols = [c for c in read_table(spark, table).columns if c != "load_id"]
    want = _expected(spark, sf0001, names, rows).collect()
    assert _plain(got, cols) == _plain(want, cols)
    # Rows of one file share one load, and each file has its own.
    assert _loads(got, cols) == _loads(want, cols)


def _loads(rows, cols):
    groups = {}
    for r in rows:
        groups.setdefault(r.load_id, []).append(r)
    return sorted(sorted(_plain(g, cols).items(), key=repr) for g in groups.values())


def test_checkpoint_is_tied_to_one_table(spark, sf0001, delivery):
    names, rows = delivery
    landing, table, checkpoint = _folders()
    air, weather = landed_hours(spark, sf0001, "air"), landed_hours(spark, sf0001, "weather")
    _land(landing, names[:1], rows)
    stream_enrich(spark, landing, air, weather, table, checkpoint).awaitTermination()
    with pytest.raises(CheckpointConflict):
        stream_enrich(spark, landing, air, weather, table + "-other", checkpoint)
    fresh_checkpoint = checkpoint + "-fresh"
    with pytest.raises(CheckpointConflict):
        stream_enrich(spark, landing, air, weather, table, fresh_checkpoint)
