"""Operators checked against brute-force results on small rows the tests build, one key holding most rows."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from transitlake.operators.lookup import resume_lookups, stored_names
from transitlake.operators.ranking import rank_distinct
from transitlake.operators.temporal import order_series, series_blocks


def test_order_series_numbers_a_hot_key_split_over_partitions(spark):
    start = datetime(2025, 10, 1)
    rows = [(1, 1, start + timedelta(hours=h)) for h in range(3000)]  # the hot cell
    rows += [(2, 7, start + timedelta(hours=h)) for h in range(0, 50, 5)]
    rows += [(None, 3, start + timedelta(hours=h)) for h in (4, 2, 9)]  # a cell with a null key part
    rows += [(5, 5, start)]
    df = spark.createDataFrame(rows, "lat_key long, lon_key long, datetime_utc timestamp")
    got = {(r.lat_key, r.lon_key, r.datetime_utc): r.rn for r in order_series(df, ["lat_key", "lon_key"], "datetime_utc").collect()}
    by_key = defaultdict(list)
    for la, lo, t in rows:
        by_key[(la, lo)].append(t)
    want = {(la, lo, t): i + 1 for (la, lo), ts in by_key.items() for i, t in enumerate(sorted(ts))}
    assert got == want


def test_rank_distinct_is_dense_over_repeated_values(spark):
    values = ["b"] * 500 + ["a", "c", "a", None, "d"] + [f"k{i:03d}" for i in range(40)]
    df = spark.createDataFrame([(v,) for v in values], "name string")
    got = {r.name: r.rank for r in rank_distinct(df, "name", "rank").collect()}
    distinct = sorted({v for v in values if v is not None})
    assert got == {v: i for i, v in enumerate(distinct)}


@pytest.mark.parametrize("block_rows", [4, 7, 1000])
def test_windows_over_blocks_equal_windows_over_whole_series(spark, block_rows):
    """Made-up series with ties and nulls, one much longer than a block."""
    rows = [(1, i // 3, str(i % 2), None if i % 5 == 0 else float(i * 37 % 101)) for i in range(200)] + [(2, 1, "a", 1.0), (2, 1, "a", 1.0), (3, None, None, None)]
    df = spark.createDataFrame(rows, "cell int, at int, name string, value double")
    whole = Window.partitionBy("cell").orderBy("at", "name", "value")
    blocks = Window.partitionBy("cell", "block").orderBy("place")

    def seen(frame, w):
        values = [F.lag("value").over(w).alias("last"), F.max("value").over(w.rowsBetween(-4, 0)).alias("most")]
        found = frame.select("*", *values)
        return sorted(map(str, (found.where("NOT lead") if "lead" in found.columns else found).select("cell", "at", "name", "value", "last", "most").collect()))

    assert seen(series_blocks(df, ["cell"], ["at", "name", "value"], 4, block_rows), blocks) == seen(df, whole)


def test_a_later_run_asks_only_for_keys_without_a_name(spark, tmp_path):
    """Made-up service: it fails for odd keys in the first run, as a whole batch and one by one, and for key 1 always."""
    import pandas as pd

    def service(open_to):
        def fetch(batch):
            if not batch["lat_key"].isin(open_to).all():
                raise ConnectionError("closed")
            return pd.DataFrame({"name": [None if k == 4 else f"place {k}" for k in batch["lat_key"]]})

        return fetch

    keys = lambda *found: spark.createDataFrame([(k, 0) for k in found], "lat_key long, lon_key long")
    run = lambda found, open_to: {r.lat_key: r.name for r in resume_lookups(keys(*found), f"{tmp_path}/names", service(open_to)).collect()}
    assert run([], []) == {}
    assert run([1, 2, 2, 3, 4], [2, 4]) == {1: None, 2: "place 2", 3: None, 4: None}
    assert run([1, 2, 3, 4, 6], [2, 3, 6]) == {1: None, 3: "place 3", 4: None, 6: "place 6"}
    assert run([1, 2, 3, 6], []) == {1: None}
    assert sorted(r.name for r in stored_names(spark, f"{tmp_path}/names").collect()) == ["place 2", "place 3", "place 6"]
