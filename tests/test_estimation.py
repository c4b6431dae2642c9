"""Estimates for air hours that no answer covers."""

import math
from datetime import datetime, timedelta, timezone

import pytest
from expected_rows import duck

from transitlake.jobs import enrichment
from transitlake.plans.estimation import estimate_hours
from transitlake.schemas import WEATHER_MEASURES

T0 = datetime(2025, 10, 1, tzinfo=timezone.utc)
KEYS = "lat_key long, lon_key long, hour_utc timestamp"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_held_out_hours_are_estimated_well(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    got = {tuple(r)[:4]: r.co_estimate for r in enrichment.estimate_missing_air(spark, data_dir).selectExpr("lat_key", "lon_key", "unix_seconds(hour_utc)", "held_out", "co_estimate").collect()}
    want = duck(data_dir).sql(f"SELECT lat_key, lon_key, CAST(epoch(hour_utc) AS BIGINT), held_out, co, guess FROM ({enrichment.ESTIMATED_HOURS_SQL})").fetchall()
    assert sorted(got) == sorted(w[:4] for w in want)
    assert all(math.isfinite(v) for v in got.values())
    held = [(abs(got[w[:4]] - w[4]), abs(w[5] - w[4])) for w in want if w[3]]
    ours, plain = (sum(e) / len(held) for e in zip(*held))
    assert len(held) < 500 or ours <= 1.1 * plain


def test_cells_differ_and_unknown_ones_get_the_usual_value(spark):
    """Made-up hours: one cell always 100 above the other, a third never seen, and no weather at all."""
    known = spark.createDataFrame([(lat, 1, T0 + timedelta(hours=h), 200.0 + 100 * lat + h % 24) for lat in (0, 1) for h in range(240)], f"{KEYS}, carbon_monoxide double")
    weather = spark.createDataFrame([], f"lat_key long, lon_key long, datetime_utc timestamp, {', '.join(f'{m} double' for m in WEATHER_MEASURES)}")
    wanted = spark.createDataFrame([(lat, 1, T0 + timedelta(hours=500)) for lat in (0, 1, 2)], KEYS)
    low, high, unseen = (r.co_estimate for r in estimate_hours(wanted, known, weather).orderBy("lat_key").collect())
    assert abs(low - 220) < 10 and abs(high - 320) < 10 and abs(unseen - 270) < 10
    assert [round(r.co_estimate) for r in estimate_hours(wanted, known.where("lat_key = 0").limit(1), weather).collect()] == [200] * 3
    assert [r.co_estimate for r in estimate_hours(wanted, known.limit(0), weather).collect()] == [None] * 3
