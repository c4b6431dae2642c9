"""Feed jobs against their expected-result SQL, and quantile rank bounds."""

import pytest
from expected_rows import assert_same_rows, duck

from transitlake.jobs import feeds

CASES = [
    ("air_hourly", feeds.AIR_HOURLY_SQL),
    ("weather_hourly", feeds.WEATHER_HOURLY_SQL),
    ("land_air_hourly", feeds.LAND_AIR_HOURLY_SQL),
    ("land_weather_hourly", feeds.LAND_WEATHER_HOURLY_SQL),
    ("time_axis", feeds.TIME_AXIS_SQL),
    ("union_batches", feeds.UNION_BATCHES_SQL),
    ("order_series", feeds.ORDER_SERIES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_feed_jobs_match_expected(spark, folder, request, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(feeds, name)(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_co_quantiles_rank_bound(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    got = {(r["lat_key"], r["lon_key"]): r for r in feeds.approx_co_quantiles(spark, data_dir).collect()}
    cells = duck(data_dir).sql(feeds.CELL_CO_VALUES_SQL).fetchall()
    assert len(got) == len(cells)
    for lat, lon, values in cells:
        r = got[(lat, lon)]
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.5, r["co_p50"]), (0.9, r["co_p90"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{v} is not a value of cell {(lat, lon)}"
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)
