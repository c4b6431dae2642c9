"""Sensor-table jobs (loads, exports, catalog) and SQL reports against expected-result SQL."""

import pytest
from expected_rows import assert_same_rows

from transitlake.jobs import lake, reports

CASES = [
    (lake, "append_load", lake.SENSOR_TABLE_SQL),
    (lake, "read_table", lake.SENSOR_TABLE_SQL),
    (lake, "read_as_of", lake.READ_AS_OF_SQL),
    (lake, "project_columns", lake.PROJECT_COLUMNS_SQL),
    (lake, "column_profile", lake.COLUMN_PROFILE_SQL),
    (lake, "export_table", lake.SENSOR_TABLE_SQL),
    (lake, "publish_sensor_table", lake.SENSOR_TABLE_SQL),
    (lake, "register_table", lake.REGISTER_TABLE_SQL),
    (lake, "sensor_sql", lake.SENSOR_SQL_SQL),
    (reports, "sql_hourly_air", reports.SQL_HOURLY_AIR_SQL),
    (reports, "sql_stop_day_rollup", reports.SQL_STOP_DAY_ROLLUP_SQL),
    (reports, "sql_worst_stops", reports.SQL_WORST_STOPS_SQL),
    (reports, "sql_reading_change", reports.SQL_READING_CHANGE_SQL),
    (reports, "sql_stop_overlap", reports.SQL_STOP_OVERLAP_SQL),
    (reports, "stop_daily_trend", reports.STOP_DAILY_TREND_SQL),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_lake_and_report_jobs_match_expected(spark, folder, request, module, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(module, name)(spark, data_dir), sql, data_dir)
