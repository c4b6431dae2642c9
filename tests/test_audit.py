"""Commit-log audits against their expected-result SQL."""

import pytest
from expected_rows import assert_same_rows

from transitlake.jobs import audit

CASES = [
    ("table_schema", audit.TABLE_SCHEMA_SQL),
    ("table_version", audit.TABLE_VERSION_SQL),
    ("table_files", audit.TABLE_FILES_SQL),
    ("table_history", audit.TABLE_HISTORY_SQL),
    ("audit_table_logs", audit.AUDIT_TABLE_LOGS_SQL),
    ("schema_changes", audit.SCHEMA_CHANGES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_audit_jobs_match_expected(spark, folder, request, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(audit, name)(spark, data_dir), sql, data_dir)
