"""Streaming jobs: the final result equals the batch positions of routes that are not rejected."""

import pytest
from expected_rows import assert_same_rows

from transitlake.jobs import streams

CASES = [
    ("stream_positions", streams.STREAM_POSITIONS_SQL),
    ("stream_positions_jsonl", streams.STREAM_POSITIONS_JSONL_SQL),
    ("late_probe_positions", streams.LATE_PROBE_POSITIONS_SQL),
    ("stream_enriched_positions", streams.STREAM_ENRICHED_POSITIONS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stream_jobs_match_expected(spark, folder, request, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(streams, name)(spark, data_dir), sql, data_dir)
