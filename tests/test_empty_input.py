"""Tests that every job handles empty input tables."""

from __future__ import annotations

import pytest

from feltlake.cli import JOBS
from tests.support import run_jobs_concurrently, write_tables

# Expected row counts for jobs that report zero-valued metrics; all other jobs return no rows.
FIXED_ROW_COUNTS = {
    "anomaly_summary": 7,
    "compact_tables": 9,
    "etl_full_run": 6,
    "etl_incremental_run": 10,
    "health_panel": 14,
    "log_with_samples": 7,
    "staging_backlog": 1,
    "table_counts": 6,
    "validation_log_run": 7,
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    return run_jobs_concurrently(
        spark, write_tables(tmp_path_factory.mktemp("empty")), JOBS
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(results, name):
    assert results[name].result().num_rows == FIXED_ROW_COUNTS.get(name, 0)
