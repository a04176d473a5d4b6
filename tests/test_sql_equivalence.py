"""Tests that each job with a reference SQL file returns the same result as that query."""

from __future__ import annotations

from functools import cache

import pytest

from feltlake.cli import JOBS
from tests.support import (
    assert_same_rows,
    run_jobs_concurrently,
    get_sql_path,
    run_duckdb_sql,
)

JOBS_WITH_SQL = sorted(name for name, job in JOBS.items() if get_sql_path(job).exists())


@pytest.fixture(scope="module")
def results_on(spark):
    return cache(lambda data_dir: run_jobs_concurrently(spark, data_dir, JOBS_WITH_SQL))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results_on, data_dir, name):
    actual = results_on(data_dir)[name].result()
    expected = run_duckdb_sql(JOBS[name], data_dir)

    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            actual_field.type == expected_field.type or actual_field.type.num_fields
        ), actual_field.name
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_reference_sql_returns_rows_on_edge_case_data(odd_dir, name):
    assert run_duckdb_sql(JOBS[name], odd_dir).num_rows > 0
