"""Tests that each job with a reference SQL query returns the same result as that query."""

import pytest

from quotemill.jobs import JOBS
from quotemill.statements import get_job_sql
from tests.support import assert_same_rows, run_sql

JOBS_WITH_SQL = [name for name in JOBS if get_job_sql(name)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, name):
    actual = JOBS[name](spark, data_dir).toArrow()
    expected = run_sql(data_dir, get_job_sql(name))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_reference_sql_returns_rows_for_edge_case_data(odd_dir, name):
    assert run_sql(odd_dir, get_job_sql(name)).num_rows > 0
