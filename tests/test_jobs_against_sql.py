"""Tests that every job expressible in SQL returns the same rows as its reference query."""

import pytest

from mizzle.jobs import JOBS
from tests.comparison import assert_same_rows
from tests.statements import BATCH_JOBS, STATEMENTS, STREAMS, build_test_cases
from tests.tables import run_sql


@pytest.mark.parametrize(
    "name", build_test_cases(STATEMENTS, always=[*STREAMS, "rain_rate_by_split"])
)
def test_job_matches_sql_on_sample_tables(spark, tiny_dir, name):
    assert_same_rows(JOBS[name](spark, tiny_dir), run_sql(STATEMENTS[name], tiny_dir))


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_matches_sql_on_edge_case_tables(spark, odd_dir, name):
    expected = run_sql(STATEMENTS[name], odd_dir)
    assert expected.num_rows > 0
    assert_same_rows(JOBS[name](spark, odd_dir), expected)
