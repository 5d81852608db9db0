"""Tests that every job handles empty input tables."""

import pytest

from mizzle.jobs import JOBS
from tests.comparison import assert_same_rows
from tests.statements import STATEMENTS, build_test_cases
from tests.tables import run_sql, write_tables

HIGH_RISK_JOBS = [
    "profile_columns",
    "one_hot_calendar",
    "check_weak_segments",
    "retrain_and_deploy",
]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", build_test_cases(JOBS, always=HIGH_RISK_JOBS))
def test_job_handles_empty_tables(spark, empty_dir, name):
    result_df = JOBS[name](spark, empty_dir)
    if name in STATEMENTS:
        assert_same_rows(result_df, run_sql(STATEMENTS[name], empty_dir))
    else:
        assert result_df.count() == (7 if name == "describe_measures_approx" else 0)
