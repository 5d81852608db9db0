"""Look up the reference SQL that defines each job's expected result."""

from collections.abc import Collection, Iterable
from importlib import import_module
from importlib.util import find_spec

import pytest

from mizzle.jobs import JOBS


def _find_sql_statement(job_name: str) -> str | None:
    sql_module = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(sql_module), job_name.upper(), None)
        if find_spec(sql_module)
        else None
    )


STATEMENTS = {
    name: statement for name in JOBS if (statement := _find_sql_statement(name))
}
STREAMS = [name for name in STATEMENTS if name.startswith("stream_")]
BATCH_JOBS = [name for name in STATEMENTS if name not in STREAMS]


def build_test_cases(job_names: Iterable[str], always: Collection[str]) -> list:
    """Build a pytest parameter for each job, marking those not in `always` as exhaustive-only."""
    return [
        pytest.param(name, marks=[] if name in always else pytest.mark.exhaustive)
        for name in job_names
    ]
