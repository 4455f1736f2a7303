"""Test that every job with an equivalent SQL query returns the same rows as DuckDB on dirty, skewed tables."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from tallywise.cli import DOMAINS
from tests.support import assert_same_rows, get_physical_plan, run_sql

CASES = [
    pytest.param(getattr(domain, name), statement, id=name)
    for domain in DOMAINS
    if find_spec(f"{domain.__name__}.sql")
    for name in domain.__all__
    if (
        statement := getattr(
            import_module(f"{domain.__name__}.sql"), name.upper(), None
        )
    )
]


@pytest.mark.parametrize(("job", "statement"), CASES)
def test_job_matches_reference_sql(spark, rough, job, statement):
    result = job(spark, rough)
    expected = run_sql(rough, statement)
    assert len(expected)
    assert_same_rows(result, expected)
    plan = get_physical_plan(result)
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )
