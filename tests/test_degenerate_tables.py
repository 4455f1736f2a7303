"""Test that jobs on empty tables preserve their output schema or raise a descriptive error."""

from pathlib import Path

import pytest
from tallywise.jobs import (
    experiments,
    houses,
)
from tests.made_up import write_first_rows


@pytest.fixture(scope="module")
def empty(small, tmp_path_factory):
    return write_first_rows(Path(small), tmp_path_factory.mktemp("empty"), 0)


def test_returns_predefined_comparisons_for_empty_input(spark, empty):
    assert [
        tuple(row)[1:] for row in experiments.age_rank_tests(spark, empty).collect()
    ] == [(0, 0, 0, None, None)] * 2
    assert [
        tuple(row)[1:] for row in experiments.mean_intervals(spark, empty).collect()
    ] == [(0, None, None, None)] * 4
