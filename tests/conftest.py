"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tallywise.session import build_session
from tests.made_up import write_dirty_copy


def get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1.",
            pytest.ExitCode.USAGE_ERROR,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    """A dataset large enough for meaningful model accuracy checks."""
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def rough(small, tmp_path_factory) -> str:
    """A dirty copy of the small dataset with extra nulls, edge-case strings and a large group of duplicates."""
    return write_dirty_copy(Path(small), tmp_path_factory.mktemp("rough"))
