"""Shared fixtures: a Spark session and three sets of input tables."""

import os
from pathlib import Path

import pytest

from holdfast.session import session_builder
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("holdfast-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # The tests run thousands of tiny jobs, so codegen and socket latency dominate the run time.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.unix.domain.socket.enabled", "true")
        # Use a time zone far from UTC to catch jobs that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to the realistic sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return the path to small tables with edge-case values and skewed keys."""
    return awkward_tables.write(
        awkward_tables.build_tables(), tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return the path to a dataset in which every table except `scorecards` is empty."""
    tables = {
        name: table if name == "scorecards" else table[:0]
        for name, table in awkward_tables.build_tables().items()
    }
    return awkward_tables.write(tables, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward"])
def tables(request) -> str:
    """Parametrize a test over the non-empty datasets."""
    return request.getfixturevalue(request.param)
