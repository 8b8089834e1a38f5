"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from cohortloom.session import build_session
from tests.building import force_skew_handling


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Timestamps are timezone-naive, so results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data() -> Path:
    """A complete set of input tables with about 2,000 patients."""
    return _tables("sf0.01")


@pytest.fixture(scope="session")
def small_data() -> Path:
    """A complete set of input tables with about 200 patients."""
    return _tables("sf0.001")


@pytest.fixture(scope="session")
def output(tmp_path_factory) -> Path:
    """The output directory shared by all jobs run on ``data`` with default settings, so they can reuse tables."""
    return tmp_path_factory.mktemp("study")


@pytest.fixture(params=["direct", "split"])
def either_plan(request, spark):
    """Run a test twice: with the query plans for small inputs and with those for large, skewed inputs."""
    if request.param == "direct":
        yield
    else:
        with force_skew_handling(spark):
            yield


def _tables(name: str) -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"]) / name
