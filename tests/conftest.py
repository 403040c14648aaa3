"""Shared fixtures for the Spark session, test data directories and workspace."""

import os
from pathlib import Path

import pytest

from spokecast.plans.workspace import Workspace
from spokecast.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Use a session time zone whose DST dates differ from Berlin's; results must not depend on it.
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))
