"""Shared fixtures: one local Spark session and the data folders."""

from __future__ import annotations

import os
import tempfile
import time

import pytest

from tillroll.session import build_session


def pytest_configure(config):
    os.environ["TZ"] = "UTC"
    time.tzset()


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    warehouse = tempfile.mkdtemp(prefix="tillroll-warehouse-")
    session = build_session(
        "local[8]",
        app_name="tillroll-tests",
        shuffle_partitions=8,
        extra={"spark.sql.warehouse.dir": warehouse, "spark.driver.memory": "8g"},
    )
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-checkpoints-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folder_small() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def folder_odd() -> str:
    return os.path.join(data_root(), "odd")
