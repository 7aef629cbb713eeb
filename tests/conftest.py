"""Shared fixtures: one local Spark session with its own scratch folders, and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from panelval.config import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[*]", shuffle_partitions=8, app_name="panelval-tests", extra={
        "spark.driver.memory": "8g",
        "spark.checkpoint.dir": scratch + "/checkpoints",
        "spark.sql.warehouse.dir": scratch + "/warehouse",
        "spark.local.dir": scratch + "/local",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root
