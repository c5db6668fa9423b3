"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def test_data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(test_data_dir) -> str:
    return os.path.join(test_data_dir, "sf0.001")


@pytest.fixture(scope="session")
def mid_dir(test_data_dir) -> str:
    return os.path.join(test_data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(test_data_dir) -> str:
    """Small copy of the tables with NULLs, repeated rows and repeated keys."""
    path = os.path.join(os.path.dirname(test_data_dir.rstrip("/")), "odd")
    if not os.path.isdir(path):
        path = os.path.join(test_data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables next to the test data")
    return path


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="channelwise-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("channelwise-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="channelwise-case-")
