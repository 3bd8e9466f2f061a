"""Shared Spark session and table folders for the test suite.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="paddock-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("paddock-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = f"{data_root()}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables next to the scale folders")
    return path
