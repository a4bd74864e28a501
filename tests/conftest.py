"""Shared fixtures: one local session and the folders of landed test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from shopflow.session import build_session


def data_dir(scale: str) -> str:
    """Folder of one scale of the landed tables, under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    extra = {"spark.driver.memory": "8g", "spark.checkpoint.dir": tempfile.mkdtemp(prefix="shopflow-tests-")}
    session = build_session("local[4]", shuffle_partitions=8, app_name="shopflow-tests", extra=extra)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")
