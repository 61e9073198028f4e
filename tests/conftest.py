"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from quotelens.sources.quotes import LINE_SCHEMA


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("quotelens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.local.dir", os.path.join(scratch, "local"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def lines_df(spark: SparkSession, texts, landed=None, feed_file: str = "incoming/f.txt"):
    """Build a quote-line table from texts; line ids and numbers follow the list order."""
    import datetime as dt

    base = dt.datetime(2026, 3, 14, 8, 0, 0)
    rows = []
    for i, text in enumerate(texts, start=1):
        when = landed[i - 1] if landed else base + dt.timedelta(minutes=i)
        rows.append((i, feed_file, i, text, when))
    return spark.createDataFrame(rows, LINE_SCHEMA)
