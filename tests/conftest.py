"""Shared fixtures: one local Spark session and the test data folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1`` (and optionally ``odd``, a small copy with NULLs and repeats).
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        # Hundreds of jobs share the session: keep few finished queries, whose plans fill the memory.
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.driver.memory", "3g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hexscore-test-checkpoints-"))
    yield session


def normalise_value(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(normalise_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(normalise_value(x) for x in v.values())
    return v


def as_bag(rows) -> list:
    """Rows as a sorted list of normalised tuples (order-insensitive comparison)."""
    return sorted((normalise_value(tuple(r)) for r in rows), key=repr)
