"""Shared fixtures: one local Spark session and the folder of test tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd``.
"""

from __future__ import annotations

import os
import sys

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)
# Python workers start with this environment, so they can import the package too.
os.environ["PYTHONPATH"] = os.pathsep.join(
    p for p in [REPO, os.environ.get("PYTHONPATH", "")] if p)

from pyspark.sql import SparkSession


def data_dir() -> str:
    path = os.environ.get("TEST_DATA_DIR")
    if not path:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return path


@pytest.fixture(scope="session")
def tables_root() -> str:
    return data_dir()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    root = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("clicktrail-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(root / "shared"))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def out_dir(spark, tmp_path):
    """A fresh output folder for a job under test."""
    return str(tmp_path / "out")
