"""Shared fixtures: one local Spark session and helpers to build small tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from ridelake.sources.schemas import RAW_TRIP_SCHEMA


def data_dir(scale: str) -> str:
    """A folder of input tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]")
               .appName("ridelake-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ridelake-ckpt-"))
    yield session


@pytest.fixture()
def lake_root(spark, tmp_path):
    """A fresh lake folder for one test, used by the jobs through ``ridelake.lake.root``."""
    root = str(tmp_path / "lake")
    spark.conf.set("ridelake.lake.root", root)
    yield root
    spark.conf.unset("ridelake.lake.root")


def trips_frame(spark, rows):
    """Raw trips from tuples in the declared trip column order."""
    return spark.createDataFrame(rows, RAW_TRIP_SCHEMA)
