"""Shared fixtures: one local Spark session and the folders of test tables.

The folder holding the sf0.001, sf0.01, sf0.1 and odd tables comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    builder = (
        SparkSession.builder.master("local[*]")
        .appName("meterwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        .config("spark.ui.showConsoleProgress", "false")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def duck_factory():
    import duckdb

    cache = {}

    def make(folder: str):
        if folder not in cache:
            con = duckdb.connect()
            for t in ("trip_records", "file_landings", "zone_lookup", "vehicle_trips"):
                con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
            cache[folder] = con
        return cache[folder]

    return make
