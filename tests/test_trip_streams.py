"""How the trip streams store what arrives."""

from __future__ import annotations

import datetime as dt

import pytest
from meterwise.sources import storage
from tests.trip_rows import trip

OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


def test_more_folders_than_open_writers_keep_every_row(spark, tmp_path):
    before = spark.conf.get(OPEN_WRITERS)
    folders = storage.OPEN_FOLDERS + 8
    df = spark.range(0, 5 * folders, 1, 1).selectExpr("id", f"id % {folders} AS folder")
    storage.write_unsorted(df, f"{tmp_path}/table", ["folder"])
    assert spark.conf.get(OPEN_WRITERS) == before
    stored = spark.read.parquet(f"{tmp_path}/table")
    assert sorted(tuple(r) for r in stored.select("id", "folder").collect()) == [(i, i % folders) for i in range(5 * folders)]
