"""Reruns, corrections and late rows: the exact loaders against the original ones."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from meterwise import schemas
from meterwise.operators import marts, profiles
from meterwise.operators.clean import clean_trips
from meterwise.operators.enrich import enrich_trips
from meterwise.plans import jobs, loads, operator_jobs, runs
from meterwise.plans.compare import diff_rows
from meterwise.plans.workspace import Workspace
from meterwise.sources import landed, tables
from tests.conftest import data_dir
from tests.trip_rows import trip, trips_df

JAN1, JAN2, FEB1, FEB3 = 11, 12, 21, 22


def _landings(spark, rows):
    """rows: (landing_id, source_month, landed day in 2023, kind); file names and
    producer are made up for the test."""
    data = [
        (lid, month, f"trips_{month}.parquet", dt.datetime(2023, 3, 1) + dt.timedelta(days=day), kind, "meter 1.0", None)
        for lid, month, day, kind in rows
    ]
    return spark.createDataFrame(data, schemas.FILE_LANDINGS_SCHEMA)


def _jan(landing, **kw):
    return trip(landing_id=landing, source_month="2023-01", **kw)


def _feb(landing, **kw):
    return trip(landing_id=landing, source_month="2023-02", pickup=kw.pop("pickup", dt.datetime(2023, 2, 10, 9)), **kw)


@pytest.fixture()
def scenario(spark):
    """January landed twice (the second adds a 31 Dec row and a 1 Feb row), then February."""
    rows = [
        _jan(JAN1),
        _jan(JAN1, pickup=dt.datetime(2023, 1, 20, 7)),
        _jan(JAN1, pickup=None),
        _jan(JAN2),
        _jan(JAN2, pickup=dt.datetime(2023, 1, 20, 7), fare_amount=12.0),
        _jan(JAN2, pickup=dt.datetime(2022, 12, 31, 22)),
        _jan(JAN2, pickup=dt.datetime(2023, 2, 1, 0, 30)),
        _feb(FEB1),
        _feb(FEB1, pickup=dt.datetime(2023, 2, 11, 9)),
    ]
    landings = _landings(spark, [(JAN1, "2023-01", 0, "initial"), (JAN2, "2023-01", 3, "rerun"), (FEB1, "2023-02", 30, "initial")])
    return trips_df(spark, rows), landings


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_correction_that_empties_a_day_drops_it(spark):
    rows = [_jan(JAN1), _jan(JAN1, pickup=dt.datetime(2023, 1, 20, 7)), _jan(JAN2), _jan(JAN2, pickup=dt.datetime(2023, 1, 20, 7), fare_amount=-5.0)]
    trips = trips_df(spark, rows)
    landings = _landings(spark, [(JAN1, "2023-01", 0, "initial"), (JAN2, "2023-01", 60, "correction")])
    wh = runs.Warehouse(Workspace.fresh(spark, "test-empty-day").root)
    for i, landing in enumerate(loads.landings_in_order(landings)):
        runs.reload_and_refresh(spark, trips, landings, landing, wh, recover=i == 0)
    assert [r.pickup_date for r in tables.read_silver(spark, wh.silver).collect()] == [dt.date(2023, 1, 2)]


def test_saved_days_are_refreshed_after_a_stop(spark, scenario):
    trips, landings = scenario
    wh = runs.Warehouse(Workspace.fresh(spark, "test-recover").root)
    first, second, _ = loads.landings_in_order(landings)
    runs.reload_and_refresh(spark, trips, landings, first, wh)
    # Simulate a stop after the affected days were saved and bronze reloaded,
    # but before silver was refreshed.
    spark.createDataFrame([(dt.date(2023, 1, 20),), (dt.date(2022, 12, 31),)], "pickup_date date").write.mode(
        "overwrite"
    ).parquet(f"{wh.pending}/run=stopped")
    loads.load_landing(spark, trips, landings, second, wh.bronze)
    runs.recover_pending(spark, wh)
    days = {r.pickup_date: r.fare_amount for r in tables.read_silver(spark, wh.silver).collect()}
    assert days[dt.date(2023, 1, 20)] == 12.0 and dt.date(2022, 12, 31) in days


def test_zone_csv_reads_ids_as_long(spark):
    ws = Workspace.fresh(spark, "test-zone-csv")
    # Zone names made up for the test, one with surrounding and doubled spaces.
    zones = spark.createDataFrame(
        [(1, "Riverside", "  Doubled  Spaces ", "Airports"), (56, "Hillcrest", "Cinder", "Outer Zone"), (56, "Hillcrest", "Cinder Annex", None)],
        schemas.ZONE_SCHEMA,
    ).withColumnRenamed("locationid", "LocationID")
    zones.coalesce(1).write.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(
        ws.path("zones_csv")
    )
    read = tables.read_zone_csv(spark, ws.path("zones_csv"))
    assert read.schema == schemas.ZONE_SCHEMA
    stored = tables.load_zones(spark, read, ws.zones)
    assert sorted(tuple(r) for r in stored.collect())[0] == (1, "Riverside", "  Doubled  Spaces ", "Airports")
    assert stored.count() == 3


def test_target_month_lags_two_months_across_years():
    assert runs.target_month(dt.date(2024, 1, 15)) == "2023-11"
    assert runs.target_month(dt.date(2024, 2, 1)) == "2023-12"
    assert runs.target_month(dt.date(2023, 5, 31)) == "2023-03"


def test_files_loaded_in_turn_give_the_same_silver_as_a_rebuild(spark, scenario):
    trips, landings = scenario
    ws = Workspace.fresh(spark, "test-files")
    wh = runs.Warehouse(ws.root)
    landed.file_by_landing(spark, trips, ws.path("landed"))
    for landing in loads.landings_in_order(landings):
        path = f"{ws.path('landed')}/landing_id={landing.landing_id}"
        runs.load_month_file(spark, path, landing, wh)
        assert runs.load_month_file(spark, path, landing, wh)[1] == 0
    expected = _rows(clean_trips(landed.current_bronze(trips, landings)))
    assert diff_rows(_rows(tables.read_silver(spark, wh.silver)), expected) == []


def test_filed_landing_is_read_alone(spark, scenario):
    trips, _ = scenario
    filed = landed.file_by_landing(spark, trips, Workspace.fresh(spark, "test-filed").path("landed"))
    plan = loads.landing_rows(filed, JAN1)._jdf.queryExecution().executedPlan().toString()
    assert "landing_id#" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert diff_rows(_rows(filed), _rows(trips)) == []


def test_reports_read_only_stored_marts(spark):
    wh = runs.Warehouse(Workspace.fresh(spark, "test-reports").root)
    jobs._published(spark, data_dir("sf0.001"), wh)
    files = runs.stored_reports(spark, wh).inputFiles()
    assert files and all("/marts/" in f for f in files)


def test_months_are_filed_in_one_scan(spark):
    source = data_dir("sf0.001")
    filed = operator_jobs.land_month(spark, source)
    current = landed.current_bronze(landed.read_trip_records(spark, source), landed.read_file_landings(spark, source))
    assert filed.count() == current.count()
    folders = {f.split("/landing/")[1].rsplit("/", 1)[0] for f in filed.inputFiles()}
    assert len(folders) == 12 and "year=2023/month=03" in folders


def test_correction_is_compared_without_grouping_whole_files_in_memory(spark):
    # The correction keeps one of three equal trips, and adds one with a tip.
    rows = [_jan(JAN1)] * 3 + [_jan(JAN2), _jan(JAN2, tip_amount=9.0)]
    landings = _landings(spark, [(JAN1, "2023-01", 0, "initial"), (JAN2, "2023-01", 60, "correction")])
    diff = profiles.correction_diff(trips_df(spark, rows), landings)
    plan = diff._jdf.queryExecution().executedPlan().toString().splitlines()
    shuffle = next(i for i, line in enumerate(plan) if "Exchange hashpartitioning" in line and "vendorid" in line)
    # Up to the shuffle of whole rows, the plan only reads, joins and tags them.
    reading = [line for line in plan[shuffle + 1 :] if "vendorid" in line]
    assert reading and not any("Aggregate" in line for line in reading)
    assert [tuple(r) for r in diff.collect()] == [("2023-01", 3, 2, 2, 1)]
