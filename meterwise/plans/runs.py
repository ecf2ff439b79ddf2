"""Month runs: reload a month, refresh the silver days it changed, check
silver, rebuild the marts, check the marts; stop at the first failing gate.

A warehouse is a root folder holding ``bronze``, ``silver``, ``dim_zone``,
``marts/<name>``, gate reports and a small ``_state`` folder. Before a
month is reloaded, the pickup days it touches (old and new contents) are
saved under ``_state``; a retry after a stop refreshes them first, so no
changed day is ever left stale.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterwise import schemas
from meterwise.operators import marts, reports
from meterwise.operators.checks import QualityGateError, mart_checks, run_gate, silver_checks
from meterwise.operators.clean import clean_trips, rejected_trips
from meterwise.operators.enrich import enrich_trips
from meterwise.plans import loads
from meterwise.plans.incremental import refresh_silver_dates, silver_day_differences
from meterwise.sources import bronze as bz
from meterwise.sources.storage import path_exists
from meterwise.sources.tables import MART_NAMES, load_zones, publish_marts, read_silver, read_zones, write_silver

REPORT_COLUMNS = (
    "report", "position", "pu_borough", "pu_zone", "pickup_hour", "trip_count", "earnings_per_hour", "avg_fare_per_trip",
    "payment_method", "avg_fare", "avg_tip", "avg_tip_pct", "pct_trips_with_recorded_tip", "is_airport_trip",
    "avg_total_per_trip", "avg_duration_min", "avg_dollars_per_minute", "distance_bucket", "avg_total", "trips",
)
_DATES = T.StructType([T.StructField("pickup_date", T.DateType(), True)])
_DONE = T.StructType([T.StructField("days", T.LongType(), False)])


@dataclass(frozen=True)
class Warehouse:
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def bronze(self) -> str:
        return self.path("bronze")

    @property
    def silver(self) -> str:
        return self.path("silver")

    @property
    def zones(self) -> str:
        return self.path("dim_zone")

    @property
    def marts(self) -> str:
        return self.path("marts")

    @property
    def rejected(self) -> str:
        return self.path("rejected_trips")

    @property
    def pending(self) -> str:
        return self.path("_state/pending_days")

    @property
    def changed(self) -> str:
        return self.path("_state/changed_days")

    @property
    def done(self) -> str:
        return self.path("_state/refreshed")


def _dates(df: DataFrame, column: str = "pickup_date") -> set:
    return {r[0] for r in df.select(column).distinct().collect()}


def saved_state(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _save_days(spark: SparkSession, folder: str, run: str, days: list[_dt.date | None]) -> None:
    spark.createDataFrame([(d,) for d in days], _DATES).coalesce(1).write.parquet(f"{folder}/run={run}")


def _mark_done(spark: SparkSession, wh: Warehouse, run: str, days: int) -> None:
    spark.createDataFrame([(days,)], _DONE).coalesce(1).write.mode("overwrite").parquet(f"{wh.done}/run={run}")


def recover_pending(spark: SparkSession, wh: Warehouse) -> int:
    """Refresh the saved days of every run that stopped before its refresh was finished."""
    done = saved_state(spark, wh.done, "days long, run string").select("run")
    pending = saved_state(spark, wh.pending, "pickup_date date, run string").join(done, "run", "left_anti").collect()
    days = sorted({r.pickup_date for r in pending if r.pickup_date is not None})
    if days:
        refresh_silver_dates(spark, bz.read_bronze(spark, wh.bronze), wh.silver, days)
    for run in {r.run for r in pending}:
        _mark_done(spark, wh, run, len(days))
    return len(days)


def reload_and_refresh(
    spark: SparkSession,
    trips: DataFrame,
    landings: DataFrame,
    landing: loads.Landing,
    wh: Warehouse,
    recover: bool = True,
    log: dict | None = None,
) -> list[_dt.date]:
    """Apply one landing with month replace, then rebuild exactly the silver days it changed.

    The affected days are the pickup dates of the month's old and new bronze
    rows. With ``recover``, days saved by an earlier interrupted run are
    refreshed first. Returns the affected days.
    """
    if recover:
        recover_pending(spark, wh)
    old = bz.read_bronze(spark, wh.bronze).filter(F.col("source_month") == landing.source_month)
    # One pass over the month's partitions gives its old days and its current landing.
    old_parts = old.select("landing_id", "pickup_date").distinct().collect()
    current = old_parts[0].landing_id if old_parts else None
    new = loads.landing_rows(trips, landing.landing_id).select(F.to_date("tpep_pickup_datetime").alias("pickup_date"))
    affected = sorted(d for d in {r.pickup_date for r in old_parts} | _dates(new) if d is not None)
    run = uuid.uuid4().hex  # a rerun of a landing that was finished before must not count as finished
    _save_days(spark, wh.pending, run, affected)
    loads.load_landing(spark, trips, landings, landing, wh.bronze, log, current)
    refresh_silver_dates(spark, bz.read_bronze(spark, wh.bronze), wh.silver, affected)
    _mark_done(spark, wh, run, len(affected))
    return affected


def build_silver(
    spark: SparkSession, wh: Warehouse, quarantine: bool = False, bronze: DataFrame | None = None
) -> None:
    """Rebuild silver in full from bronze (the stored table unless ``bronze`` is given);
    with ``quarantine``, also store the rejected rows, with their reasons, beside
    silver (partitioned by source month)."""
    if bronze is None:
        bronze = bz.read_bronze(spark, wh.bronze)
    write_silver(spark, clean_trips(bronze), wh.silver, full=True)
    if quarantine:
        # Each month's rows meet in a few tasks, so the write gets few files.
        rejected = rejected_trips(bronze).repartitionByRange("source_month", "tpep_pickup_datetime")
        rejected.write.mode("overwrite").partitionBy("source_month").parquet(wh.rejected)


def read_quarantine(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The rejected rows stored beside silver, in file-column order."""
    return spark.read.schema(schemas.REJECTED_SCHEMA).parquet(wh.rejected).select(*schemas.REJECTED_SCHEMA.fieldNames())


def load_month_file(spark: SparkSession, path: str, landing: loads.Landing, wh: Warehouse) -> tuple[int, int]:
    """Load one landed file: replace its month in bronze, then refresh the silver days it changed.

    Days of the month's old and new rows are rebuilt from bronze and compared
    with stored silver as whole rows; only those that differ are written. A
    file without a needed column raises before anything is overwritten. Returns
    the file's rows and the number of days changed.
    """
    from meterwise.sources.landed import scan_trips

    recover_pending(spark, wh)
    rows = scan_trips(spark, path).withColumn("landing_id", F.lit(landing.landing_id).cast("long"))
    bz.validate_trip_schema(rows)
    old = {day for _, day in bz.bronze_partitions(spark, wh.bronze, [landing.source_month])}
    touched = sorted(d for d in old | _dates(rows.select(F.to_date("tpep_pickup_datetime").alias("pickup_date"))) if d)
    run = uuid.uuid4().hex
    _save_days(spark, wh.pending, run, touched)
    bz.reload_month(spark, rows, wh.bronze, landing.source_month)
    on_days = F.col("pickup_date").isin(touched)
    bronze = bz.read_bronze(spark, wh.bronze)
    differing = silver_day_differences(
        clean_trips(bronze.filter(on_days)), read_silver(spark, wh.silver).filter(on_days)
    )
    changed = [r.pickup_date for r in differing.collect()]
    _save_days(spark, wh.changed, run, [None, *changed])  # the null tells a load that changed nothing from a stopped one
    refresh_silver_dates(spark, bronze, wh.silver, changed)
    _mark_done(spark, wh, run, len(changed))
    return rows.count(), len(changed)


def build_marts(spark: SparkSession, wh: Warehouse) -> dict[str, DataFrame]:
    enriched = enrich_trips(read_silver(spark, wh.silver), read_zones(spark, wh.zones))
    return publish_marts(spark, enriched, wh.marts)


def stored_reports(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The five driver reports, made from the stored marts: no trip is read.

    ``report`` and ``position`` (from 1) tell which row of which report it is;
    columns that a report lacks are null.
    """
    stored = {name: spark.read.parquet(f"{wh.marts}/{name}") for name in MART_NAMES}
    zone_hour = stored["earnings_by_zone_hour"]
    best_first = F.col("earnings_per_hour").desc_nulls_last()
    places = [F.col(c).asc_nulls_first() for c in ("pu_borough", "pu_zone", "pickup_hour")]
    by_minute = F.col("avg_dollars_per_minute").desc_nulls_last()
    made = {
        "top_zone_hours": (reports.top_zone_hours(zone_hour), [best_first, *places]),
        "tipping_report": (reports.tipping_report(stored["tipping_by_payment"]), [F.desc("trip_count"), F.asc("payment_method")]),
        "airport_report": (reports.airport_report(stored["airport_runs"]), [F.desc("is_airport_trip")]),
        "efficiency_report": (reports.efficiency_report(stored["trip_efficiency"]), [by_minute, reports.bucket_position()]),
        "best_hours": (marts.best_hours(zone_hour), [best_first, F.asc("pickup_hour")]),
    }
    combined = None
    for name, (report, order) in made.items():
        # A report has one row per payment method, bucket or hour, or is cut to its top rows.
        position = F.row_number().over(Window.orderBy(*order)).cast("long")
        rows = report.withColumn("position", position).withColumn("report", F.lit(name))
        combined = rows if combined is None else combined.unionByName(rows, allowMissingColumns=True)
    return combined.select(*REPORT_COLUMNS)


def prepare_warehouse(
    spark: SparkSession,
    trips: DataFrame,
    landings: DataFrame,
    zones: DataFrame,
    wh: Warehouse,
    months: list[str] | None = None,
) -> None:
    """Zones, bronze (latest landing of ``months``, all by default), silver and marts."""
    load_zones(spark, zones, wh.zones)
    loads.backfill_bronze(spark, trips, landings, wh.bronze, months)
    build_silver(spark, wh)
    build_marts(spark, wh)


def run_month(
    spark: SparkSession,
    trips: DataFrame,
    landings: DataFrame,
    month: str,
    wh: Warehouse,
    fail: bool = True,
) -> DataFrame:
    """One month end to end; returns the rows of every gate that ran.

    Reload the month from its latest landing, refresh the silver days it
    changed, check silver (a failure stops before the marts), replace the
    four marts, check the zone-hour mart. With ``fail`` a failing gate raises
    after its report is written.
    """
    ordered = loads.landings_in_order(landings)
    current = [l for l in ordered if l.source_month == month]
    if not current:
        raise ValueError(f"no landing for month {month}")
    latest = max(current, key=lambda l: (l.landed_at, l.landing_id))
    reload_and_refresh(spark, trips, landings, latest, wh, log={l.landing_id: l for l in ordered})
    silver_report = run_gate(
        spark, read_silver(spark, wh.silver), silver_checks(), "silver", wh.path("gates/silver"), fail=False
    )
    failed = [r for r in silver_report.collect() if not r.passed]
    if failed:
        if fail:
            raise QualityGateError("silver", [(r.check_name, r.column_name, r.failures) for r in failed])
        return silver_report
    stored = build_marts(spark, wh)
    mart_report = run_gate(
        spark, stored["earnings_by_zone_hour"], mart_checks(), "earnings_by_zone_hour", wh.path("gates/marts"), fail=fail
    )
    return silver_report.unionByName(mart_report)


def target_month(run_date: _dt.date, lag_months: int = 2) -> str:
    """The month the daily job loads: ``lag_months`` before the run date's month."""
    y, m = run_date.year, run_date.month - lag_months
    while m <= 0:
        y, m = y - 1, m + 12
    return f"{y:04d}-{m:02d}"


def daily_scheduled_run(
    spark: SparkSession,
    trips: DataFrame,
    landings: DataFrame,
    run_date: _dt.date,
    wh: Warehouse,
) -> DataFrame:
    """The daily job: load the month two months before ``run_date`` (files land about
    two months late), then refresh silver, check, and rebuild the marts."""
    month = target_month(run_date)
    report = run_month(spark, trips, landings, month, wh)
    return report.select(
        F.lit(run_date).alias("run_date"), F.lit(month).alias("target_month"), *report.columns
    )


def backfill_months(
    spark: SparkSession, paths_by_month: dict[str, str], wh: Warehouse, zones: DataFrame | None = None
) -> list[str]:
    """Load many monthly files at once, then build silver and the four marts once.

    Each file is read with its own schema and cast to the bronze columns on
    its own (files of different months may disagree on types), the months
    are combined by name, and bronze is written in one pass with each month
    replaced whole. ``zones``, when given, replaces the zone dimension first.
    Returns the months loaded.
    """
    from meterwise.sources.landed import scan_trips

    combined = None
    for month, path in sorted(paths_by_month.items()):
        raw = scan_trips(spark, path)
        bz.validate_trip_schema(raw)
        cast = bz.bronze_rows(raw).withColumn("source_month", F.lit(month))
        combined = cast if combined is None else combined.unionByName(cast, allowMissingColumns=True)
    if combined is None:
        return []
    if zones is not None:
        load_zones(spark, zones, wh.zones)
    months = bz.replace_months(spark, combined, wh.bronze)
    build_silver(spark, wh)
    build_marts(spark, wh)
    return months
