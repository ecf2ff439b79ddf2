"""One job per question, each over a folder of landed tables.

Every job takes ``(spark, source_dir)``, where ``source_dir`` holds
``trip_records``, ``file_landings`` and ``zone_lookup`` as Parquet, and
returns a DataFrame. Jobs whose result is a stored table write it into a
fresh workspace under ``spark.checkpoint.dir`` and return it read back.

"Current bronze" is what bronze holds once every landed file has been
applied with month-replace semantics: the rows of each source month's
latest landing. Jobs that only read bronze compute it as a broadcast
semi-join instead of writing it first; it is the same multiset of rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise import schemas
from meterwise.operators import forecast, history, marts, positioning, profiles, quantiles, reports, shifts
from meterwise.operators.checks import mart_checks, run_gate, silver_checks
from meterwise.operators.clean import clean_trips
from meterwise.operators.enrich import enrich_trips
from meterwise.plans import incremental, loads, mart_refresh, runs
from meterwise.plans.incremental import high_watermark
from meterwise.plans.runs import Warehouse
from meterwise.plans.workspace import Workspace
from meterwise.sources import bronze as bz
from meterwise.sources import landed, tables
from meterwise.sources.storage import write_overwrite


def current_bronze_of(spark: SparkSession, source_dir: str) -> DataFrame:
    trips = landed.read_trip_records(spark, source_dir)
    landings = landed.read_file_landings(spark, source_dir)
    return landed.current_bronze(trips, landings)


def silver_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_trips(current_bronze_of(spark, source_dir))


def enriched_of(spark: SparkSession, source_dir: str) -> DataFrame:
    zones = landed.read_zone_lookup(spark, source_dir)
    return enrich_trips(silver_of(spark, source_dir), zones)


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Replace table ``name`` in a fresh workspace with ``df`` and read it back."""
    path = Workspace.fresh(spark, name).path(name)
    write_overwrite(df.coalesce(1), path)
    return spark.read.parquet(path)


def _in_order(mart: DataFrame, *order) -> DataFrame:
    # A stored mart holds at most one row per group (zones x hours), so it is
    # sorted in one partition, without a range shuffle.
    return mart.coalesce(1).sortWithinPartitions(*order)


# Enriched trips and the four marts.


def enriched_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid trips with zone names, time parts, rates, tip share, airport flag and payment method."""
    return enriched_of(spark, source_dir)


def earnings_by_zone_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earnings per working hour by pickup borough, zone and hour (50+ trips), stored."""
    mart = _stored(spark, marts.earnings_by_zone_hour(enriched_of(spark, source_dir)), "earnings_by_zone_hour")
    return _in_order(mart, F.col("earnings_per_hour").desc_nulls_last(), "pu_borough", "pu_zone", "pickup_hour")


def tipping_by_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tipping by payment method, stored."""
    mart = _stored(spark, marts.tipping_by_payment(enriched_of(spark, source_dir)), "tipping_by_payment")
    return _in_order(mart, F.col("trip_count").desc(), "payment_method")


def airport_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airport trips against all other trips, stored."""
    mart = _stored(spark, marts.airport_runs(enriched_of(spark, source_dir)), "airport_runs")
    return _in_order(mart, F.col("is_airport_trip").desc())


def trip_efficiency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earnings per minute by distance bucket, stored."""
    mart = _stored(spark, marts.trip_efficiency(enriched_of(spark, source_dir)), "trip_efficiency")
    return _in_bucket_order(mart)


def _in_bucket_order(df: DataFrame) -> DataFrame:
    return _in_order(df, reports.bucket_position())


# Reports over the marts.


def best_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best hours of the day overall, collapsing the zones of the zone-hour mart."""
    return marts.best_hours(marts.earnings_by_zone_hour(enriched_of(spark, source_dir)))


def top_zone_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 15 zone-hours paying most per working hour."""
    return reports.top_zone_hours(marts.earnings_by_zone_hour(enriched_of(spark, source_dir)))


def tipping_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.tipping_report(marts.tipping_by_payment(enriched_of(spark, source_dir)))


def airport_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.airport_report(marts.airport_runs(enriched_of(spark, source_dir)))


def efficiency_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.efficiency_report(marts.trip_efficiency(enriched_of(spark, source_dir)))


def top_zone_hours_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three best-paying zone-hours of each pickup borough."""
    return reports.top_zone_hours_by_borough(marts.earnings_by_zone_hour(enriched_of(spark, source_dir)))


# Further earnings views.


def earnings_by_weekday_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.earnings_by_weekday_hour(enriched_of(spark, source_dir))


def best_shift_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each weekday, the four-hour shift that pays most per working hour."""
    return marts.best_shift_by_weekday(enriched_of(spark, source_dir))


def daily_earnings(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.daily_earnings(silver_of(spark, source_dir))


def borough_hour_earnings(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.borough_hour_earnings(enriched_of(spark, source_dir))


def zone_pair_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.zone_pair_flows(silver_of(spark, source_dir))


def airport_runs_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.airport_runs_by_hour(enriched_of(spark, source_dir))


def earnings_by_zone_hour_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.earnings_by_zone_hour_monthly(enriched_of(spark, source_dir))


def zone_hour_rate_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return quantiles.zone_hour_rate_quantiles(enriched_of(spark, source_dir))


def trip_total_quantiles_by_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    return quantiles.trip_total_quantiles_by_bucket(enriched_of(spark, source_dir))


# Profiles of raw data and the zone dimension.


def raw_payment_code_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.raw_payment_code_profile(current_bronze_of(spark, source_dir))


def bronze_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.bronze_null_profile(current_bronze_of(spark, source_dir))


def late_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.late_rows_report(current_bronze_of(spark, source_dir))


def duplicate_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.duplicate_rows_report(current_bronze_of(spark, source_dir))


def rejection_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.rejection_summary(current_bronze_of(spark, source_dir))


def correction_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    trips = landed.read_trip_records(spark, source_dir)
    return profiles.correction_diff(trips, landed.read_file_landings(spark, source_dir))


def latest_landings(spark: SparkSession, source_dir: str) -> DataFrame:
    return landed.latest_landings(landed.read_file_landings(spark, source_dir)).orderBy("source_month")


def zone_id_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.zone_id_duplicates(landed.read_zone_lookup(spark, source_dir))


def zone_name_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.zone_name_collisions(landed.read_zone_lookup(spark, source_dir))


def unmatched_zone_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    zones = landed.read_zone_lookup(spark, source_dir)
    return profiles.unmatched_zone_ids(silver_of(spark, source_dir), zones)


def rejected_trips_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine of current bronze rows failing the silver rules, stored beside silver."""
    wh = _warehouse(spark, "rejected_trips")
    runs.build_silver(spark, wh, quarantine=True, bronze=current_bronze_of(spark, source_dir))
    return runs.read_quarantine(spark, wh)


# Data-quality gates.


def quality_gate_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver's data tests in one pass; raises after reporting when any fails."""
    ws = Workspace.fresh(spark, "quality_gate_silver")
    return run_gate(spark, silver_of(spark, source_dir), silver_checks(), "silver", ws.path("gate_silver"))


def quality_gate_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The zone-hour mart's test; raises after reporting when it fails."""
    ws = Workspace.fresh(spark, "quality_gate_marts")
    mart = marts.earnings_by_zone_hour(enriched_of(spark, source_dir))
    write_overwrite(mart.coalesce(1), ws.path("earnings_by_zone_hour"))
    stored = spark.read.parquet(ws.path("earnings_by_zone_hour"))
    return run_gate(spark, stored, mart_checks(), "earnings_by_zone_hour", ws.path("gate_marts"))


def silver_high_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest pickup date in silver, or 1900-01-01 when silver is empty."""
    return high_watermark(silver_of(spark, source_dir))


# Loads, refreshes and runs: each works in a fresh warehouse folder.


def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(Workspace.fresh(spark, label).root)


def _inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return landed.load_landed_tables(spark, source_dir)


def _filed_inputs(spark: SparkSession, source_dir: str, wh: Warehouse) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The inputs with trip rows filed by landing, for loads that read one landing at a time."""
    trips, landings, zones = _inputs(spark, source_dir)
    return landed.file_by_landing(spark, trips, wh.path("landed")), landings, zones


def reload_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze after every landing is applied in landed order, each replacing its whole source month."""
    wh = _warehouse(spark, "reload_month")
    trips, landings, _ = _filed_inputs(spark, source_dir, wh)
    loads.load_all_landings(spark, trips, landings, wh.bronze)
    return bz.read_bronze(spark, wh.bronze)


def ingest_month_reference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze after every landing is applied with the original clear-then-append loader."""
    wh = _warehouse(spark, "ingest_month_reference")
    trips, landings, _ = _filed_inputs(spark, source_dir, wh)
    report = loads.ingest_all_original(spark, trips, landings, wh.path("landing"), wh.bronze)
    rows = [(l.load_seq, l.landing_id, l.source_month, total) for l, total in report]
    spark.createDataFrame(rows, "load_seq long, landing_id long, source_month string, bronze_rows long").coalesce(
        1
    ).write.mode("overwrite").parquet(wh.path("load_report"))
    return bz.read_original_bronze(spark, wh.bronze)


def bronze_rows_after_each_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The original loader's report: bronze's total rows right after each landing.

    Computed in one pass from per-(landing, pickup month) counts, which is
    what replaying the clear-then-append loads one by one would report.
    """
    trips, landings, _ = _inputs(spark, source_dir)
    return loads.original_rows_after_each_load(trips, landings)


def reload_defect_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per source month kept by the original loader against the exact month replace."""
    trips, landings, _ = _inputs(spark, source_dir)
    ref = loads.original_surviving_rows(trips, landings).groupBy("source_month").agg(
        F.count(F.lit(1)).alias("reference_rows")
    )
    exact = landed.current_bronze(trips, landings).groupBy("source_month").agg(F.count(F.lit(1)).alias("reload_rows"))
    return (
        ref.join(exact, "source_month", "full")
        .select(
            "source_month",
            F.coalesce("reference_rows", F.lit(0)).cast("long").alias("reference_rows"),
            F.coalesce("reload_rows", F.lit(0)).cast("long").alias("reload_rows"),
        )
        .withColumn("difference", F.col("reference_rows") - F.col("reload_rows"))
        .orderBy("source_month")
    )


CLEARED_MONTH = "2023-03"


def clear_month(spark: SparkSession, source_dir: str, month: str = CLEARED_MONTH) -> DataFrame:
    """Current bronze after the original loader's delete of one pickup month."""
    wh = _warehouse(spark, "clear_month")
    trips, landings, _ = _filed_inputs(spark, source_dir, wh)
    loads.backfill_bronze(spark, trips, landings, wh.bronze)
    bz.clear_month(spark, wh.bronze, month)
    return bz.read_bronze(spark, wh.bronze)


def load_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """The zone dimension replaced in full with the current lookup, rows as read."""
    wh = _warehouse(spark, "load_zones")
    return tables.load_zones(spark, landed.read_zone_lookup(spark, source_dir), wh.zones)


def silver_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver built from current bronze, stored in pickup-day partitions."""
    wh = _warehouse(spark, "silver_trips")
    tables.write_silver(spark, silver_of(spark, source_dir), wh.silver)
    return tables.read_silver(spark, wh.silver)


def refresh_silver_incremental_reference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver as the original date-cursor model leaves it after every landing."""
    wh = _warehouse(spark, "refresh_silver_incremental_reference")
    trips, landings, _ = _filed_inputs(spark, source_dir, wh)

    def refresh(_landing) -> None:
        incremental.refresh_silver(spark, bz.read_original_bronze(spark, wh.bronze), wh.silver)

    loads.ingest_all_original(spark, trips, landings, wh.path("landing"), wh.bronze, after_each=refresh, report=False)
    return tables.read_silver(spark, wh.silver)


def incremental_gap_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickup days where the date-cursor silver disagrees with an exact rebuild.

    The date-cursor silver is taken in closed form (each landing's valid rows
    dated after every earlier landing's latest valid day), so both sides are
    one pass over the trip rows.
    """
    trips, landings, _ = _inputs(spark, source_dir)
    return incremental.silver_day_differences(silver_of(spark, source_dir), loads.cursor_silver_rows(trips, landings))


def refresh_silver_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver kept exact under reloads: after each landing, rebuild exactly the days it changed."""
    wh = _warehouse(spark, "refresh_silver_dates")
    trips, landings, _ = _filed_inputs(spark, source_dir, wh)
    ordered = loads.landings_in_order(landings)
    log = {l.landing_id: l for l in ordered}
    for i, landing in enumerate(ordered):
        runs.reload_and_refresh(spark, trips, landings, landing, wh, recover=i == 0, log=log)
    return tables.read_silver(spark, wh.silver)


def backfill_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every month at once, build silver and the four marts once; trips per silver day."""
    wh = _warehouse(spark, "backfill_months")
    trips, landings, zones = _filed_inputs(spark, source_dir, wh)
    tables.load_zones(spark, zones, wh.zones)
    loads.backfill_bronze(spark, trips, landings, wh.bronze)
    runs.build_silver(spark, wh)
    runs.build_marts(spark, wh)
    silver = tables.read_silver(spark, wh.silver)
    return silver.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("trips")).orderBy("pickup_date")


RUN_MONTH = "2023-05"


def run_month(spark: SparkSession, source_dir: str, month: str = RUN_MONTH) -> DataFrame:
    """With every other month loaded, run one month end to end; the gate results."""
    wh = _warehouse(spark, "run_month")
    trips, landings, zones = _filed_inputs(spark, source_dir, wh)
    others = [r.source_month for r in landings.select("source_month").distinct().collect() if r.source_month != month]
    runs.prepare_warehouse(spark, trips, landings, zones, wh, sorted(others))
    return runs.run_month(spark, trips, landings, month, wh)


def daily_scheduled_run(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    """The daily job on the day the newest month is due: two months after its start."""
    wh = _warehouse(spark, "daily_scheduled_run")
    trips, landings, zones = _filed_inputs(spark, source_dir, wh)
    if run_date is None:
        newest = landings.agg(F.max("source_month")).first()[0]
        run_date = first_day_months_after(newest, 2)
    month = runs.target_month(run_date)
    others = [r.source_month for r in landings.select("source_month").distinct().collect() if r.source_month != month]
    runs.prepare_warehouse(spark, trips, landings, zones, wh, sorted(others))
    return runs.daily_scheduled_run(spark, trips, landings, run_date, wh)


def first_day_months_after(month: str, months: int):
    """First day of the month ``months`` after ``YYYY-MM``."""
    y, m = int(month[:4]), int(month[5:7]) + months
    while m > 12:
        y, m = y + 1, m - 12
    return _dt.date(y, m, 1)


def publish_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched trips as a view and the four marts replaced in full; each mart's row count."""
    stored = _published(spark, source_dir, _warehouse(spark, "publish_marts"))
    return tables.table_row_count(spark, stored).withColumnRenamed("table_name", "mart_name")


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total rows held in bronze, silver and the zone dimension after a load."""
    wh = _warehouse(spark, "table_row_counts")
    trips, landings, zones = _filed_inputs(spark, source_dir, wh)
    tables.load_zones(spark, zones, wh.zones)
    loads.backfill_bronze(spark, trips, landings, wh.bronze)
    runs.build_silver(spark, wh)
    return tables.table_row_count(
        spark,
        {
            "bronze": bz.read_bronze(spark, wh.bronze),
            "silver": tables.read_silver(spark, wh.silver),
            "zones": tables.read_zones(spark, wh.zones),
        },
    )


def _published(spark: SparkSession, source_dir: str, wh: Warehouse) -> dict[str, DataFrame]:
    """The four stored marts. Trips are cleaned once, into silver, which all four read."""
    tables.load_zones(spark, landed.read_zone_lookup(spark, source_dir), wh.zones)
    tables.write_silver(spark, silver_of(spark, source_dir), wh.silver, full=True)
    return runs.build_marts(spark, wh)


def reports_from_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five driver reports as one table, read from stored marts only."""
    wh = _warehouse(spark, "reports_from_marts")
    _published(spark, source_dir, wh)
    return runs.stored_reports(spark, wh)


def load_monthly_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed file loaded in turn; for each, its rows, the silver days it changed and silver's rows after it."""
    wh = _warehouse(spark, "load_monthly_files")
    _, landings, _ = _filed_inputs(spark, source_dir, wh)
    report = []
    for landing in loads.landings_in_order(landings):
        path = f"{wh.path('landed')}/landing_id={landing.landing_id}"
        file_rows, changed = runs.load_month_file(spark, path, landing, wh)
        silver_rows = tables.read_silver(spark, wh.silver).count()
        report.append((landing.load_seq, landing.landing_id, landing.source_month, file_rows, changed, silver_rows))
    schema = "load_seq long, landing_id long, source_month string, file_rows long, changed_days long, silver_rows long"
    return spark.createDataFrame(report, schema)


def advice_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each month's best-paying zone-hours earn in the month after."""
    return marts.advice_backtest(enriched_of(spark, source_dir))


def best_day_dependence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each zone-hour's earnings comes from its single best day."""
    return marts.best_day_dependence(enriched_of(spark, source_dir))


def waiting_time_between_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earnings per hour by pickup zone and hour, with the wait for the next trip counted as work."""
    trips = shifts.fleet_trips(spark.read.parquet(landed.table_path(source_dir, "vehicle_trips")))
    return shifts.waiting_time(trips, landed.read_zone_lookup(spark, source_dir))


def empty_return_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often a drop-off at an airport is followed by a long unpaid return."""
    return shifts.empty_returns(shifts.fleet_trips(spark.read.parquet(landed.table_path(source_dir, "vehicle_trips"))))


def next_hour_after_dropoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a driver earns in the hour after dropping off in each zone."""
    return shifts.next_hour(shifts.fleet_trips(spark.read.parquet(landed.table_path(source_dir, "vehicle_trips"))))


def expected_earnings_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected earnings per hour for every zone, weekday and hour, from wider groups where trips are few."""
    return marts.expected_earnings(enriched_of(spark, source_dir), landed.read_zone_lookup(spark, source_dir))


#: The last month's first week: trips up to the day before are complete.
FORECAST_FROM = _dt.date(2023, 12, 1)


def forecast_zone_demand(spark: SparkSession, source_dir: str, first_day: _dt.date = FORECAST_FROM) -> DataFrame:
    """Trips to expect in every zone and hour of a week, beside a plain mean and what came."""
    return forecast.forecast_zone_demand(silver_of(spark, source_dir), landed.read_zone_lookup(spark, source_dir), first_day)


def earnings_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What was known of each pickup month's earnings from when to when."""
    trips, landings, _ = _inputs(spark, source_dir)
    return history.earnings_versions(trips, landings)


def waiting_queues(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where and at which hours vehicles queue for passengers."""
    return shifts.waiting_queues(shifts.fleet_trips(spark.read.parquet(landed.table_path(source_dir, "vehicle_trips"))))


def shift_habits(spark: SparkSession, source_dir: str) -> DataFrame:
    """The best-paid quarter of shifts beside the others: waiting, airport runs and short trips."""
    trips = shifts.fleet_trips(spark.read.parquet(landed.table_path(source_dir, "vehicle_trips")))
    stored = Workspace.fresh(spark, "shift_habits").path("shift_figures")
    write_overwrite(shifts.shift_figures(trips), stored)
    return shifts.shift_habits(spark.read.parquet(stored))


def best_zone_to_wait(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where to wait after a drop-off in each zone to earn the most over the next four hours."""
    trips = shifts.fleet_trips(spark.read.parquet(landed.table_path(source_dir, "vehicle_trips")))
    return positioning.best_waiting_zones(trips, landed.read_zone_lookup(spark, source_dir))


def shift_settlement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each shift's charges settled against refunds; refunds that cancel nothing are stored for review."""
    matched = shifts.matched_refunds(spark.read.parquet(landed.table_path(source_dir, "vehicle_trips")))
    open_refunds = matched.where("not is_charge and not cancelled").drop("cents", "is_charge", "cancelled")
    write_overwrite(open_refunds, Workspace.fresh(spark, "shift_settlement").path("open_refunds"))
    return shifts.shift_settlement(matched)


MART_LOG_COLUMNS = (
    "load_seq", "mart_name", "pu_borough", "pu_zone", "pickup_hour", "payment_method", "is_airport_trip", "distance_bucket",
    "trip_count", "total_earnings", "hours_worked", "earnings_per_hour", "avg_fare_per_trip", "avg_distance_miles", "avg_fare",
    "avg_tip", "avg_tip_pct", "pct_trips_with_recorded_tip", "avg_total_per_trip", "avg_duration_min", "avg_dollars_per_minute",
    "avg_dollars_per_mile", "avg_total",
)


def refresh_marts_per_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed file loaded in turn, the four marts brought up to date after each; their rows after every load."""
    wh = _warehouse(spark, "refresh_marts_per_load")
    _, landings, zones = _filed_inputs(spark, source_dir, wh)
    tables.load_zones(spark, zones, wh.zones)
    for landing in loads.landings_in_order(landings):
        runs.load_month_file(spark, f"{wh.path('landed')}/landing_id={landing.landing_id}", landing, wh)
        mart_refresh.refresh_marts(spark, wh, landing.load_seq)
    return mart_refresh.read_mart_log(spark, wh).select(*MART_LOG_COLUMNS)
