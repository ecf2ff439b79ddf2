"""Single-operator jobs: one cleaning, enrichment or check step over the full tables.

Each applies exactly one operator to current bronze (cleaning steps) or to
silver (enrichment steps), so a step can be inspected, tested and timed on
its own. Every job takes ``(spark, source_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterwise import schemas
from meterwise.operators import checks, clean, enrich
from meterwise.plans.jobs import current_bronze_of, silver_of
from meterwise.plans.workspace import Workspace
from meterwise.sources import bronze as bz
from meterwise.sources import landed
from meterwise.sizing import broadcast_if_small


def scan_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed trip row with the file's own schema; no row dropped."""
    return landed.scan_trips(spark, landed.table_path(source_dir, "trip_records"))


def land_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's latest file filed under ``year=YYYY/month=MM``; the landing area read back."""
    trips = landed.read_trip_records(spark, source_dir)
    current = landed.latest_landings(landed.read_file_landings(spark, source_dir)).select("landing_id")
    root = Workspace.fresh(spark, "land_month").landing
    bz.land_months(trips.join(broadcast_if_small(current), "landing_id", "left_semi"), root)
    return spark.read.schema(schemas.TRIP_RECORD_SCHEMA).parquet(root).select(*schemas.TRIP_RECORD_COLUMNS)


def append_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed file appended to a bronze table created on first use, nothing cleared.

    Reruns and corrections add their rows again: this is the raw history of
    everything delivered, in pickup-day partitions.
    """
    trips = landed.read_trip_records(spark, source_dir)
    landings = landed.read_file_landings(spark, source_dir)
    path = Workspace.fresh(spark, "append_bronze").bronze
    bz.append_bronze(landed.landed_rows(trips, landings), path)
    return bz.read_original_bronze(spark, path)


def rows_after_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current bronze rows dated strictly after silver's latest pickup date: what the
    next date-cursor refresh would read."""
    from meterwise.plans import incremental

    watermark = incremental.high_watermark(silver_of(spark, source_dir)).first()["watermark"]
    return incremental.rows_after_watermark(current_bronze_of(spark, source_dir), watermark)


def type_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current bronze in silver names and types, before any rule is applied."""
    return clean.type_trips(current_bronze_of(spark, source_dir))


def trip_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current bronze with ``trip_duration_min``."""
    return clean.trip_duration(current_bronze_of(spark, source_dir))


def filter_time_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.filter_time_order(current_bronze_of(spark, source_dir))


def filter_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.filter_duration(current_bronze_of(spark, source_dir))


def filter_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.filter_distance(current_bronze_of(spark, source_dir))


def filter_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.filter_amounts(current_bronze_of(spark, source_dir))


def filter_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.filter_passengers(current_bronze_of(spark, source_dir))


def filter_payment_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.filter_payment_type(current_bronze_of(spark, source_dir))


def join_pickup_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    return enrich.join_pickup_zone(silver_of(spark, source_dir), landed.read_zone_lookup(spark, source_dir))


def join_dropoff_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    return enrich.join_dropoff_zone(silver_of(spark, source_dir), landed.read_zone_lookup(spark, source_dir))


def pickup_time_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    return enrich.pickup_time_parts(silver_of(spark, source_dir))


def dollars_per_mile(spark: SparkSession, source_dir: str) -> DataFrame:
    return enrich.dollars_per_mile(silver_of(spark, source_dir))


def dollars_per_minute(spark: SparkSession, source_dir: str) -> DataFrame:
    return enrich.dollars_per_minute(silver_of(spark, source_dir))


def tip_pct(spark: SparkSession, source_dir: str) -> DataFrame:
    return enrich.tip_pct(silver_of(spark, source_dir))


def flag_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    return enrich.flag_airport(silver_of(spark, source_dir))


def payment_method(spark: SparkSession, source_dir: str) -> DataFrame:
    return enrich.payment_method(silver_of(spark, source_dir))


def distance_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    return enrich.distance_bucket(silver_of(spark, source_dir)).drop("bucket_rank")


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null counts of the raw columns the silver tests guard, over current bronze."""
    cols = ["pickup_date", "tpep_pickup_datetime", "tpep_dropoff_datetime", "fare_amount"]
    return checks.check_not_null(current_bronze_of(spark, source_dir), cols)


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw payment codes outside 1..6 with their counts; nulls pass."""
    return checks.check_accepted_values(current_bronze_of(spark, source_dir), "payment_type", checks.ACCEPTED_PAYMENT_CODES)
