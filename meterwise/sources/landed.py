"""The landed tables: trip rows of every landed file, the landing log, zones.

A folder of landed tables holds ``trip_records``, ``file_landings`` and
``zone_lookup`` as Parquet. ``trip_records`` grows with the data; the other
two are small (one row per landed file, one row per zone).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterwise import schemas
from meterwise.sizing import broadcast_if_small
from meterwise.sources.storage import dealt


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_TIMES = (T.TimestampType, T.TimestampNTZType)


class TripSchemaError(ValueError):
    """A landed file lacks a column the silver rules need, or has an unusable type."""


def validate_trip_schema(df: DataFrame) -> None:
    """Check a landed file before anything is overwritten.

    Every column the silver rules read must be present (names compared
    case-insensitively) with a type that casts to the bronze type.
    """
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    problems = []
    for name in schemas.REQUIRED_TRIP_COLUMNS:
        field = by_lower.get(name.lower())
        if field is None:
            problems.append(f"missing column {name}")
            continue
        want = _TIMES if name.startswith("tpep_") else _NUMERIC
        if not isinstance(field.dataType, want):
            problems.append(f"{name} has type {field.dataType.simpleString()}")
    if problems:
        raise TripSchemaError("landed file rejected: " + "; ".join(problems))


def conform_trip_columns(df: DataFrame, columns=schemas.TRIP_RECORD_COLUMNS) -> DataFrame:
    """Select ``columns`` in canonical order and types, matching names case-insensitively.

    A column missing from the input becomes a typed null, so files whose
    exporters dropped an optional column still combine with the others.
    """
    by_lower = {c.lower(): c for c in df.columns}
    out: list[Column] = []
    for name in columns:
        source = by_lower.get(name.lower())
        typ = schemas.trip_type(name)
        if source is None:
            out.append(F.lit(None).cast(typ).alias(name))
        elif df.schema[source].dataType == typ:
            out.append(F.col(source).alias(name))
        else:
            out.append(F.col(source).cast(typ).alias(name))
    return df.select(*out)


def read_trip_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every trip row of every landed file, with the landing columns.

    The schema is checked as read: a table without a column that the silver
    rules need raises ``TripSchemaError`` instead of reading as nulls.
    """
    raw = spark.read.parquet(table_path(source_dir, "trip_records"))
    validate_trip_schema(raw)
    return conform_trip_columns(raw)


def read_file_landings(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.schema(schemas.FILE_LANDINGS_SCHEMA).parquet(table_path(source_dir, "file_landings"))


def read_zone_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = spark.read.parquet(table_path(source_dir, "zone_lookup"))
    by_lower = {c.lower(): c for c in raw.columns}
    return raw.select(
        *[F.col(by_lower[f.name]).cast(f.dataType).alias(f.name) for f in schemas.ZONE_SCHEMA.fields]
    )


def scan_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read one landed trip file with its own schema; no row is dropped.

    Columns keep the file's names and types; ``conform_trip_columns`` casts
    them to the bronze schema when months are combined.
    """
    return spark.read.parquet(path)


def with_pickup_date(df: DataFrame) -> DataFrame:
    """Add ``pickup_date``, the calendar date of the pickup (null when it is null)."""
    return df.withColumn("pickup_date", F.to_date("tpep_pickup_datetime"))


def landing_order(landings: DataFrame) -> DataFrame:
    """Landings with ``load_seq`` = 1, 2, ... in landed_at order, ties by landing_id.

    The landing log has one row per landed file, so the global ordering
    window runs over a small table.
    """
    from pyspark.sql import Window

    w = Window.orderBy(F.col("landed_at").asc(), F.col("landing_id").asc())
    return landings.withColumn("load_seq", F.row_number().over(w).cast("long"))


def latest_landings(landings: DataFrame) -> DataFrame:
    """One row per source month: its current landing and how many landings it had.

    The current landing has the greatest ``landed_at``, ties by the greater
    ``landing_id``. A plain grouped aggregate, so it pre-aggregates per task.
    """
    order = F.struct("landed_at", "landing_id")
    latest = F.max_by(F.struct("landing_id", "landed_at", "landing_kind"), order)
    return (
        landings.groupBy("source_month")
        .agg(latest.alias("_latest"), F.count(F.lit(1)).alias("landings"))
        .select(
            "source_month",
            F.col("_latest.landing_id").alias("landing_id"),
            F.col("_latest.landed_at").alias("landed_at"),
            F.col("_latest.landing_kind").alias("landing_kind"),
            F.col("landings").cast("long").alias("landings"),
        )
    )


def current_bronze(trips: DataFrame, landings: DataFrame) -> DataFrame:
    """Rows of each source month's latest landing, with ``pickup_date``.

    This is what bronze holds once every landing has been applied with
    month-replace semantics. Rows whose landing is unknown are dropped. The
    landing log is broadcast after a row-count check, so the trip rows are
    filtered map-side without a shuffle.
    """
    current = latest_landings(landings).select("landing_id")
    kept = trips.join(broadcast_if_small(current), "landing_id", "left_semi")
    return with_pickup_date(kept.select(*schemas.TRIP_RECORD_COLUMNS))


def landed_rows(trips: DataFrame, landings: DataFrame) -> DataFrame:
    """Trip rows of every landing that has a landing-log row, older landings included."""
    known = landings.select("landing_id")
    kept = trips.join(broadcast_if_small(known), "landing_id", "left_semi")
    return kept.select(*schemas.TRIP_RECORD_COLUMNS)


def load_landed_tables(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(trip_records, file_landings, zone_lookup)`` of a folder of landed tables."""
    return (
        read_trip_records(spark, source_dir),
        read_file_landings(spark, source_dir),
        read_zone_lookup(spark, source_dir),
    )


def file_by_landing(spark: SparkSession, trips: DataFrame, path: str) -> DataFrame:
    """Store trip rows in ``landing_id=`` folders and read them back.

    Loads that take one landing at a time then read only its folder. A large
    landing is split over several tasks, and each folder gets few files.
    """
    dealt(trips, "landing_id").write.mode("overwrite").partitionBy("landing_id").parquet(path)
    return spark.read.schema(trips.schema).parquet(path).select(trips.columns)
