"""Silver, the zone dimension, marts and row-count reports."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterwise import schemas
from meterwise.sources.storage import (
    dealt,
    empty_partitions,
    read_partitioned,
    write_dynamic,
    write_overwrite,
)

SILVER_PARTITIONS = ("pickup_date",)

log_ = logging.getLogger("meterwise.tables")


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Silver with its 13 columns in table order; empty when not built yet."""
    return read_partitioned(spark, path, schemas.SILVER_SCHEMA, schemas.SILVER_COLUMNS)


def _silver_layout(silver: DataFrame) -> DataFrame:
    return _sorted_days(dealt(silver, "pickup_date"))


def _sorted_days(silver: DataFrame) -> DataFrame:
    # Sorted by pickup zone inside each file, so zone filters skip row groups.
    return silver.sortWithinPartitions("pickup_date", "pu_location_id")


def write_silver(
    spark: SparkSession,
    silver: DataFrame,
    path: str,
    dates: Sequence | None = None,
    full: bool = False,
    by_day: bool = False,
) -> None:
    """Store silver rows in ``pickup_date`` partitions, sorted by pickup zone inside.

    Only the days present in ``silver`` are replaced. ``dates`` lists days
    being rebuilt: any of them that ``silver`` has no row for is emptied, so
    a day left with no valid trip disappears. ``full`` replaces the table.
    ``by_day`` says that ``silver`` is read from a table stored by pickup day:
    each task then holds few days and writes them as they are, without a shuffle.
    """
    layout = _sorted_days if by_day else _silver_layout
    rows = silver.select(*schemas.SILVER_COLUMNS)
    if full:
        layout(rows).write.mode("overwrite").partitionBy(*SILVER_PARTITIONS).parquet(path)
        return
    replace_days(spark, rows, path, dates, layout)


def replace_days(
    spark: SparkSession, rows: DataFrame, path: str, dates: Sequence | None, layout: Callable[[DataFrame], DataFrame]
) -> None:
    """Replace the ``pickup_date`` partitions that ``rows`` has, and empty those of ``dates`` that it lacks."""
    # The write itself notes which days it had rows for.
    written = Observation()
    days = F.concat_ws(",", F.collect_set(F.col("pickup_date").cast("string"))).alias("days")
    write_dynamic(layout(rows.observe(written, days)), path, SILVER_PARTITIONS)
    if dates:
        present = set((written.get["days"] or "").split(","))
        gone = [(d,) for d in dates if str(d) not in present]
        if gone:
            empty_partitions(spark, path, rows.schema, SILVER_PARTITIONS, gone)


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a zone CSV with a header row, inferring types; the id becomes a long.

    Names are kept exactly as written: surrounding and doubled spaces stay.
    """
    raw = spark.read.csv(
        path, header=True, inferSchema=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    by_lower = {c.lower(): c for c in raw.columns}
    return raw.select(
        *[
            (F.col(by_lower[f.name]) if f.name in by_lower else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schemas.ZONE_SCHEMA.fields
        ]
    )


def load_zones(spark: SparkSession, zones: DataFrame, path: str) -> DataFrame:
    """Replace the zone dimension with ``zones`` in full, rows kept exactly as read.

    No trimming, case change or de-duplication: an id listed twice stays
    twice. Returns the stored dimension.
    """
    cast = zones.select(*[F.col(f.name).cast(f.dataType) for f in schemas.ZONE_SCHEMA.fields])
    write_overwrite(cast.coalesce(1), path)
    stored = read_zones(spark, path)
    log_.info("loaded %d zones into %s", stored.count(), path)
    return stored


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.ZONE_SCHEMA).parquet(path)


MART_NAMES = ("earnings_by_zone_hour", "tipping_by_payment", "airport_runs", "trip_efficiency")


def publish_marts(spark: SparkSession, enriched: DataFrame, root: str, view_name: str = "enriched_trips") -> dict[str, DataFrame]:
    """Expose enriched trips as a temporary view and replace the four marts in full.

    Each mart is a small grouped result, so it is written as one file.
    Returns the stored marts, read back.
    """
    from meterwise.operators import marts

    enriched.createOrReplaceTempView(view_name)
    builders = {
        "earnings_by_zone_hour": marts.earnings_by_zone_hour,
        "tipping_by_payment": marts.tipping_by_payment,
        "airport_runs": marts.airport_runs,
        "trip_efficiency": marts.trip_efficiency,
    }
    stored = {}
    for name in MART_NAMES:
        path = f"{root.rstrip('/')}/{name}"
        write_overwrite(builders[name](enriched).coalesce(1), path)
        stored[name] = spark.read.parquet(path)
    return stored


def table_row_count(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Total rows held by each table (not rows added), one row per table."""
    counts = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])
    return counts if counts is not None else spark.createDataFrame([], schema)
