"""Loading landed files into bronze.

Two loaders are kept side by side:

* the exact loader (``load_landing``): each landing replaces its whole
  source month; a landing older than the month's current one is skipped, so
  reruns and any arrival order leave the same table;
* the original loader (``ingest_landing_original``): delete every bronze
  row whose pickup falls in the file's month, then append the whole file.
  Out-of-month and undated rows duplicate on every rerun, and rows of other
  files dated in the month are lost; it is kept to measure that damage.

Landings are applied one at a time because each one changes what the next
one sees; the landing log is small (one row per landed file), so the loop
over it runs on the driver while every step it issues runs on the cluster.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.sources import bronze as bz
from meterwise.sources.landed import landing_order, latest_landings

log_ = logging.getLogger("meterwise.loads")


@dataclass(frozen=True)
class Landing:
    load_seq: int
    landing_id: int
    source_month: str
    landed_at: object


def landings_in_order(landings: DataFrame) -> list[Landing]:
    """The landing log in landed_at order (ties by landing_id), as small driver-side records."""
    rows = (
        landing_order(landings)
        .select("load_seq", "landing_id", "source_month", "landed_at")
        .orderBy("load_seq")
        .collect()
    )
    return [Landing(r.load_seq, r.landing_id, r.source_month, r.landed_at) for r in rows]


def landing_rows(trips: DataFrame, landing_id: int) -> DataFrame:
    """The trip rows a landing delivered."""
    return trips.filter(F.col("landing_id") == F.lit(landing_id))


def _current_landing_id(spark: SparkSession, bronze_path: str, month: str):
    b = bz.read_bronze(spark, bronze_path).filter(F.col("source_month") == month)
    row = b.select("landing_id").limit(1).collect()
    return row[0][0] if row else None


def load_landing(
    spark: SparkSession,
    trips: DataFrame,
    landings: DataFrame,
    landing: Landing,
    bronze_path: str,
    log: dict[int, Landing] | None = None,
    current: int | None | str = "unknown",
) -> bool:
    """Apply one landing with month-replace semantics; returns False when it was skipped.

    The month's current landing is read from bronze (or given as ``current``,
    None for an empty month); when it is newer than ``landing`` (greater
    landed_at, ties by greater id) nothing is written. ``log`` is the landing
    log by id, when the caller already holds it.
    """
    if current == "unknown":
        current = _current_landing_id(spark, bronze_path, landing.source_month)
    if current is not None and current != landing.landing_id:
        if log is None:
            log = {l.landing_id: l for l in landings_in_order(landings)}
        stored = log.get(current)
        if stored is not None and (stored.landed_at, current) > (landing.landed_at, landing.landing_id):
            return False
    bz.reload_month(spark, landing_rows(trips, landing.landing_id), bronze_path, landing.source_month)
    return True


# Source months reloaded side by side; each writes its own directory.
PARALLEL_MONTH_LOADS = 4


def load_all_landings(spark: SparkSession, trips: DataFrame, landings: DataFrame, bronze_path: str) -> None:
    """Bring bronze up to date with every landing in the log, month-replace semantics.

    A landing superseded by a later one of its month would be replaced
    anyway, so only each month's latest landing is loaded; months are
    independent directories and load side by side.
    """
    from concurrent.futures import ThreadPoolExecutor

    ordered = landings_in_order(landings)
    log = {l.landing_id: l for l in ordered}
    latest: dict[str, Landing] = {}
    for landing in ordered:
        latest[landing.source_month] = landing
    todo = list(latest.values())
    with ThreadPoolExecutor(max_workers=max(1, min(PARALLEL_MONTH_LOADS, len(todo)))) as pool:
        list(pool.map(lambda l: load_landing(spark, trips, landings, l, bronze_path, log), todo))


def latest_landing_rows(trips: DataFrame, landings: DataFrame, months: list[str] | None = None) -> dict[str, DataFrame]:
    """For each source month (or those in ``months``), the rows of its latest landing."""
    current = latest_landings(landings)
    if months is not None:
        current = current.filter(F.col("source_month").isin(months))
    picked = current.select("source_month", "landing_id").orderBy("source_month").collect()
    return {r.source_month: landing_rows(trips, r.landing_id) for r in picked}


def backfill_bronze(spark: SparkSession, trips: DataFrame, landings: DataFrame, bronze_path: str, months: list[str] | None = None) -> list[str]:
    """Load many months at once: each month's latest file is cast on its own, the
    months are combined, and bronze is written in one pass."""
    per_month = latest_landing_rows(trips, landings, months)
    combined = None
    for month, rows in per_month.items():
        cast = bz.bronze_rows(rows).withColumn("source_month", F.lit(month))
        combined = cast if combined is None else combined.unionByName(cast, allowMissingColumns=True)
    if combined is None:
        return []
    return bz.replace_months(spark, combined, bronze_path)


def ingest_landing_original(
    spark: SparkSession,
    trips: DataFrame,
    landing: Landing,
    landing_root: str,
    bronze_path: str,
    report: bool = True,
) -> int | None:
    """The original loader for one landing: land the file, clear its month by
    pickup date, append the whole file. Returns bronze's total rows afterwards
    (None when ``report`` is off)."""
    folder = bz.land_month(landing_rows(trips, landing.landing_id), landing_root, landing.source_month)
    filed = spark.read.parquet(folder)
    bz.clear_original_month(spark, bronze_path, landing.source_month)
    bz.append_bronze(filed, bronze_path)
    if not report:
        return None
    total = bz.read_original_bronze(spark, bronze_path).count()
    log_.info("loaded landing %s (%s); bronze now holds %d rows", landing.landing_id, landing.source_month, total)
    return total


def ingest_all_original(
    spark: SparkSession,
    trips: DataFrame,
    landings: DataFrame,
    landing_root: str,
    bronze_path: str,
    after_each=None,
    report: bool = True,
) -> list[tuple[Landing, int | None]]:
    """Apply every landing in landed_at order with the original loader.

    ``after_each(landing)`` runs after each load (the incremental refresh
    hooks in here). Returns each landing with bronze's total rows after it.
    """
    totals = []
    for landing in landings_in_order(landings):
        total = ingest_landing_original(spark, trips, landing, landing_root, bronze_path, report)
        totals.append((landing, total))
        if after_each is not None:
            after_each(landing)
    return totals


# The original loader in closed form. A row of landing s is deleted by the
# first later landing whose source month is the row's pickup month; rows
# with no pickup are never deleted. That makes the replay a pass over
# pre-aggregated counts instead of one load per landing.


def _seq(landings: DataFrame) -> DataFrame:
    return landing_order(landings).select("landing_id", "source_month", "load_seq")


def original_surviving_rows(trips: DataFrame, landings: DataFrame) -> DataFrame:
    """Trip rows bronze holds after every landing is applied with the original loader."""
    from meterwise import schemas
    from meterwise.sizing import broadcast_if_small

    seq = _seq(landings)
    last = seq.groupBy(F.col("source_month").alias("_pickup_month")).agg(F.max("load_seq").alias("_last_clear"))
    rows = trips.join(broadcast_if_small(seq.select("landing_id", "load_seq")), "landing_id").withColumn(
        "_pickup_month", F.date_format("tpep_pickup_datetime", "yyyy-MM")
    )
    kept = rows.join(broadcast_if_small(last), "_pickup_month", "left").filter(
        F.col("_pickup_month").isNull() | F.col("_last_clear").isNull() | (F.col("_last_clear") <= F.col("load_seq"))
    )
    return kept.select(*schemas.TRIP_RECORD_COLUMNS).withColumn("pickup_date", F.to_date("tpep_pickup_datetime"))


def original_rows_after_each_load(trips: DataFrame, landings: DataFrame) -> DataFrame:
    """Bronze's total rows right after each landing under the original loader.

    Rows are first counted per (landing, pickup month), a tiny table. Each
    such count enters bronze at its landing and leaves at the first later
    landing for its pickup month; a running sum over the landing sequence
    then gives the total after every load.
    """
    from pyspark.sql import Window

    from meterwise.sizing import broadcast_if_small

    seq = _seq(landings)
    counts = (
        trips.join(broadcast_if_small(seq.select("landing_id", "load_seq")), "landing_id")
        .groupBy("load_seq", F.date_format("tpep_pickup_datetime", "yyyy-MM").alias("pickup_month"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    clears = seq.select(F.col("source_month").alias("pickup_month"), F.col("load_seq").alias("clear_seq"))
    leaves = (
        counts.join(clears, "pickup_month")
        .filter(F.col("clear_seq") > F.col("load_seq"))
        .groupBy("load_seq", "pickup_month")
        .agg(F.min("clear_seq").alias("leave_seq"))
    )
    events = counts.select(F.col("load_seq").alias("at"), F.col("n")).unionByName(
        counts.join(leaves, ["load_seq", "pickup_month"]).select(F.col("leave_seq").alias("at"), (-F.col("n")).alias("n"))
    )
    delta = events.groupBy("at").agg(F.sum("n").alias("delta"))
    # The landing log is small: one row per landed file.
    running = Window.orderBy("load_seq").rowsBetween(Window.unboundedPreceding, 0)
    return (
        seq.join(delta, seq.load_seq == delta.at, "left")
        .withColumn("bronze_rows", F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("long"))
        .select(F.col("load_seq").cast("long"), "landing_id", "source_month", "bronze_rows")
        .orderBy("load_seq")
    )


def cursor_silver_rows(trips: DataFrame, landings: DataFrame) -> DataFrame:
    """Silver as the original date-cursor refresh leaves it, in closed form.

    Silver never revises a row and bronze only loses rows it already had, so
    after landing k silver gains exactly that landing's valid rows dated after
    the latest valid day of all earlier landings (1900-01-01 once silver
    exists but is empty); the first landing contributes all its valid rows.
    """
    from pyspark.sql import Window

    from meterwise.operators.clean import type_trips, valid_trip
    from meterwise.plans.incremental import EMPTY_WATERMARK
    from meterwise.sizing import broadcast_if_small

    seq = _seq(landings).select("landing_id", "load_seq")
    valid = trips.join(broadcast_if_small(seq), "landing_id").filter(valid_trip()).withColumn(
        "pickup_date", F.to_date("tpep_pickup_datetime")
    )
    latest_day = valid.groupBy("load_seq").agg(F.max("pickup_date").alias("_max_day"))
    # The landing log is small: one row per landed file.
    before = Window.orderBy("load_seq").rowsBetween(Window.unboundedPreceding, -1)
    cursor = (
        seq.join(latest_day, "load_seq", "left")
        .withColumn("_seen", F.max("_max_day").over(before))
        .withColumn(
            "_cursor",
            F.when(F.col("load_seq") == 1, F.lit(None)).otherwise(F.coalesce("_seen", F.lit(EMPTY_WATERMARK))),
        )
        .select("landing_id", "_cursor")
    )
    kept = valid.join(broadcast_if_small(cursor), "landing_id").filter(
        F.col("_cursor").isNull() | (F.col("pickup_date") > F.col("_cursor"))
    )
    return type_trips(kept)
