"""Silver rules: drop trips that cannot be real, then type and rename.

Each rule is a separate filter operator so it can be tested and reused; the
combined ``clean_trips`` applies all of them in one ``filter`` followed by one
``select``, which Spark pushes into the Parquet scan where it can.

A row survives only when its predicate is true, so a null or NaN input drops
the row in every rule except the passenger rule, which keeps null counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.functions import elapsed_seconds

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Whole elapsed minutes must lie within 1..720; as seconds, 60 <= s < 43,260.
MIN_MINUTES = 1
MAX_MINUTES = 720
MAX_MILES = 200
MAX_PASSENGERS = 8
PAYMENT_CODES = (1, 2, 3, 4, 5, 6)


def _seconds() -> Column:
    return elapsed_seconds(PICKUP, DROPOFF)


def _is_number(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def times_present() -> Column:
    return F.col(PICKUP).isNotNull() & F.col(DROPOFF).isNotNull()


def time_order_ok() -> Column:
    return F.col(DROPOFF) > F.col(PICKUP)


def duration_ok(lo: int = MIN_MINUTES, hi: int = MAX_MINUTES) -> Column:
    # Whole minutes, truncated: lo <= floor(s / 60) <= hi.
    s = _seconds()
    return (s >= lo * 60) & (s < (hi + 1) * 60)


def distance_ok(max_miles: float = MAX_MILES) -> Column:
    d = F.col("trip_distance")
    return _is_number(d) & (d > 0) & (d < max_miles)


def amounts_ok() -> Column:
    fare, total = F.col("fare_amount"), F.col("total_amount")
    return _is_number(fare) & (fare >= 0) & _is_number(total) & (total >= 0)


def passengers_ok(max_n: int = MAX_PASSENGERS) -> Column:
    p = F.col("passenger_count")
    return p.isNull() | p.between(0, max_n)


def payment_type_ok(lo: int = PAYMENT_CODES[0], hi: int = PAYMENT_CODES[-1]) -> Column:
    return F.col("payment_type").between(lo, hi)


def filter_time_order(raw: DataFrame) -> DataFrame:
    """Keep trips whose dropoff is strictly after the pickup."""
    return raw.filter(times_present() & time_order_ok())


def filter_duration(raw: DataFrame, lo: int = MIN_MINUTES, hi: int = MAX_MINUTES) -> DataFrame:
    """Keep trips lasting ``lo`` to ``hi`` whole minutes (60 s <= duration < 43,260 s)."""
    return raw.filter(times_present() & duration_ok(lo, hi))


def filter_distance(raw: DataFrame, max_miles: float = MAX_MILES) -> DataFrame:
    """Keep 0 < miles < ``max_miles``; null and NaN distances are dropped."""
    return raw.filter(distance_ok(max_miles))


def filter_amounts(raw: DataFrame) -> DataFrame:
    """Keep trips whose fare and total are both at least 0 (not null, not NaN)."""
    return raw.filter(amounts_ok())


def filter_passengers(raw: DataFrame, max_n: int = MAX_PASSENGERS) -> DataFrame:
    """Keep a null passenger count or one within 0..``max_n``, tested before rounding."""
    return raw.filter(passengers_ok(max_n))


def filter_payment_type(raw: DataFrame) -> DataFrame:
    """Keep payment codes 1 to 6."""
    return raw.filter(payment_type_ok())


def valid_trip() -> Column:
    """The conjunction of every silver rule."""
    return (
        times_present()
        & time_order_ok()
        & duration_ok()
        & distance_ok()
        & amounts_ok()
        & passengers_ok()
        & payment_type_ok()
    )


def type_trips(raw: DataFrame) -> DataFrame:
    """Silver names and types: the pickup date, renamed times, distance and ids, and
    the passenger count rounded half away from zero to a whole number."""
    return raw.select(*silver_columns())


def silver_columns() -> list[Column]:
    """The silver columns as expressions of raw ones."""
    return [
        F.to_date(PICKUP).alias("pickup_date"),
        F.col(PICKUP).alias("pickup_at"),
        F.col(DROPOFF).alias("dropoff_at"),
        F.round(F.col("passenger_count")).cast("long").alias("passenger_count"),
        F.col("trip_distance").alias("trip_distance_miles"),
        F.col("pulocationid").cast("long").alias("pu_location_id"),
        F.col("dolocationid").cast("long").alias("do_location_id"),
        F.col("payment_type").cast("long").alias("payment_type"),
        *map(F.col, ("fare_amount", "tip_amount", "tolls_amount", "total_amount")),
        trip_duration_minutes().alias("trip_duration_min"),
    ]


def trip_duration_minutes() -> Column:
    """Elapsed whole seconds / 60, not rounded."""
    return _seconds() / F.lit(60.0)


def trip_duration(raw: DataFrame) -> DataFrame:
    """Add ``trip_duration_min`` to raw rows."""
    return raw.withColumn("trip_duration_min", trip_duration_minutes())


def clean_trips(raw: DataFrame) -> DataFrame:
    """Bronze rows -> the 13-column silver table: every rule, then the typed projection."""
    return type_trips(raw.filter(valid_trip()))


# Rule names in reporting order, each with the predicate that flags a failure.
# A rule whose inputs are missing fails only as ``missing_time``.
def rejection_rules() -> list[tuple[str, Column]]:
    present = times_present()
    p = F.col("passenger_count")
    return [
        ("missing_time", ~present),
        ("time_order", present & ~time_order_ok()),
        ("duration", present & ~duration_ok()),
        ("distance", ~distance_ok()),
        ("amounts", ~amounts_ok()),
        ("passengers", p.isNotNull() & ~p.between(0, MAX_PASSENGERS)),
        ("payment_type", F.col("payment_type").isNull() | ~payment_type_ok()),
    ]


REJECTION_RULE_NAMES: tuple[str, ...] = (
    "missing_time",
    "time_order",
    "duration",
    "distance",
    "amounts",
    "passengers",
    "payment_type",
)


def rejection_reasons() -> Column:
    """Array of the names of every rule the row breaks, in rule order."""
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rejection_rules()]
    return F.array_compact(F.array(*flags))


def rejected_trips(raw: DataFrame) -> DataFrame:
    """Raw rows failing at least one silver rule, with ``reasons``.

    Rejected rows and ``clean_trips`` rows partition the input: together
    they hold every input row exactly once.
    """
    from meterwise import schemas

    with_reasons = raw.select(*schemas.TRIP_RECORD_COLUMNS, rejection_reasons().alias("reasons"))
    return with_reasons.filter(F.size("reasons") > 0)
