"""Column expressions for trip measures.

All of them are built-in Spark functions, so they are evaluated in the JVM,
vectorised and code-generated; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone ids of the three airports: Newark (1), JFK (132) and LaGuardia (138).
AIRPORT_ZONE_IDS: tuple[int, ...] = (1, 132, 138)

# Upper edges, in miles, of the distance buckets, and the bucket labels in
# ascending order; an edge value belongs to the higher bucket.
DISTANCE_BUCKET_EDGES: tuple[float, ...] = (1, 3, 6, 12)
DISTANCE_BUCKET_LABELS: tuple[str, ...] = (
    "0 to 1 mi",
    "1 to 3 mi",
    "3 to 6 mi",
    "6 to 12 mi",
    "12 mi and up",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str, places: int) -> Column:
    """Round to ``places`` decimals, halves away from zero.

    Spark's ``round`` uses HALF_UP on the shortest decimal form of the double,
    which is rounding half away from zero for both signs.
    """
    return F.round(_col(c), places)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; null when the divisor is 0 or null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole wall-clock seconds from ``start`` to ``end``, truncated toward zero.

    The difference of two zone-less timestamps is an exact interval that never
    passes through the session time zone: 01:50 to 03:10 is 80 minutes even on
    a daylight-saving day.
    """
    return (_col(end) - _col(start)).cast("interval second").cast("long")


def weekday_name(d: Column | str) -> Column:
    """Full English day name of a date, e.g. ``Monday``."""
    return F.date_format(_col(d), "EEEE")


def month_start(d: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(d), "month")


def airport_flag(
    pickup_id: Column | str, dropoff_id: Column | str, ids: Sequence[int] = AIRPORT_ZONE_IDS
) -> Column:
    """True when either end is an airport zone; never null."""
    touches = _col(pickup_id).isin(list(ids)) | _col(dropoff_id).isin(list(ids))
    return F.when(touches, F.lit(True)).otherwise(F.lit(False))


def payment_method(code: Column | str) -> Column:
    """Payment code 1 is ``card``, 2 is ``cash``; anything else, null included, ``other``."""
    c = _col(code)
    return F.when(c == 1, "card").when(c == 2, "cash").otherwise("other")


def distance_bucket(
    miles: Column | str,
    edges: Sequence[float] = DISTANCE_BUCKET_EDGES,
    labels: Sequence[str] = DISTANCE_BUCKET_LABELS,
) -> Column:
    """Label of the distance bucket; values at or above the last edge get the last label."""
    m = _col(miles)
    expr = None
    for edge, label in zip(edges, labels):
        expr = F.when(m < edge, label) if expr is None else expr.when(m < edge, label)
    return expr.otherwise(labels[len(edges)])


def distance_bucket_rank(miles: Column | str, edges: Sequence[float] = DISTANCE_BUCKET_EDGES) -> Column:
    """Position (0 = shortest) of the distance bucket, for sorting buckets in distance order."""
    m = _col(miles)
    expr = None
    for i, edge in enumerate(edges):
        expr = F.when(m < edge, i) if expr is None else expr.when(m < edge, i)
    return expr.otherwise(len(edges))
