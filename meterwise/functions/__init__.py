"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation.
"""

from meterwise.functions.columns import (
    AIRPORT_ZONE_IDS,
    DISTANCE_BUCKET_EDGES,
    DISTANCE_BUCKET_LABELS,
    airport_flag,
    distance_bucket,
    distance_bucket_rank,
    elapsed_seconds,
    month_start,
    payment_method,
    ratio,
    round_half_away,
    weekday_name,
)

__all__ = [
    "AIRPORT_ZONE_IDS",
    "DISTANCE_BUCKET_EDGES",
    "DISTANCE_BUCKET_LABELS",
    "airport_flag",
    "distance_bucket",
    "distance_bucket_rank",
    "elapsed_seconds",
    "month_start",
    "payment_method",
    "ratio",
    "round_half_away",
    "weekday_name",
]
