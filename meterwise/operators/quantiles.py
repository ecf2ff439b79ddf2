"""Approximate quantiles of per-trip measures.

``percentile_approx`` keeps a mergeable quantile sketch per group: each task
summarises its own rows and only the sketches are shuffled, so a group that
holds a third of all trips costs no more than any other. With accuracy
``ACCURACY`` the rank error is at most n / ``ACCURACY``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.functions import distance_bucket, distance_bucket_rank
from meterwise.operators.marts import MIN_ZONE_HOUR_TRIPS, ZONE_HOUR_KEYS

ACCURACY = 1_000


def zone_hour_rate_quantiles(enriched: DataFrame, min_trips: int = MIN_ZONE_HOUR_TRIPS) -> DataFrame:
    """Median and 90th percentile of per-trip dollars per minute for each zone-hour.

    Uses trips with a pickup zone name and a rate; groups with fewer than
    ``min_trips`` such trips are dropped, as in the zone-hour mart.
    """
    rate = F.col("dollars_per_minute")
    return (
        enriched.filter(F.col("pu_zone").isNotNull() & rate.isNotNull())
        .groupBy(*ZONE_HOUR_KEYS)
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.percentile_approx(rate, [0.5, 0.9], ACCURACY).alias("_q"),
        )
        .filter(F.col("trip_count") >= min_trips)
        .select(
            *ZONE_HOUR_KEYS,
            "trip_count",
            F.col("_q")[0].alias("median_dollars_per_minute"),
            F.col("_q")[1].alias("p90_dollars_per_minute"),
        )
    )


def trip_total_quantiles_by_bucket(enriched: DataFrame) -> DataFrame:
    """Quartiles of the amount charged per trip in each distance bucket."""
    return (
        enriched.groupBy(
            distance_bucket_rank("trip_distance_miles").alias("_rank"),
            distance_bucket("trip_distance_miles").alias("distance_bucket"),
        )
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.percentile_approx("total_amount", [0.25, 0.5, 0.75], ACCURACY).alias("_q"),
        )
        .orderBy("_rank")
        .select(
            "distance_bucket",
            "trip_count",
            F.col("_q")[0].alias("q25_total"),
            F.col("_q")[1].alias("q50_total"),
            F.col("_q")[2].alias("q75_total"),
        )
    )
