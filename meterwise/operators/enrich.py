"""Enriched trips: silver plus zone names, time parts, rates, tip share,
airport flag and payment method.

The zone dimension is small and fixed in size, so both zone joins broadcast
it (after a row-count check) and the trip side is never shuffled, however
skewed its zone ids are. Both joins are left joins: an unmatched or null id
keeps the trip with null names, and a zone id listed k times yields k rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise import schemas
from meterwise.functions import (
    AIRPORT_ZONE_IDS,
    airport_flag,
    distance_bucket as bucket_label,
    distance_bucket_rank,
    payment_method as method_label,
    ratio,
    round_half_away,
    weekday_name,
)
from meterwise.sizing import broadcast_if_small


def _zone_side(zones: DataFrame, key: str, borough: str, zone: str) -> DataFrame:
    return zones.select(
        F.col("locationid").alias(key), F.col("borough").alias(borough), F.col("zone").alias(zone)
    )


def _hinted(side: DataFrame, small: bool | None) -> DataFrame:
    # ``small`` is the caller's size check of the dimension; None checks here.
    if small is None:
        return broadcast_if_small(side)
    return F.broadcast(side) if small else side


def join_pickup_zone(trips: DataFrame, zones: DataFrame, small: bool | None = None) -> DataFrame:
    """Left join on ``pu_location_id``, adding ``pu_borough`` and ``pu_zone``."""
    side = _zone_side(zones, "pu_location_id", "pu_borough", "pu_zone")
    return trips.join(_hinted(side, small), "pu_location_id", "left")


def join_dropoff_zone(trips: DataFrame, zones: DataFrame, small: bool | None = None) -> DataFrame:
    """Left join on ``do_location_id``, adding ``do_borough`` and ``do_zone``."""
    side = _zone_side(zones, "do_location_id", "do_borough", "do_zone")
    return trips.join(_hinted(side, small), "do_location_id", "left")


def pickup_time_parts(trips: DataFrame) -> DataFrame:
    """``pickup_hour`` (0..23) and ``pickup_weekday`` (full English name)."""
    return trips.withColumns(
        {
            "pickup_hour": F.hour("pickup_at").cast("long"),
            "pickup_weekday": weekday_name("pickup_date"),
        }
    )


def dollars_per_mile(trips: DataFrame) -> DataFrame:
    """Total / miles to 2 places; null unless miles > 0."""
    miles = F.col("trip_distance_miles")
    return trips.withColumn(
        "dollars_per_mile", F.when(miles > 0, round_half_away(ratio("total_amount", miles), 2))
    )


def dollars_per_minute(trips: DataFrame) -> DataFrame:
    """Total / minutes to 2 places; null unless minutes > 0."""
    minutes = F.col("trip_duration_min")
    return trips.withColumn(
        "dollars_per_minute", F.when(minutes > 0, round_half_away(ratio("total_amount", minutes), 2))
    )


def tip_pct(trips: DataFrame) -> DataFrame:
    """(Tip / fare) x 100 to 1 place; null unless fare > 0; not capped."""
    fare = F.col("fare_amount")
    return trips.withColumn(
        "tip_pct", F.when(fare > 0, round_half_away(ratio("tip_amount", fare) * 100, 1))
    )


def flag_airport(trips: DataFrame, ids=AIRPORT_ZONE_IDS) -> DataFrame:
    """``is_airport_trip``: true when either end is an airport zone; never null."""
    return trips.withColumn("is_airport_trip", airport_flag("pu_location_id", "do_location_id", ids))


def payment_method(trips: DataFrame) -> DataFrame:
    """``payment_method``: ``card``, ``cash`` or ``other``."""
    return trips.withColumn("payment_method", method_label("payment_type"))


def distance_bucket(trips: DataFrame) -> DataFrame:
    """``distance_bucket`` label and ``bucket_rank`` (its position, for sorting)."""
    return trips.withColumns(
        {
            "distance_bucket": bucket_label("trip_distance_miles"),
            "bucket_rank": distance_bucket_rank("trip_distance_miles"),
        }
    )


def enrich_trips(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Silver -> the 24-column enriched trips (both zone joins and every derived column)."""
    from meterwise.sizing import DEFAULT_BROADCAST_ROWS, row_count_at_most

    small = row_count_at_most(zones, DEFAULT_BROADCAST_ROWS)
    joined = join_dropoff_zone(join_pickup_zone(silver, zones, small=small), zones, small=small)
    derived = payment_method(
        flag_airport(tip_pct(dollars_per_minute(dollars_per_mile(pickup_time_parts(joined)))))
    )
    return derived.select(*schemas.ENRICHED_COLUMNS)
