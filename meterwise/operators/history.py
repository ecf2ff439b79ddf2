"""What was known of earnings at any past moment, as landings arrived and corrected each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions import month_start, ratio
from meterwise.operators.clean import silver_columns, valid_trip
from meterwise.sizing import broadcast_if_small


def earnings_versions(trips: DataFrame, landings: DataFrame) -> DataFrame:
    """One row per version of a pickup month's earnings: ``known_from`` until ``known_until`` (null: current).

    At a moment, the valid trips of each source month's latest landing up to
    then are known. A version begins when the known trips of the pickup month
    change as whole rows; a landing that repeats the one before starts none. A
    month that loses all its trips gets a version with 0 trips.

    Trips are read once, into sums and a checksum per landing and pickup month;
    checksums add up, whatever the order of rows. All else works on these few rows.
    """
    silver = trips.where(valid_trip()).select("landing_id", *silver_columns())
    values = [F.col(c) for c in silver.columns if c != "landing_id"]
    row_hash = F.xxhash64(*values, *[c.isNull() for c in values]).cast("decimal(20,0)")  # the hash by itself passes over nulls
    parts = silver.groupBy("landing_id", month_start("pickup_date").alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("earnings"),
        F.sum(F.round(F.col("trip_duration_min") * 60).cast("long")).alias("seconds"),
        F.sum(row_hash).alias("checksum"),
    )
    following = Window.partitionBy("source_month").orderBy("landed_at", "landing_id")
    current = landings.select("landing_id", "landed_at", F.lead("landed_at").over(following).alias("replaced_at"))
    moments = broadcast_if_small(landings.select(F.col("landed_at").alias("known_from")).distinct())
    # A replaced landing counts for nothing from then on, but its month needs a row to say so.
    reached = (F.col("known_from") >= F.col("landed_at")) & (F.col("replaced_at").isNull() | (F.col("known_from") <= F.col("replaced_at")))
    counts = F.col("replaced_at").isNull() | (F.col("known_from") < F.col("replaced_at"))
    known = (
        parts.join(broadcast_if_small(current), "landing_id")
        .join(moments, reached)
        .groupBy("pickup_month", "known_from")
        .agg(*[F.coalesce(F.sum(F.when(counts, F.col(c))), F.lit(0)).alias(c) for c in ("trips", "earnings", "seconds", "checksum")])
    )
    by_month = Window.partitionBy("pickup_month").orderBy("known_from")
    before = F.lag(F.struct("trips", "checksum"), 1).over(by_month)
    changed = F.when(before.isNull(), F.col("trips") > 0).otherwise((before["trips"] != F.col("trips")) | (before["checksum"] != F.col("checksum")))
    return (
        known.withColumn("changed", changed)
        .where("changed")
        .select(
            "pickup_month",
            "known_from",
            F.lead("known_from").over(by_month).alias("known_until"),
            F.col("trips").cast("long").alias("trip_count"),
            F.col("earnings").cast("double").alias("total_earnings"),
            ratio("earnings", F.col("seconds") / 3600).alias("earnings_per_hour"),
        )
    )
