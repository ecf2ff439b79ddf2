"""Marts: grouped summaries of enriched trips.

Every mart is one grouped aggregate, which Spark runs as a partial
(map-side) aggregation followed by a final one, so a hot zone or hour is
collapsed inside each task before anything is shuffled. Groups are few
(zones x hours at most), so the shuffle is tiny whatever the trip volume.

"Earnings" is ``total_amount`` and "hours worked" is time with a passenger
aboard: waiting and empty returns are not measured. Durations are summed as
whole seconds, which makes the hour totals exact and independent of row
order and partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions import distance_bucket, distance_bucket_rank, month_start, ratio, round_half_away

MIN_ZONE_HOUR_TRIPS = 50
ZONE_HOUR_KEYS = ("pu_borough", "pu_zone", "pickup_hour")


def _trip_seconds() -> Column:
    # trip_duration_min is whole seconds / 60, so this recovers the seconds exactly.
    return F.round(F.col("trip_duration_min") * 60).cast("long")


def _earnings_partials() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("total_amount").alias("_earnings"),
        F.sum(_trip_seconds()).alias("_seconds"),
    ]


def _earnings_measures() -> list[Column]:
    hours = F.col("_seconds") / F.lit(3600.0)
    return [
        "trip_count",
        round_half_away("_earnings", 2).alias("total_earnings"),
        round_half_away(hours, 1).alias("hours_worked"),
        round_half_away(ratio("_earnings", hours), 2).alias("earnings_per_hour"),
    ]


def earnings_rollup(trips: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Trips, earnings, hours worked and earnings per hour for each group of ``keys``.

    ``earnings_per_hour`` divides the unrounded sums and is null at zero hours.
    """
    return trips.groupBy(*keys).agg(*_earnings_partials()).select(*keys, *_earnings_measures())


def earnings_by_zone_hour(enriched: DataFrame, min_trips: int = MIN_ZONE_HOUR_TRIPS) -> DataFrame:
    """Earnings per working hour for each pickup borough, zone and hour.

    Trips without a pickup zone name are left out. Groups are by name, so
    zone ids that share a borough and zone name merge into one row. Groups of
    fewer than ``min_trips`` are dropped. ``avg_fare_per_trip`` is the mean
    amount charged (``total_amount``), not the metered fare.
    """
    hours = F.col("_seconds") / F.lit(3600.0)
    grouped = (
        enriched.filter(F.col("pu_zone").isNotNull())
        .groupBy(*ZONE_HOUR_KEYS)
        .agg(
            *_earnings_partials(),
            F.avg("total_amount").alias("_avg_total"),
            F.avg("trip_distance_miles").alias("_avg_miles"),
        )
        .filter(F.col("trip_count") >= min_trips)
    )
    return grouped.select(
        *ZONE_HOUR_KEYS,
        "trip_count",
        round_half_away("_earnings", 2).alias("total_earnings"),
        round_half_away(hours, 1).alias("hours_worked"),
        round_half_away(ratio("_earnings", hours), 2).alias("earnings_per_hour"),
        round_half_away("_avg_total", 2).alias("avg_fare_per_trip"),
        round_half_away("_avg_miles", 2).alias("avg_distance_miles"),
    ).orderBy(F.col("earnings_per_hour").desc_nulls_last(), *[F.col(k).asc_nulls_first() for k in ZONE_HOUR_KEYS])


def tipping_by_payment(enriched: DataFrame) -> DataFrame:
    """Tipping by payment method.

    Cash tips are handed over and not keyed into the meter, so the recorded
    tip share for cash is near zero; it is reported as recorded, never imputed.
    """
    return (
        enriched.groupBy("payment_method")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.avg("fare_amount").alias("_fare"),
            F.avg("tip_amount").alias("_tip"),
            F.avg("tip_pct").alias("_tip_pct"),
            F.count_if(F.col("tip_amount") > 0).alias("_tipped"),
        )
        .select(
            "payment_method",
            "trip_count",
            round_half_away("_fare", 2).alias("avg_fare"),
            round_half_away("_tip", 2).alias("avg_tip"),
            round_half_away("_tip_pct", 1).alias("avg_tip_pct"),
            round_half_away(ratio("_tipped", "trip_count") * 100, 1).alias("pct_trips_with_recorded_tip"),
        )
        .orderBy(F.col("trip_count").desc(), F.col("payment_method").asc())
    )


def airport_runs(enriched: DataFrame) -> DataFrame:
    """Airport trips against all others on amount per trip and time-aware rates.

    The per-minute and per-mile columns average the per-trip rounded rates,
    so they are not comparable with the zone-hour mart's ratio of sums.
    """
    return (
        enriched.groupBy("is_airport_trip")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.avg("total_amount").alias("_total"),
            F.avg("trip_distance_miles").alias("_miles"),
            F.avg("trip_duration_min").alias("_minutes"),
            F.avg("dollars_per_minute").alias("_per_minute"),
            F.avg("dollars_per_mile").alias("_per_mile"),
        )
        .select(
            "is_airport_trip",
            "trip_count",
            round_half_away("_total", 2).alias("avg_total_per_trip"),
            round_half_away("_miles", 2).alias("avg_distance_miles"),
            round_half_away("_minutes", 1).alias("avg_duration_min"),
            round_half_away("_per_minute", 2).alias("avg_dollars_per_minute"),
            round_half_away("_per_mile", 2).alias("avg_dollars_per_mile"),
        )
        .orderBy(F.col("is_airport_trip").desc())
    )


def trip_efficiency(enriched: DataFrame) -> DataFrame:
    """Earnings per minute by distance bucket, buckets in distance order."""
    return (
        enriched.groupBy(
            distance_bucket_rank("trip_distance_miles").alias("_rank"),
            distance_bucket("trip_distance_miles").alias("distance_bucket"),
        )
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.avg("total_amount").alias("_total"),
            F.avg("trip_duration_min").alias("_minutes"),
            F.avg("dollars_per_minute").alias("_per_minute"),
            F.avg("tip_pct").alias("_tip_pct"),
        )
        .orderBy("_rank")
        .select(
            "distance_bucket",
            "trip_count",
            round_half_away("_total", 2).alias("avg_total"),
            round_half_away("_minutes", 1).alias("avg_duration_min"),
            round_half_away("_per_minute", 2).alias("avg_dollars_per_minute"),
            round_half_away("_tip_pct", 1).alias("avg_tip_pct"),
        )
    )


def best_hours(zone_hour: DataFrame) -> DataFrame:
    """Best hours of the day, re-aggregating the zone-hour mart's rows.

    Small groups and unnamed zones are already out of that mart, and the
    rate divides the sum of its rounded earnings by the sum of its rounded
    hours.
    """
    return (
        zone_hour.groupBy("pickup_hour")
        .agg(
            F.sum("trip_count").cast("long").alias("trips"),
            F.sum("total_earnings").alias("_earnings"),
            F.sum("hours_worked").alias("_hours"),
        )
        .select(
            "pickup_hour",
            "trips",
            round_half_away(ratio("_earnings", "_hours"), 2).alias("earnings_per_hour"),
        )
        .orderBy(F.col("earnings_per_hour").desc_nulls_last(), F.col("pickup_hour").asc())
    )


def earnings_by_weekday_hour(enriched: DataFrame) -> DataFrame:
    """Earnings per working hour by pickup weekday and hour, every trip counted."""
    return earnings_rollup(enriched, ["pickup_weekday", "pickup_hour"])


def daily_earnings(silver: DataFrame) -> DataFrame:
    """Trips, earnings, hours worked and earnings per hour for each pickup date."""
    return earnings_rollup(silver, ["pickup_date"]).orderBy("pickup_date")


def borough_hour_earnings(enriched: DataFrame) -> DataFrame:
    """Earnings per working hour by pickup borough and hour; unmatched zones form
    the null-borough group."""
    return earnings_rollup(enriched, ["pu_borough", "pickup_hour"])


def zone_pair_flows(silver: DataFrame) -> DataFrame:
    """Trips and earnings for every pickup and dropoff zone-id pair."""
    return earnings_rollup(silver, ["pu_location_id", "do_location_id"])


def airport_runs_by_hour(enriched: DataFrame) -> DataFrame:
    """Airport against other trips by pickup hour: trips, mean amount, mean rate per minute."""
    return (
        enriched.groupBy("is_airport_trip", "pickup_hour")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.avg("total_amount").alias("_total"),
            F.avg("dollars_per_minute").alias("_per_minute"),
        )
        .select(
            "is_airport_trip",
            "pickup_hour",
            "trip_count",
            round_half_away("_total", 2).alias("avg_total_per_trip"),
            round_half_away("_per_minute", 2).alias("avg_dollars_per_minute"),
        )
    )


def earnings_by_zone_hour_monthly(enriched: DataFrame, min_trips: int = MIN_ZONE_HOUR_TRIPS) -> DataFrame:
    """The zone-hour mart computed separately for each pickup month."""
    keys = ("pickup_month", *ZONE_HOUR_KEYS)
    hours = F.col("_seconds") / F.lit(3600.0)
    return (
        enriched.filter(F.col("pu_zone").isNotNull())
        .withColumn("pickup_month", month_start("pickup_date"))
        .groupBy(*keys)
        .agg(*_earnings_partials(), F.avg("total_amount").alias("_avg_total"))
        .filter(F.col("trip_count") >= min_trips)
        .select(
            *keys,
            "trip_count",
            round_half_away("_earnings", 2).alias("total_earnings"),
            round_half_away(hours, 1).alias("hours_worked"),
            round_half_away(ratio("_earnings", hours), 2).alias("earnings_per_hour"),
            round_half_away("_avg_total", 2).alias("avg_fare_per_trip"),
        )
    )


SHIFT_HOURS = 4
_HOURS_PER_WEEK = 7 * 24


def best_shift_by_weekday(enriched: DataFrame, shift_hours: int = SHIFT_HOURS) -> DataFrame:
    """For each weekday, the ``shift_hours``-hour shift start that pays most per working hour.

    Trips are first rolled up by hour of the week (Monday 00h = 0, at most
    168 groups). Shifts start at an hour with at least one pickup; a shift
    starting at hour h covers trips picked up in hours
    h .. h + shift_hours - 1, running past midnight into the next day and from
    Sunday into Monday. The window slides over the rolled-up hours, so no trip
    is paired with another. Ties go to the earliest start hour.
    """
    from pyspark.sql import Window

    weekday = (F.dayofweek("pickup_date") + 5) % 7
    hourly = enriched.groupBy((weekday * 24 + F.col("pickup_hour")).alias("how")).agg(*_earnings_partials())
    # Hours at the start of the week again, after its end, so shifts can wrap.
    wrapped = hourly.unionByName(
        hourly.filter(F.col("how") < shift_hours - 1).withColumn("how", F.col("how") + _HOURS_PER_WEEK)
    )
    # The rolled-up table has at most 168 + shift_hours rows.
    span = Window.orderBy("how").rangeBetween(0, shift_hours - 1)
    shifts = (
        wrapped.select(
            "how",
            F.sum("trip_count").over(span).alias("trip_count"),
            F.sum("_earnings").over(span).alias("_earnings"),
            F.sum("_seconds").over(span).alias("_seconds"),
        )
        .filter(F.col("how") < _HOURS_PER_WEEK)
        .withColumn("_eph", ratio("_earnings", F.col("_seconds") / F.lit(3600.0)))
    )
    best = Window.partitionBy("_day").orderBy(F.col("_eph").desc_nulls_last(), F.col("how").asc())
    names = F.element_at(
        F.array(*[F.lit(d) for d in ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")]),
        (F.col("_day") + 1).cast("int"),
    )
    return (
        shifts.withColumn("_day", F.floor(F.col("how") / 24))
        .withColumn("_pos", F.row_number().over(best))
        .filter(F.col("_pos") == 1)
        .select(
            names.alias("shift_weekday"),
            (F.col("how") % 24).cast("long").alias("start_hour"),
            F.col("trip_count").cast("long").alias("trip_count"),
            *_earnings_measures()[1:],
        )
        .orderBy("_day")
    )


ADVISED_ZONE_HOURS = 15


def advice_backtest(enriched: DataFrame, k: int = ADVISED_ZONE_HOURS, min_trips: int = MIN_ZONE_HOUR_TRIPS) -> DataFrame:
    """What each month's ``k`` best-paying zone-hours earn in the next month, beside all trips.

    Trips are summed per month and zone-hour first; all that follows works on
    those few rows. Rates are not rounded.
    """
    hours = lambda seconds: F.sum(seconds) / F.lit(3600.0)
    groups = (
        enriched.filter(F.col("pu_zone").isNotNull())
        .groupBy(month_start("pickup_date").alias("pickup_month"), *ZONE_HOUR_KEYS)
        .agg(*_earnings_partials())
    )
    rank = Window.partitionBy("pickup_month").orderBy(
        ratio("_earnings", "_seconds").desc_nulls_last(), *[F.col(k).asc_nulls_first() for k in ZONE_HOUR_KEYS]
    )
    advice = groups.filter(F.col("trip_count") >= min_trips).withColumn("_rank", F.row_number().over(rank)).filter(F.col("_rank") <= k)
    after = groups.select(
        F.add_months("pickup_month", -1).alias("_month"),
        *[F.col(c).alias(f"_next_{c}") for c in ZONE_HOUR_KEYS],
        F.col("trip_count").alias("_next_trips"),
        F.col("_earnings").alias("_next_earnings"),
        F.col("_seconds").alias("_next_seconds"),
    )
    same = F.col("pickup_month") == F.col("_month")
    for key in ZONE_HOUR_KEYS:
        same &= F.col(key).eqNullSafe(F.col(f"_next_{key}"))
    advised = (
        advice.join(after, same, "left")
        .groupBy("pickup_month")
        .agg(
            F.count(F.lit(1)).alias("advised"),
            ratio(F.sum("_earnings"), hours("_seconds")).alias("advised_rate"),
            F.coalesce(F.sum("_next_trips"), F.lit(0)).alias("next_trips"),
            ratio(F.sum("_next_earnings"), hours("_next_seconds")).alias("next_rate"),
        )
    )
    overall = after.groupBy(F.col("_month").alias("pickup_month")).agg(
        ratio(F.sum("_next_earnings"), hours("_next_seconds")).alias("next_overall_rate")
    )
    return (
        groups.select("pickup_month")
        .distinct()
        .join(overall, "pickup_month")
        .join(advised, "pickup_month", "left")
        .select(
            "pickup_month",
            F.coalesce("advised", F.lit(0)).alias("advised"),
            "advised_rate",
            F.coalesce("next_trips", F.lit(0)).alias("next_trips"),
            "next_rate",
            "next_overall_rate",
        )
    )


def best_day_dependence(enriched: DataFrame, min_trips: int = MIN_ZONE_HOUR_TRIPS) -> DataFrame:
    """How much of each zone-hour's earnings its best day brings, and what the other days pay per hour.

    Days whose earnings are equal to the cent tie, and the earliest counts as best.
    """
    days = enriched.filter(F.col("pu_zone").isNotNull()).groupBy(*ZONE_HOUR_KEYS, "pickup_date").agg(*_earnings_partials())
    order = F.struct(F.round("_earnings", 2), -F.unix_date("pickup_date"))
    best = F.max_by(F.struct("pickup_date", "_earnings", "_seconds"), order)
    sums = days.groupBy(*ZONE_HOUR_KEYS).agg(
        F.sum("trip_count").alias("_trips"),
        F.count(F.lit(1)).alias("active_days"),
        best.alias("_best"),
        F.sum("_earnings").alias("_earnings"),
        F.sum("_seconds").alias("_seconds"),
    )
    others = ratio(F.col("_earnings") - F.col("_best._earnings"), (F.col("_seconds") - F.col("_best._seconds")) / 3600)
    return sums.filter(F.col("_trips") >= min_trips).select(
        *ZONE_HOUR_KEYS,
        "active_days",
        F.col("_best.pickup_date").alias("best_day"),
        ratio("_best._earnings", "_earnings").alias("best_day_share"),
        ratio("_earnings", F.col("_seconds") / 3600).alias("earnings_per_hour"),
        F.when(F.col("active_days") > 1, others).alias("other_days_earnings_per_hour"),
    )


WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def expected_earnings(enriched: DataFrame, zones: DataFrame, min_trips: int = MIN_ZONE_HOUR_TRIPS) -> DataFrame:
    """Earnings per hour to expect in every named zone, weekday and hour, from the narrowest group of trips that is large enough.

    ``basis`` names the group: the zone's trips of that weekday and hour, of
    that hour, its borough's of that hour, all of that hour, and failing
    ``min_trips`` in each, all trips. Trips are read once, into one row per zone
    name, weekday and hour; the wider groups are sums of these rows.
    """
    keys = ("pu_borough", "pu_zone", "pickup_weekday", "pickup_hour")
    wanted = (
        zones.where("zone is not null")
        .select(F.col("borough").alias("pu_borough"), F.col("zone").alias("pu_zone"))
        .distinct()
        .withColumn("pickup_weekday", F.explode(F.array(*map(F.lit, WEEKDAYS))))
        .withColumn("pickup_hour", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(23).cast("long"))))
        .withColumns({"trip_count": F.lit(0).cast("long"), "_earnings": F.lit(0.0), "_seconds": F.lit(0).cast("long"), "_wanted": F.lit(True)})
    )
    narrow = enriched.groupBy(*keys).agg(*_earnings_partials()).withColumn("_wanted", F.lit(False)).unionByName(wanted)
    narrow = narrow.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("trip_count", "_earnings", "_seconds")], F.max("_wanted").alias("_wanted"))
    groups = {
        "zone_weekday_hour": keys,
        "zone_hour": ("pu_borough", "pu_zone", "pickup_hour"),
        "borough_hour": ("pu_borough", "pickup_hour"),
        "hour": ("pickup_hour",),
        "all": (),
    }
    sums, found = F.struct("trip_count", "_earnings", "_seconds"), []
    for basis, shared in groups.items():
        over = Window.partitionBy(*shared) if shared else Window.partitionBy(F.lit(0))
        group = F.struct(F.lit(basis).alias("basis"), *[F.sum(sums[c]).over(over).alias(c) for c in ("trip_count", "_earnings", "_seconds")])
        found.append(group if basis == "all" else F.when(group["trip_count"] >= min_trips, group))
    chosen = narrow.withColumn("_group", F.coalesce(*found)).where("_wanted")
    rate = ratio("_group._earnings", F.col("_group._seconds") / 3600.0)
    return chosen.select(*keys, "_group.basis", "_group.trip_count", rate.alias("earnings_per_hour"))
