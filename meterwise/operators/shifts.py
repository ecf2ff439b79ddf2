"""What happens between trips of one vehicle's shift: waiting, empty returns, the next hour.

These work on a fleet's own trip log, whose rows name the vehicle and the
shift. A shift holds a day's trips at most, so its rows fit one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions import ratio
from meterwise.functions.columns import AIRPORT_ZONE_IDS
from meterwise.operators.clean import DROPOFF, PICKUP, trip_duration_minutes, valid_trip
from meterwise.operators.enrich import join_pickup_zone

SHIFT = ("vehicle_id", "shift_id")
LONG_RETURN_MINUTES = 20
#: Ranges of earnings per hour that shifts are sorted in, each by itself.
RATE_RANGES = 64


def _micros(time: str) -> Column:
    """Microseconds since 1970 by the wall clock, whatever the session time zone."""
    since = F.col(time) - F.expr("timestamp_ntz'1970-01-01 00:00:00'")
    return (since.cast("interval second").cast("decimal(20,6)") * 1_000_000).cast("long")


def fleet_trips(vehicle_trips: DataFrame) -> DataFrame:
    """Valid trips, each once, with the next pickup of the same shift.

    ``picked_up`` and ``dropped_off`` are in microseconds. ``next_pickup`` is the
    earliest pickup strictly after the trip's own, null for a shift's last trip;
    ``next_is_away`` tells whether every trip starting then starts off the airports.
    """
    trips = vehicle_trips.filter(valid_trip()).distinct()
    away = ~F.coalesce(F.col("pulocationid").isin(*AIRPORT_ZONE_IDS), F.lit(False))
    timed = trips.withColumns({"picked_up": _micros(PICKUP), "dropped_off": _micros(DROPOFF), "_away": away})
    later = Window.partitionBy(*SHIFT).orderBy("picked_up").rangeBetween(1, Window.unboundedFollowing)
    following = F.min(F.struct("picked_up", "_away")).over(later)
    return (
        timed.withColumn("_next", following)
        .withColumns({"next_pickup": F.col("_next.picked_up"), "next_is_away": F.col("_next._away")})
        .drop("_next", "_away")
    )


def waiting_time(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Earnings per paid hour, and per hour including the wait for the next pickup, by pickup zone and hour."""
    wait = F.greatest(F.coalesce(F.col("next_pickup") - F.col("dropped_off"), F.lit(0)), F.lit(0))
    timed = trips.select(
        F.col("pulocationid").cast("long").alias("pu_location_id"),
        F.hour(PICKUP).cast("long").alias("pickup_hour"),
        "total_amount",
        trip_duration_minutes().alias("minutes"),
        wait.alias("wait"),
    )
    return (
        join_pickup_zone(timed, zones)
        .groupBy("pu_borough", "pu_zone", "pickup_hour")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            (F.sum("minutes") / 60).alias("trip_hours"),
            (F.sum("wait") / 3_600_000_000).alias("waiting_hours"),
            F.sum("total_amount").alias("_earnings"),
        )
        .withColumns(
            {
                "paid_earnings_per_hour": ratio("_earnings", "trip_hours"),
                "earnings_per_hour": ratio("_earnings", F.col("trip_hours") + F.col("waiting_hours")),
            }
        )
        .drop("_earnings")
    )


def shift_figures(trips: DataFrame) -> DataFrame:
    """Trips, earnings, time and waits of each shift; ``micros`` run from its first pickup to its last dropoff."""
    wait = F.greatest(F.coalesce(F.col("next_pickup") - F.col("dropped_off"), F.lit(0)), F.lit(0))
    at_airport = F.coalesce(F.col("pulocationid").isin(*AIRPORT_ZONE_IDS), F.lit(False)) | F.coalesce(
        F.col("dolocationid").isin(*AIRPORT_ZONE_IDS), F.lit(False)
    )
    return trips.groupBy(*SHIFT).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("earnings"),
        (F.max("dropped_off") - F.min("picked_up")).alias("micros"),
        F.sum(wait).alias("waited"),
        F.max(wait).alias("longest_wait"),
        F.max(DROPOFF).alias("last_dropoff_at"),
        F.count_if(at_airport).alias("airport_trips"),
        F.count_if(F.col("trip_distance") < 1).alias("short_trips"),
    )


def shift_habits(figures: DataFrame) -> DataFrame:
    """What drivers do differently in better-paid shifts: four quarters of all shifts by earnings per hour.

    ``figures`` come from ``shift_figures`` and are read three times, so store
    them first. Shifts are numbered within ranges of the rate, which spread over
    tasks; only shifts that earn exactly the same per hour must share one.
    """
    rated = figures.withColumn("rate", F.col("earnings") / F.col("micros"))
    bounds = sorted(set(rated.approxQuantile("rate", [i / RATE_RANGES for i in range(1, RATE_RANGES)], 0.1 / RATE_RANGES)))
    rated = rated.withColumn("range", sum((F.when(F.col("rate") > b, 1).otherwise(0) for b in bounds), F.lit(0)))
    sizes = rated.groupBy("range").agg(F.count(F.lit(1)).alias("n"))
    every = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)  # a row for each range
    before = F.sum("n").over(Window.orderBy("range")) - F.col("n")
    offsets = sizes.select("range", before.alias("before"), F.sum("n").over(every).alias("all"))
    within = F.row_number().over(Window.partitionBy("range").orderBy("rate", *SHIFT))
    placed = rated.withColumn("within", within).join(F.broadcast(offsets), "range").withColumn("place", F.col("before") + F.col("within") - 1)
    # The first ``all % 4`` quarters hold one shift more than the others.
    quarter = F.expr("if(place < (all % 4) * (all div 4 + 1), place div (all div 4 + 1), (place - all % 4) div (all div 4)) + 1")
    hours = F.sum("micros") / 3_600_000_000
    return placed.groupBy(quarter.cast("long").alias("quarter")).agg(
        F.count(F.lit(1)).alias("shifts"),
        (F.sum("earnings") / hours).alias("earnings_per_hour"),
        (F.sum("trips") / hours).alias("trips_per_hour"),
        (F.sum("waited") / F.sum("micros")).alias("waiting_share"),
        (F.sum("airport_trips") / F.sum("trips")).alias("airport_trip_share"),
        (F.sum("short_trips") / F.sum("trips")).alias("short_trip_share"),
        (F.sum("earnings") / F.sum("trips")).alias("avg_total_per_trip"),
    )


def empty_returns(trips: DataFrame, minutes: int = LONG_RETURN_MINUTES) -> DataFrame:
    """Airport drop-offs, and how many are followed by a long wait or drive to a pickup elsewhere."""
    unpaid = (F.col("next_pickup") - F.col("dropped_off")) / 60_000_000
    empty = F.coalesce((unpaid >= minutes) & F.col("next_is_away"), F.lit(False))
    return (
        trips.filter(F.col("dolocationid").isin(*AIRPORT_ZONE_IDS))
        .groupBy(F.col("dolocationid").cast("long").alias("do_location_id"))
        .agg(
            F.count(F.lit(1)).alias("dropoffs"),
            F.count_if(F.col("next_pickup").isNull()).alias("last_of_shift"),
            F.count_if(empty).alias("empty_returns"),
            F.avg(F.when(empty, unpaid)).alias("avg_unpaid_min"),
        )
        .withColumn("empty_return_rate", ratio("empty_returns", "dropoffs"))
        .select("do_location_id", "dropoffs", "last_of_shift", "empty_returns", "empty_return_rate", "avg_unpaid_min")
    )


def next_hour(trips: DataFrame) -> DataFrame:
    """Mean earnings from pickups in the hour after a drop-off, by drop-off zone.

    Only trips whose shift goes on for that hour or longer are judged.
    """
    shift = F.collect_list(F.struct("picked_up", "total_amount")).over(Window.partitionBy(*SHIFT))
    hour_later = F.col("dropped_off") + 3_600_000_000
    judged = trips.withColumn("_shift", shift).filter(F.exists("_shift", lambda t: t["picked_up"] >= hour_later))
    within = F.filter("_shift", lambda t: (t["picked_up"] >= F.col("dropped_off")) & (t["picked_up"] < hour_later))
    earned = F.aggregate(within, F.lit(0.0), lambda total, t: total + t["total_amount"])
    return (
        judged.select(F.col("dolocationid").cast("long").alias("do_location_id"), earned.alias("earned"), F.size(within).alias("n"))
        .groupBy("do_location_id")
        .agg(
            F.count(F.lit(1)).alias("dropoffs"),
            F.avg("earned").alias("avg_next_hour_earnings"),
            F.avg((F.col("n") == 0).cast("double")).alias("idle_hour_share"),
        )
    )


def waiting_queues(trips: DataFrame) -> DataFrame:
    """Hours that vehicles queued in each zone and clock hour, and the most that stood there at once.

    A vehicle queues from its dropoff until its next pickup, if that is later
    and in the same zone. Waits are cut at full hours, so the sweep over starts
    and ends of waits runs by itself for every zone and hour of every date.
    """
    pickups = trips.select(*SHIFT, F.col("picked_up").alias("next_pickup"), F.col("pulocationid").alias("dolocationid"))
    waits = trips.where("next_pickup > dropped_off").join(pickups, [*SHIFT, "next_pickup", "dolocationid"], "left_semi")
    hour = 3_600_000_000
    first, last = F.floor(F.col("dropped_off") / hour), F.floor((F.col("next_pickup") - 1) / hour)
    parts = waits.select("dolocationid", "dropped_off", "next_pickup", F.explode(F.sequence(first, last)).alias("hour")).select(
        F.col("dolocationid").cast("long").alias("location_id"),
        "hour",
        F.greatest("dropped_off", F.col("hour") * hour).alias("start"),
        F.least("next_pickup", (F.col("hour") + 1) * hour).alias("end"),
    )
    events = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("n")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("n"))))
    moments = parts.select("location_id", "hour", events.alias("e")).groupBy("location_id", "hour", "e.at").agg(F.sum("e.n").alias("n"))
    moments = moments.withColumn("passed", F.col("n") * (F.col("at") - F.col("hour") * hour))  # ends less starts: the time waited
    waiting = F.sum("n").over(Window.partitionBy("location_id", "hour").orderBy("at"))
    longest = F.max(F.struct("waiting", (-F.col("at")).alias("earliest")))
    clock = F.pmod(F.col("hour"), F.lit(24)).cast("long").alias("hour_of_day")
    found = moments.withColumn("waiting", waiting).groupBy("location_id", clock).agg((-F.sum("passed") / hour).alias("queue_hours"), longest.alias("m"))
    seconds = (-F.col("m.earliest") / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    at = F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds)
    return found.select("location_id", "hour_of_day", "queue_hours", F.col("m.waiting").cast("long").alias("longest_queue"), at.alias("longest_queue_at"))


def matched_refunds(vehicle_trips: DataFrame) -> DataFrame:
    """Charges and refunds, each once, with ``cancelled``: whether a refund and a charge cancel each other.

    They do if shift, times and zones are the same and the amounts are opposite
    to the cent; no row cancels two. Rows without an amount, or with 0, are left out.
    """
    amount = F.col("total_amount")
    rows = vehicle_trips.where(amount.isNotNull() & ~F.isnan(amount) & (amount != 0)).distinct()
    same = [*SHIFT, PICKUP, DROPOFF, "pulocationid", "dolocationid", "cents"]
    signed = rows.withColumns({"cents": F.round(F.abs(amount) * 100).cast("long"), "is_charge": amount > 0})
    place = F.row_number().over(Window.partitionBy(*same, "is_charge").orderBy(amount, "fare_amount", "tip_amount", "tolls_amount"))
    other = F.count_if(F.col("is_charge")).over(Window.partitionBy(*same))
    refunds = F.count_if(~F.col("is_charge")).over(Window.partitionBy(*same))
    return signed.withColumn("cancelled", place <= F.when(F.col("is_charge"), refunds).otherwise(other))


def shift_settlement(matched: DataFrame) -> DataFrame:
    """Each shift's charges, what refunds cancelled of them, and refunds that cancel nothing."""
    charge, cancelled = F.col("is_charge"), F.col("is_charge") & F.col("cancelled")

    def total(which: Column) -> Column:
        return F.round(F.coalesce(F.sum(F.when(which, F.col("total_amount"))), F.lit(0.0)), 2)

    return (
        matched.groupBy(*SHIFT)
        .agg(
            F.count_if(charge).alias("charges"),
            total(charge).alias("charged_amount"),
            F.count_if(cancelled).alias("cancelled"),
            total(cancelled).alias("cancelled_amount"),
            F.count_if(~charge & ~F.col("cancelled")).alias("open_refunds"),
        )
        .withColumn("net_amount", F.round(F.col("charged_amount") - F.col("cancelled_amount"), 2))
    )
