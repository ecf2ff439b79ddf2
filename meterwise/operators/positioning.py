"""Where a driver who has just dropped off should wait for the next passenger.

Trips are first counted by zone pair and duration in Spark. What is left has at
most one row for each pair of zones and five-minute step, however many trips
there were, and one task works back from the end of the horizon over it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.operators.shifts import SHIFT

STEP_MICROSECONDS = 5 * 60 * 1_000_000
#: Four hours ahead.
HORIZON_STEPS = 48
#: A zone with fewer rides says too little about what waiting there earns.
MIN_RIDES = 50


def _steps(since: Column, until: Column) -> Column:
    # All durations beyond the horizon are alike.
    return F.least(F.ceil((until - since) / STEP_MICROSECONDS), F.lit(HORIZON_STEPS + 1)).cast("long")


def rides_after_waiting(trips: DataFrame) -> DataFrame:
    """Rides that vehicles got in the zone where they had dropped off, by zone, destination and steps.

    Steps count from the dropoff before, so they include the wait.
    """
    pickups = trips.select(
        *SHIFT,
        F.col("picked_up").alias("next_pickup"),
        F.col("pulocationid").alias("here"),
        F.col("dolocationid").cast("long").alias("to_id"),
        F.col("dropped_off").alias("arrived"),
        "total_amount",
    )
    waits = trips.select(*SHIFT, "next_pickup", F.col("dolocationid").alias("here"), F.col("dropped_off").alias("free_at"))
    steps = _steps(F.least("free_at", "next_pickup"), F.col("arrived"))
    return (
        waits.join(pickups, [*SHIFT, "next_pickup", "here"])
        .groupBy(F.col("here").cast("long").alias("from_id"), "to_id", steps.alias("steps"))
        .agg(F.count(F.lit(1)).alias("rides"), F.sum("total_amount").alias("earned"))
    )


def usual_steps(trips: DataFrame) -> DataFrame:
    """The lower median duration of trips between each two zones, in steps."""
    pair = [F.col("pulocationid").cast("long").alias("from_id"), F.col("dolocationid").cast("long").alias("to_id")]
    counted = trips.groupBy(*pair, _steps(F.col("picked_up"), F.col("dropped_off")).alias("steps")).agg(F.count(F.lit(1)).alias("n"))
    between = Window.partitionBy("from_id", "to_id")
    up_to_here = F.sum("n").over(between.orderBy("steps"))
    reached = counted.withColumns({"up_to_here": up_to_here, "all": F.sum("n").over(between)}).where("2 * up_to_here >= all")
    return reached.groupBy("from_id", "to_id").agg(F.min("steps").alias("steps"))


def best_waiting_zones(trips: DataFrame, zones: DataFrame, min_rides: int = MIN_RIDES) -> DataFrame:
    """For each dropoff zone, where to wait to earn the most over the next four hours, and what that and staying earn.

    ``trips`` come from ``fleet_trips``. Waiting earns the mean ride of the zone
    and then the best of what its destination offers in the time left; a driver
    may first drive empty to another zone. Only zones with a name and
    ``min_rides`` rides are waited in. ``best_location_id`` is null where nothing
    can be earned, ``stay_earnings`` where the dropoff zone is not waited in.
    """
    named = zones.where(F.col("zone").isNotNull()).select(F.col("locationid").cast("long").alias("from_id"))
    rides = rides_after_waiting(trips).join(named, "from_id", "left_semi")
    moves = rides.unionByName(usual_steps(trips), allowMissingColumns=True)

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        return _look_ahead(rows, min_rides)

    schema = "do_location_id long, best_location_id long, expected_earnings double, stay_earnings double"
    return moves.groupBy().applyInPandas(solve, schema)


def _look_ahead(moves: pd.DataFrame, min_rides: int) -> pd.DataFrame:
    legs = moves[moves.rides.isna()]
    drives = legs[legs.from_id.notna() & legs.to_id.notna() & (legs.from_id != legs.to_id)]
    rides = moves[moves.rides.notna()]
    rides = rides[rides.groupby("from_id").rides.transform("sum") >= min_rides]
    ids = np.unique(moves[["from_id", "to_id"]].to_numpy(dtype=float))
    ids = ids[~np.isnan(ids)]

    def places(column: pd.Series) -> np.ndarray:
        return np.searchsorted(ids, column.to_numpy(dtype=float))  # a missing zone comes last, where nothing is earned

    start, end, steps = places(rides.from_id), places(rides.to_id), rides.steps.to_numpy(dtype=int)
    count, earned = rides.rides.to_numpy(dtype=float), rides.earned.to_numpy(dtype=float)
    leave, arrive, drive = places(drives.from_id), places(drives.to_id), drives.steps.to_numpy(dtype=int)
    total = np.bincount(start, count, len(ids) + 1)
    stay = np.where(total > 0, 0.0, -np.inf)[:, None].repeat(HORIZON_STEPS + 1, axis=1)
    most = np.zeros_like(stay)
    for left in range(1, HORIZON_STEPS + 1):
        fits, near = steps <= left, drive <= left
        gained = earned[fits] + count[fits] * most[end[fits], left - steps[fits]]
        stay[:, left] += np.bincount(start[fits], gained, len(ids) + 1) / np.maximum(total, 1)
        most[:, left] = np.maximum(stay[:, left], 0)
        np.maximum.at(most[:, left], leave[near], stay[arrive[near], left - drive[near]])

    near = drive <= HORIZON_STEPS
    here = np.unique(places(legs.to_id[legs.to_id.notna()]))
    options = pd.DataFrame(
        {
            "zone": np.concatenate([here, leave[near]]),
            "wait_in": np.concatenate([here, arrive[near]]),
            "earnings": np.concatenate([stay[here, -1], stay[arrive[near], HORIZON_STEPS - drive[near]]]),
        }
    )
    options["moves"] = options.zone != options.wait_in
    options = options.sort_values(["earnings", "moves", "wait_in"], ascending=[False, True, True])
    best = options.drop_duplicates("zone").set_index("zone").loc[here]
    earns = best.earnings.to_numpy() > 0
    return pd.DataFrame(
        {
            "do_location_id": ids[here].astype("int64"),
            "best_location_id": pd.Series(ids[best.wait_in.to_numpy()]).where(earns).astype("Int64"),
            "expected_earnings": np.where(earns, best.earnings, 0.0),
            "stay_earnings": pd.Series(stay[here, -1]).where(total[here] > 0),
        }
    )
