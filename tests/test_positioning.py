"""Where to wait, how good shifts differ, and a shift's running figures, against plain versions."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from functools import lru_cache

import pytest

from meterwise import streaming
from meterwise.operators import positioning, shifts
from meterwise.plans import expected_sql
from meterwise.plans.compare import diff_rows
from meterwise.sources import landed
from tests.conftest import data_dir

STEPS = 48


def _plain_advice(con, min_rides):
    """The best zone to wait in for each dropoff zone, by plain recursion over single trips."""
    con = con.cursor()
    trips = con.sql(
        f"""WITH {expected_sql._FLEET_CTE}
        SELECT vehicle_id, shift_id, epoch_us(tpep_pickup_datetime), epoch_us(tpep_dropoff_datetime), pulocationid, dolocationid,
               total_amount, epoch_us(next_pickup) FROM timed"""
    ).fetchall()
    named = {z for (z,) in con.sql("SELECT locationid FROM zone_lookup WHERE zone IS NOT NULL").fetchall()}

    def steps(micros):
        return -(-micros // 300_000_000)

    starting, rides, legs = defaultdict(list), defaultdict(list), defaultdict(list)
    for t in trips:
        starting[t[:3]].append(t)
        if t[4] is not None and t[5] is not None:
            legs[t[4], t[5]].append(steps(t[3] - t[2]))
    for t in trips:
        for r in starting.get((t[0], t[1], t[7]), []):
            if r[4] == t[5] and t[5] in named:
                rides[t[5]].append((steps(r[3] - min(t[3], r[2])), r[5], r[6]))
    rides = {z: found for z, found in rides.items() if len(found) >= min_rides}
    drives = defaultdict(list)
    for (a, b), found in legs.items():
        if a != b and b in rides:
            drives[a].append((b, sorted(found)[(len(found) - 1) // 2]))

    @lru_cache(None)
    def stay(zone, left):
        return math.fsum(amount + most(to, left - n) for n, to, amount in rides[zone] if n <= left) / len(rides[zone])

    @lru_cache(None)
    def most(zone, left):
        return max([0.0, *(value for value, _ in options(zone, left))])

    def options(zone, left):
        here = [(stay(zone, left), zone)] if zone in rides else []
        return here + [(stay(b, left - n), b) for b, n in drives[zone] if n <= left]

    zones = {t[5] for t in trips} - {None}
    return {z: (most(z, STEPS), stay(z, STEPS) if z in rides else None, dict((b, v) for v, b in options(z, STEPS))) for z in zones}


@pytest.mark.parametrize("folder,min_rides", [("odd", 50), ("odd", 3), ("sf0.001", 1)])
def test_waiting_advice_equals_plain_recursion(spark, duck_factory, folder, min_rides):
    source = data_dir(folder)
    trips = shifts.fleet_trips(spark.read.parquet(landed.table_path(source, "vehicle_trips")))
    got = positioning.best_waiting_zones(trips, landed.read_zone_lookup(spark, source), min_rides).collect()
    expected = _plain_advice(duck_factory(source), min_rides)
    assert len(got) == len(expected) and {r.do_location_id for r in got} == set(expected)
    for row in got:
        most, stay, options = expected[row.do_location_id]
        assert row.expected_earnings == pytest.approx(most)
        assert row.stay_earnings == (None if stay is None else pytest.approx(stay))
        if most == 0:
            assert row.best_location_id is None
        else:
            assert options[row.best_location_id] == pytest.approx(most)
    assert any(r.best_location_id is not None for r in got)


# Trips made up for the test.
def _log(spark, rows):
    schema = (
        "vehicle_id long, shift_id long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count double,"
        "trip_distance double, pulocationid long, dolocationid long, payment_type long, fare_amount double, tip_amount double,"
        "tolls_amount double, total_amount double"
    )
    start = dt.datetime(2023, 1, 2, 8)
    made = [
        (v, s, start + dt.timedelta(minutes=a), start + dt.timedelta(minutes=b), 1.0, 2.0, pu, do, 1, pay, 0.0, 0.0, pay)
        for v, s, a, b, pu, do, pay in rows
    ]
    return spark.createDataFrame(made, schema)


def test_waiting_advice_without_trips_or_rides(spark):
    zones = spark.createDataFrame([(7, "Queens", "Astoria", "Boro Zone")], "locationid long, borough string, zone string, service_zone string")
    assert positioning.best_waiting_zones(shifts.fleet_trips(_log(spark, [])), zones).collect() == []
    alone = shifts.fleet_trips(_log(spark, [(1, 1, 0, 10, 7, 7, 9.0), (1, 1, 20, 30, 7, None, 5.0)]))
    assert [tuple(r) for r in positioning.best_waiting_zones(alone, zones).collect()] == [(7, None, 0.0, None)]
    # One ride of 20 minutes to an unknown zone: it pays 5, and nothing follows.
    assert [tuple(r) for r in positioning.best_waiting_zones(alone, zones, 1).collect()] == [(7, 7, 5.0, 5.0)]


@pytest.mark.parametrize("count", [0, 1, 3, 6, 9])
def test_quarters_differ_by_one_shift_at_most_and_ties_go_by_vehicle(spark, count):
    # The last shifts earn the same per hour.
    rows = [(v, 1, 0, 60, 7, 8, float(min(v, 5))) for v in range(1, count + 1)]
    got = {r.quarter: (r.shifts, r.earnings_per_hour) for r in shifts.shift_habits(shifts.shift_figures(shifts.fleet_trips(_log(spark, rows)))).collect()}
    pays = [float(min(v, 5)) for v in range(1, count + 1)]
    expected, at = {}, 0
    for quarter in range(4):
        size = count // 4 + (quarter < count % 4)
        if size:
            expected[quarter + 1] = (size, pytest.approx(sum(pays[at : at + size]) / size))
        at += size
    assert got == expected


def test_running_shift_figures_survive_late_and_repeated_rows_and_a_restart(spark, duck_factory, tmp_path):
    source = data_dir("odd")
    trips = spark.read.parquet(landed.table_path(source, "vehicle_trips"))
    early, late = trips.randomSplit([0.5, 0.5], seed=3)

    def run():
        stream = spark.readStream.schema(trips.schema).option("maxFilesPerTrigger", 2).parquet(f"{tmp_path}/log")
        streaming.shift_earnings(stream, f"{tmp_path}/shifts", f"{tmp_path}/checkpoint").awaitTermination()

    late.repartition(2).write.mode("append").parquet(f"{tmp_path}/log")
    run()
    early.unionByName(late.limit(100)).repartition(3).write.mode("append").parquet(f"{tmp_path}/log")
    run()
    result = streaming.read_shift_earnings(spark, f"{tmp_path}/shifts")
    expected = duck_factory(source).sql(expected_sql.STREAM_SHIFT_EARNINGS_SQL).fetchall()
    assert diff_rows([tuple(r) for r in result.collect()], expected, result.columns) == []
