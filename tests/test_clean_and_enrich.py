"""Silver rules at every threshold, enrichment columns, and the golden marts."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from meterwise.operators import clean, enrich, marts
from meterwise.sources.landed import with_pickup_date
from tests.trip_rows import GOLDEN_ZONES, golden_trips, trip, trips_df, zones_df

NAN = float("nan")

KEPT = [
    ("seconds", 60), ("seconds", 43_200), ("seconds", 43_259),
    ("trip_distance", 0.01), ("trip_distance", 199.99),
    ("fare_amount", 0.0), ("total_amount", 0.0),
    ("tip_amount", -1.0), ("tip_amount", None), ("tolls_amount", -1.0), ("tolls_amount", None),
    ("passenger_count", None), ("passenger_count", 0.0), ("passenger_count", 8.0), ("passenger_count", 2.5),
    ("payment_type", 1), ("payment_type", 2), ("payment_type", 3), ("payment_type", 4), ("payment_type", 5),
    ("payment_type", 6),
]
DROPPED = [
    ("seconds", -60), ("seconds", 0), ("seconds", 59), ("seconds", 43_260),
    ("tpep_dropoff_datetime", None), ("pickup", None),
    ("trip_distance", -1.0), ("trip_distance", 0.0), ("trip_distance", 200.0), ("trip_distance", None),
    ("trip_distance", NAN),
    ("fare_amount", -0.01), ("fare_amount", None), ("fare_amount", NAN),
    ("total_amount", -0.01), ("total_amount", None), ("total_amount", NAN),
    ("passenger_count", -1.0), ("passenger_count", 8.4), ("passenger_count", 9.0),
    ("payment_type", 0), ("payment_type", 7), ("payment_type", None),
]


def _one(spark, field, value):
    return trips_df(spark, [trip(**{field: value})])


@pytest.mark.parametrize("field,value", KEPT)
def test_kept_at_boundary(spark, field, value):
    assert clean.clean_trips(_one(spark, field, value)).count() == 1


@pytest.mark.parametrize("field,value", DROPPED)
def test_dropped_at_boundary(spark, field, value):
    assert clean.clean_trips(_one(spark, field, value)).count() == 0


def test_passenger_count_rounds_half_away_from_zero(spark):
    row = clean.clean_trips(_one(spark, "passenger_count", 2.5)).first()
    assert row.passenger_count == 3


def test_base_trip_silver_values(spark):
    row = clean.clean_trips(trips_df(spark, [trip()])).first()
    assert row.pickup_date == dt.date(2023, 1, 2)
    assert row.trip_duration_min == 10.0
    assert row.trip_distance_miles == 2.0 and row.pu_location_id == 161


def test_rejected_and_silver_partition_the_rows(spark):
    rows = [trip(**{f: v}) for f, v in KEPT + DROPPED]
    df = trips_df(spark, rows)
    rejected = clean.rejected_trips(df)
    assert rejected.count() + clean.clean_trips(df).count() == len(rows)
    assert rejected.count() == len(DROPPED)


def test_missing_time_is_the_only_time_reason(spark):
    row = clean.rejected_trips(_one(spark, "pickup", None)).first()
    assert row.reasons == ["missing_time"]
    row = clean.rejected_trips(trips_df(spark, [trip(seconds=-60, trip_distance=NAN, payment_type=0)])).first()
    assert row.reasons == ["time_order", "duration", "distance", "payment_type"]


def _enriched(spark, rows, zones=GOLDEN_ZONES):
    silver = clean.clean_trips(with_pickup_date(trips_df(spark, rows)))
    return enrich.enrich_trips(silver, zones_df(spark, zones))


def test_base_trip_enrichment(spark):
    row = _enriched(spark, [trip()]).first()
    assert (row.pu_borough, row.pu_zone, row.do_zone) == ("Manhattan", "Centre", "Uptown")
    assert row.dollars_per_mile == 7.5 and row.dollars_per_minute == 1.5 and row.tip_pct == 20.0
    assert (row.pickup_hour, row.pickup_weekday) == (8, "Monday")
    assert row.is_airport_trip is False and row.payment_method == "card"


def test_enrichment_edge_cases(spark):
    rows = [
        trip(fare_amount=0.0),
        trip(dolocationid=132),
        trip(pulocationid=None),
        trip(pulocationid=999),
        trip(payment_type=2),
        trip(payment_type=5),
        trip(pickup=dt.datetime(2023, 1, 2, 23, 55)),
    ]
    got = _enriched(spark, rows).collect()
    assert got[0].tip_pct is None
    assert got[1].is_airport_trip is True
    assert got[2].is_airport_trip is False and got[2].pu_zone is None
    assert got[3].pu_zone is None and got[3].pu_borough is None
    assert (got[4].payment_method, got[5].payment_method) == ("cash", "other")
    assert (got[6].pickup_hour, got[6].pickup_date) == (23, dt.date(2023, 1, 2))


def test_duplicate_zone_id_multiplies_trips(spark):
    zones = GOLDEN_ZONES + [(161, "Manhattan", "Centre Annex", "Core Zone"), (237, "Manhattan", "Up 2", "Core Zone")]
    assert _enriched(spark, [trip()], zones).count() == 4


def test_distance_buckets_in_order(spark):
    rows = [trip(trip_distance=m) for m in (0.99, 1.0, 3.0, 6.0, 12.0)]
    got = marts.trip_efficiency(_enriched(spark, rows)).collect()
    assert [r.distance_bucket for r in got] == ["0 to 1 mi", "1 to 3 mi", "3 to 6 mi", "6 to 12 mi", "12 mi and up"]
    assert all(r.trip_count == 1 for r in got)


@pytest.fixture(scope="module")
def golden(spark):
    return _enriched(spark, golden_trips()).cache()


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_golden_zone_hour(golden):
    assert _rows(marts.earnings_by_zone_hour(golden)) == [("Manhattan", "Centre", 8, 50, 750.0, 8.3, 90.0, 15.0, 2.0)]


def test_golden_tipping(golden):
    assert _rows(marts.tipping_by_payment(golden)) == [
        ("card", 50, 10.0, 2.0, 20.0, 100.0),
        ("cash", 49, 70.0, 0.0, 0.0, 0.0),
        ("other", 1, 0.0, 0.0, None, 0.0),
    ]


def test_golden_airport(golden):
    assert _rows(marts.airport_runs(golden)) == [
        (True, 49, 80.0, 17.0, 40.0, 2.0, 4.71),
        (False, 51, 14.78, 1.97, 9.8, 1.51, 7.51),
    ]


def test_golden_efficiency(golden):
    assert _rows(marts.trip_efficiency(golden)) == [
        ("0 to 1 mi", 1, 4.0, 2.0, 2.0, None),
        ("1 to 3 mi", 50, 15.0, 10.0, 1.5, 20.0),
        ("12 mi and up", 49, 80.0, 40.0, 2.0, 0.0),
    ]


def test_golden_best_hours_divides_rounded_hours(golden):
    # 750 / 8.3 rounded hours, not 750 / 8.333 hours.
    assert _rows(marts.best_hours(marts.earnings_by_zone_hour(golden))) == [(8, 50, 90.36)]


def test_rates_never_divide_by_zero(spark):
    assert not math.isnan(marts.daily_earnings(clean.clean_trips(trips_df(spark, [trip()]))).first().earnings_per_hour)


def test_durations_ignore_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 2023-03-12 is a daylight-saving day in that zone; wall-clock minutes count.
        row = clean.clean_trips(trips_df(spark, [trip(pickup=dt.datetime(2023, 3, 12, 1, 50), seconds=4800)])).first()
        assert row.trip_duration_min == 80.0 and row.pickup_date == dt.date(2023, 3, 12)
        enriched = _enriched(spark, [trip(pickup=dt.datetime(2023, 3, 12, 1, 50), seconds=4800)]).first()
        assert enriched.pickup_hour == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_golden_best_shift_wraps_past_midnight(golden):
    # 49 airport runs at 23h beat the 8h trips; the shift 23h-03h runs into Tuesday.
    assert _rows(marts.best_shift_by_weekday(golden)) == [("Monday", 23, 49, 3920.0, 32.7, 120.0)]
