"""Silver rules on random rows against a plain-Python statement of each rule."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meterwise.operators import clean
from tests.trip_rows import trip, trips_df

NAN = float("nan")
START = dt.datetime(2023, 1, 31, 23, 0)

seconds = st.one_of(st.sampled_from([-60, 0, 59, 60, 43_199, 43_200, 43_259, 43_260, 90_000]), st.integers(-100, 50_000))
money = st.one_of(st.none(), st.just(NAN), st.sampled_from([-0.01, 0.0, 0.01]), st.floats(-50, 500, allow_nan=False))
miles = st.one_of(st.none(), st.just(NAN), st.sampled_from([-1.0, 0.0, 0.01, 199.99, 200.0]), st.floats(-5, 400, allow_nan=False))
passengers = st.one_of(st.none(), st.just(NAN), st.sampled_from([-1.0, 0.0, 2.5, 8.0, 8.4, 9.0]))
codes = st.one_of(st.none(), st.integers(-1, 8))

row = st.fixed_dictionaries(
    {
        "seconds": seconds,
        "pickup": st.one_of(st.none(), st.just(START)),
        "drop_missing": st.booleans(),
        "trip_distance": miles,
        "fare_amount": money,
        "total_amount": money,
        "passenger_count": passengers,
        "payment_type": codes,
    }
)


def _num(x):
    return x is not None and not math.isnan(x)


def expected_reasons(r) -> list[str]:
    pickup = r["pickup"]
    dropoff = None if pickup is None or r["drop_missing"] else pickup + dt.timedelta(seconds=r["seconds"])
    out = []
    present = pickup is not None and dropoff is not None
    if not present:
        out.append("missing_time")
    else:
        s = int((dropoff - pickup).total_seconds())
        if not dropoff > pickup:
            out.append("time_order")
        if not (1 <= math.floor(s / 60) <= 720) or s < 0:
            out.append("duration")
    d = r["trip_distance"]
    if not (_num(d) and 0 < d < 200):
        out.append("distance")
    f, t = r["fare_amount"], r["total_amount"]
    if not (_num(f) and f >= 0 and _num(t) and t >= 0):
        out.append("amounts")
    p = r["passenger_count"]
    if p is not None and not (not math.isnan(p) and 0 <= p <= 8):
        out.append("passengers")
    c = r["payment_type"]
    if c is None or not 1 <= c <= 6:
        out.append("payment_type")
    return out


def _as_trip(r) -> dict:
    fields = {k: v for k, v in r.items() if k not in ("seconds", "pickup", "drop_missing")}
    t = trip(pickup=r["pickup"], seconds=r["seconds"], **fields)
    if r["drop_missing"]:
        t["tpep_dropoff_datetime"] = None
    return t


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=40, max_size=120))
def test_reasons_match_the_rules_and_partition_the_rows(spark, rows):
    df = trips_df(spark, [_as_trip(r) for r in rows])
    got = [r.reasons for r in df.select(clean.rejection_reasons().alias("reasons")).collect()]
    assert got == [expected_reasons(r) for r in rows]
    assert clean.clean_trips(df).count() == sum(1 for r in rows if not expected_reasons(r))
