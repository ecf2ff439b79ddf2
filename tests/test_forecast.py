"""Forecasts learn only from the past, and beat the plain mean of recent weeks."""

from __future__ import annotations

import datetime as dt

import pytest

from meterwise.operators.clean import clean_trips
from meterwise.operators.forecast import forecast_zone_demand
from meterwise.plans import jobs
from tests.conftest import data_dir
from tests.trip_rows import GOLDEN_ZONES, trip, trips_df, zones_df

FIRST_DAY = dt.date(2023, 3, 1)
NOON = dt.datetime(2023, 3, 1, 12)


def _forecast(spark, rows):
    found = forecast_zone_demand(clean_trips(trips_df(spark, rows)), zones_df(spark, GOLDEN_ZONES), FIRST_DAY).collect()
    assert len(found) == len({r[:3] for r in found}) == len(GOLDEN_ZONES) * 7 * 24
    return {r[:3]: r[3:] for r in found}


@pytest.mark.parametrize("folder", ["odd", "sf0.01", "sf0.1"])
def test_forecast_beats_the_plain_mean(spark, folder):
    rows = jobs.forecast_zone_demand(spark, data_dir(folder)).collect()
    error, plain = (sum((r[c] - r.actual_trips) ** 2 for r in rows) for c in ("forecast_trips", "plain_forecast"))
    assert 0 < error <= 0.9 * plain


def test_later_trips_change_no_forecast(spark):
    past = [trip(pickup=NOON - dt.timedelta(days=7 * w)) for w in range(1, 17) for _ in range(w % 3 + 1)]
    before = _forecast(spark, past)
    after = _forecast(spark, past + [trip(pickup=NOON, pulocationid=z) for z in (161, 161, 237, 999)])
    assert {k: v[:2] for k, v in before.items()} == {k: v[:2] for k, v in after.items()}
    assert after[161, FIRST_DAY, 12][2] == 2 and before[161, FIRST_DAY, 12][2] == 0
    # All trips fall on one hour of one zone, so the city's week and the zone's own agree on their mean.
    assert before[161, FIRST_DAY, 12][0] == pytest.approx(len(past) / 16)
    assert before[237, FIRST_DAY, 12] == (0.0, 0.0, 0)


def test_no_trips_give_a_forecast_of_none(spark):
    assert set(_forecast(spark, []).values()) == {(0.0, 0.0, 0)}
