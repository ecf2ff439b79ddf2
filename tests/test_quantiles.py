"""Approximate quantile jobs against exact ranks computed by brute force."""

from __future__ import annotations

import math

from meterwise.plans import expected_sql, jobs
from tests.conftest import data_dir


def _rank_error(values, v, p):
    """Smallest distance between a rank holding ``v`` and the target rank ceil(p * n)."""
    target = math.ceil(p * len(values))
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return min(abs(r - target) for r in ranks) if ranks else math.inf


def test_zone_hour_rate_quantiles_within_one_percent_of_rank(spark, duck_factory):
    source = data_dir("sf0.01")
    got = jobs.zone_hour_rate_quantiles(spark, source).collect()
    sql = f"""WITH {expected_sql.ENRICHED_CTE}
    SELECT pu_borough, pu_zone, pickup_hour, list_sort(list(dollars_per_minute)) AS v
    FROM enriched WHERE pu_zone IS NOT NULL AND dollars_per_minute IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 50"""
    exact = {(b, z, h): v for b, z, h, v in duck_factory(source).sql(sql).fetchall()}
    assert len(got) == len(exact) > 0
    for r in got:
        values = exact[(r.pu_borough, r.pu_zone, r.pickup_hour)]
        assert r.trip_count == len(values)
        assert _rank_error(values, r.median_dollars_per_minute, 0.5) <= 0.01 * len(values)
        assert _rank_error(values, r.p90_dollars_per_minute, 0.9) <= 0.01 * len(values)


def test_trip_total_quantiles_within_one_percent_of_rank(spark, duck_factory):
    source = data_dir("odd")
    got = jobs.trip_total_quantiles_by_bucket(spark, source).collect()
    sql = f"""WITH {expected_sql.ENRICHED_CTE}
    SELECT CASE WHEN trip_distance_miles < 1 THEN '0 to 1 mi' WHEN trip_distance_miles < 3 THEN '1 to 3 mi'
                WHEN trip_distance_miles < 6 THEN '3 to 6 mi' WHEN trip_distance_miles < 12 THEN '6 to 12 mi'
                ELSE '12 mi and up' END AS b, list_sort(list(total_amount)) AS v
    FROM enriched GROUP BY 1"""
    exact = dict(duck_factory(source).sql(sql).fetchall())
    assert {r.distance_bucket for r in got} == set(exact)
    for r in got:
        values = exact[r.distance_bucket]
        assert r.trip_count == len(values)
        for p, v in ((0.25, r.q25_total), (0.5, r.q50_total), (0.75, r.q75_total)):
            assert _rank_error(values, v, p) <= 0.01 * len(values)
