"""Quality gates, physical plans and approximate quantiles."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from meterwise.operators import checks, clean, enrich, marts, profiles, quantiles
from meterwise.plans import jobs
from meterwise.sources.landed import with_pickup_date
from tests.conftest import data_dir
from tests.trip_rows import GOLDEN_ZONES, trip, trips_df, zones_df


def test_gate_fails_on_dirty_rows_and_passes_on_silver(spark):
    raw = with_pickup_date(trips_df(spark, [trip(), trip(payment_type=0), trip(pickup=None)]))
    dirty = raw.select(
        "pickup_date",
        F.col("tpep_pickup_datetime").alias("pickup_at"),
        clean.trip_duration_minutes().alias("trip_duration_min"),
        "fare_amount",
        "payment_type",
    )
    report = {(r.check_name, r.column_name): r.failures for r in checks.quality_gate(dirty, checks.silver_checks()).collect()}
    assert report[("not_null", "pickup_date")] == 1
    assert report[("accepted_values", "payment_type")] == 1
    with pytest.raises(checks.QualityGateError):
        checks.run_gate(spark, dirty, checks.silver_checks(), "silver")
    silver = clean.clean_trips(raw)
    assert all(r.passed for r in checks.run_gate(spark, silver, checks.silver_checks(), "silver").collect())


def test_accepted_values_lets_nulls_pass(spark):
    df = spark.createDataFrame([(1,), (None,), (7,), (7,)], "payment_type long")
    assert [tuple(r) for r in checks.check_accepted_values(df, "payment_type", [1, 2]).collect()] == [(7, 2)]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enriched_plan_broadcasts_zones_and_prunes_columns(spark):
    plan = _plan(jobs.enriched_of(spark, data_dir("sf0.001")))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_mart_plan_pushes_filters_and_reads_few_columns(spark):
    plan = _plan(marts.earnings_by_zone_hour(jobs.enriched_of(spark, data_dir("sf0.001"))))
    assert "PushedFilters" in plan
    scan = [line for line in plan.splitlines() if "trip_records" in line and "ReadSchema" in line]
    assert scan and "airport_fee" not in scan[0] and "store_and_fwd_flag" not in scan[0]


def _below_row_shuffle(df) -> str:
    """The part of the plan that runs before whole rows are shuffled."""
    lines = _plan(df).splitlines()
    shuffles = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line and "vendorid" in line]
    return "\n".join(lines[shuffles[0] + 1 :])


def test_repeated_rows_are_counted_without_grouping_whole_files_in_memory(spark):
    rows = [trip(airport_fee=None)] * 3 + [trip(), trip(extra=float("nan")), trip(extra=float("nan"))]
    report = profiles.duplicate_rows_report(with_pickup_date(trips_df(spark, rows)))
    assert "Aggregate" not in _below_row_shuffle(report)
    assert [tuple(r) for r in report.collect()] == [("2023-01", 6, 3, 3)]


def test_marts_do_not_depend_on_partitioning(spark):
    enriched = jobs.enriched_of(spark, data_dir("sf0.001"))
    a = marts.borough_hour_earnings(enriched).collect()
    b = marts.borough_hour_earnings(enriched.repartition(3)).collect()
    assert sorted(map(repr, a)) == sorted(map(repr, b))


def _brute_rank_value(values, p):
    import math

    ordered = sorted(values)
    return ordered[math.ceil(p * len(ordered)) - 1]


def test_quantiles_match_exact_ranks_within_one_percent(spark):
    rnd = random.Random(7)
    rows = []
    for g, n in enumerate([50, 51, 77, 120, 333]):
        for _ in range(n):
            rows.append(trip(pulocationid=161 + g % 2, seconds=60 * rnd.randint(1, 60), total_amount=round(rnd.uniform(3, 90), 2)))
    silver = clean.clean_trips(trips_df(spark, rows))
    enriched = enrich.enrich_trips(silver, zones_df(spark, GOLDEN_ZONES))
    got = quantiles.trip_total_quantiles_by_bucket(enriched).collect()
    totals = [r.total_amount for r in silver.collect()]
    n = len(totals)
    ordered = sorted(totals)
    for r in got:
        for p, v in ((0.25, r.q25_total), (0.5, r.q50_total), (0.75, r.q75_total)):
            target = _brute_rank_value(totals, p)
            ranks = [i + 1 for i, x in enumerate(ordered) if x == v]
            assert v in totals
            import math

            assert min(abs(k - math.ceil(p * n)) for k in ranks) <= 0.01 * n or v == target


def test_grouped_marts_conserve_trips(spark):
    enriched = jobs.enriched_of(spark, data_dir("odd")).cache()
    total = enriched.count()
    for mart in (marts.tipping_by_payment, marts.airport_runs, marts.trip_efficiency, marts.earnings_by_weekday_hour):
        assert mart(enriched).agg(F.sum("trip_count")).first()[0] == total
    enriched.unpersist()
