"""Every exact job against its SQL statement, on the small and the odd tables."""

from __future__ import annotations

import pytest

from meterwise.plans import expected_sql, jobs, operator_jobs
from meterwise.plans.compare import diff_rows
from tests.conftest import data_dir

# Jobs that replay every landing one by one are slower; they run on the odd
# tables only, which carry the nulls, repeats and duplicate keys.
STEPWISE = {
    "reload_month",
    "ingest_month_reference",
    "clear_month",
    "silver_trips",
    "refresh_silver_incremental_reference",
    "refresh_silver_dates",
    "backfill_months",
    "run_month",
    "table_row_counts",
}


def _pairs():
    for name in dir(expected_sql):
        if not name.endswith("_SQL") or name.startswith("_") or name.startswith("STREAM_"):
            continue
        job = name[: -len("_SQL")].lower()
        fn = getattr(jobs, f"{job}_job", None) or getattr(operator_jobs, job, None) or getattr(jobs, job)
        yield job, fn, getattr(expected_sql, name), fn.__module__.endswith("operator_jobs")


# Single-operator jobs run on the odd tables, where their edge cases are.
CASES = [
    pytest.param(job, fn, sql, folder, id=f"{job}-{folder}")
    for job, fn, sql, single in _pairs()
    for folder in ("odd", "sf0.001")
    if not ((job in STEPWISE or single) and folder != "odd")
]


@pytest.mark.parametrize("job,fn,sql,folder", CASES)
def test_job_matches_sql(spark, duck_factory, job, fn, sql, folder):
    source = data_dir(folder)
    result = fn(spark, source)
    expected = duck_factory(source).sql(sql).fetchall()
    assert diff_rows([tuple(r) for r in result.collect()], expected, result.columns) == []


def test_monthly_zone_hours_match_sql_where_groups_are_large(spark, duck_factory):
    source = data_dir("sf0.1")
    result = jobs.earnings_by_zone_hour_monthly(spark, source)
    got = [tuple(r) for r in result.collect()]
    expected = duck_factory(source).sql(expected_sql.EARNINGS_BY_ZONE_HOUR_MONTHLY_SQL).fetchall()
    assert got and diff_rows(got, expected, result.columns) == []


def test_comparison_tells_small_differences():
    assert diff_rows([(1, 10.5)], [(1, 10.6)], ["id", "fare_amount"])
    assert diff_rows([(1, 2.0)], [(1, 3.0)], ["id", "total_earnings"])
    assert not diff_rows([(1, 15.3)], [(1, 15.2)], ["id", "hours_worked"])
