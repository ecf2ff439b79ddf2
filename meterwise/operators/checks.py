"""Data-quality checks and the gate that stops a build on a violation.

A gate evaluates every check of a table in a single aggregate pass and
returns one row per check: ``(check_name, column_name, failures, passed)``.
The gate's rows are few (one per check), so they are the only thing brought
to the driver, to decide whether the run may continue.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise import schemas

ACCEPTED_PAYMENT_CODES = (1, 2, 3, 4, 5, 6)


@dataclass(frozen=True)
class Check:
    """One data test: rows where ``violation`` is true are failures."""

    check_name: str
    column_name: str
    violation: Column


def not_null(column: str) -> Check:
    return Check("not_null", column, F.col(column).isNull())


def accepted_values(column: str, values: Sequence[int | str]) -> Check:
    # A null passes, as in SQL's "value in (...)" test.
    c = F.col(column)
    return Check("accepted_values", column, c.isNotNull() & ~c.isin(list(values)))


def silver_checks() -> list[Check]:
    """Silver's data tests, in reporting order."""
    return [
        not_null("pickup_date"),
        not_null("pickup_at"),
        not_null("trip_duration_min"),
        not_null("fare_amount"),
        accepted_values("payment_type", ACCEPTED_PAYMENT_CODES),
    ]


def mart_checks() -> list[Check]:
    """The zone-hour mart's data test."""
    return [not_null("earnings_per_hour")]


def quality_gate(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Every check of ``checks`` over ``df`` in one pass, one row per check."""
    counts = df.agg(*[F.count_if(c.violation).alias(f"_c{i}") for i, c in enumerate(checks)])
    rows = F.array(
        *[
            F.struct(
                F.lit(c.check_name).alias("check_name"),
                F.lit(c.column_name).alias("column_name"),
                F.col(f"_c{i}").cast("long").alias("failures"),
            )
            for i, c in enumerate(checks)
        ]
    )
    return (
        counts.select(F.inline(rows))
        .withColumn("passed", F.col("failures") == 0)
        .select("check_name", "column_name", "failures", "passed")
    )


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Null counts of ``columns``, one row per column, in one pass."""
    return quality_gate(df, [not_null(c) for c in columns])


def check_accepted_values(df: DataFrame, column: str, values: Sequence[int | str]) -> DataFrame:
    """Values of ``column`` outside ``values`` with their row counts; nulls pass."""
    c = F.col(column)
    return (
        df.filter(c.isNotNull() & ~c.isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("violations"))
        .orderBy(column)
    )


class QualityGateError(RuntimeError):
    """Raised after a gate reported at least one failing check."""

    def __init__(self, table: str, failed: list[tuple[str, str, int]]):
        self.table = table
        self.failed = failed
        detail = ", ".join(f"{name}({column}): {n} rows" for name, column, n in failed)
        super().__init__(f"quality gate failed on {table}: {detail}")


def run_gate(
    spark: SparkSession,
    df: DataFrame,
    checks: Sequence[Check],
    table: str,
    results_path: str | None = None,
    fail: bool = True,
) -> DataFrame:
    """Evaluate a gate, keep its report, and raise when a check failed.

    The report (one row per check) is written to ``results_path`` when given,
    before the failure is raised, so a failed run still leaves its findings.
    """
    rows = quality_gate(df, checks).collect()
    report = spark.createDataFrame(rows, schemas.QUALITY_GATE_SCHEMA)
    if results_path is not None:
        report.write.mode("overwrite").parquet(results_path)
    failed = [(r.check_name, r.column_name, r.failures) for r in rows if not r.passed]
    if fail and failed:
        raise QualityGateError(table, failed)
    return report
