"""Profiles of raw and dimension data: what the loads and rules would hide.

All of them are grouped aggregates or a broadcast semi/anti join, so they
pre-aggregate inside each task and shuffle only group summaries. Only those
that compare whole rows shuffle the rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from meterwise import schemas
from meterwise.operators.checks import ACCEPTED_PAYMENT_CODES, check_accepted_values
from meterwise.operators.clean import REJECTION_RULE_NAMES, rejection_rules
from meterwise.sizing import broadcast_if_small

def raw_payment_code_profile(bronze: DataFrame) -> DataFrame:
    """Payment codes outside 1..6 with their row counts; null codes pass."""
    return check_accepted_values(bronze, "payment_type", ACCEPTED_PAYMENT_CODES)


def bronze_null_profile(bronze: DataFrame) -> DataFrame:
    """Null count of every file column, per source month (NaN is a value, not a null)."""
    counts = bronze.groupBy("source_month").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in schemas.TRIP_FILE_COLUMNS],
    )
    return counts.unpivot(
        ["source_month", "rows"], list(schemas.TRIP_FILE_COLUMNS), "column_name", "nulls"
    ).select("source_month", "column_name", F.col("rows").cast("long"), F.col("nulls").cast("long"))


def late_rows_report(bronze: DataFrame) -> DataFrame:
    """For each source month: rows dated inside, before or after it, and undated ones."""
    start = F.to_date(F.concat(F.col("source_month"), F.lit("-01")))
    nxt = F.add_months(start, 1)
    d = F.col("pickup_date")
    return bronze.groupBy("source_month").agg(
        F.count_if((d >= start) & (d < nxt)).alias("in_month"),
        F.count_if(d < start).alias("before"),
        F.count_if(d >= nxt).alias("after"),
        F.count_if(d.isNull()).alias("undated"),
    ).orderBy("source_month")


def _equal_rows_together(rows: DataFrame, *columns: str) -> GroupedData:
    """Rows grouped by (nearly) all their columns.

    Hardly any two are equal, so a task that grouped what it reads would hold
    all of it in memory. Rows are shuffled first: what a task then groups is as
    small as Spark makes shuffle partitions, however large the files are.
    """
    return rows.repartition(*columns).groupBy(*columns)


def duplicate_rows_report(bronze: DataFrame) -> DataFrame:
    """Exact repeated rows per source month: rows, distinct rows, and the extra copies.

    Rows are compared whole, over every column.
    """
    per_row = _equal_rows_together(bronze, *schemas.TRIP_RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_row.groupBy("source_month")
        .agg(F.sum("_copies").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("extra_copies", F.col("rows") - F.col("distinct_rows"))
        .orderBy("source_month")
    )


def previous_and_latest_landings(landings: DataFrame) -> DataFrame:
    """For months landed more than once: the latest landing (``new``) and the one before (``old``)."""
    w = Window.partitionBy("source_month").orderBy(F.col("landed_at").desc(), F.col("landing_id").desc())
    ranked = landings.withColumn("_pos", F.row_number().over(w))
    return ranked.filter(F.col("_pos") <= 2).select(
        "source_month",
        "landing_id",
        F.when(F.col("_pos") == 1, "new").otherwise("old").alias("side"),
        F.count(F.lit(1)).over(Window.partitionBy("source_month")).alias("_landed"),
    ).filter(F.col("_landed") >= 2).drop("_landed")


def correction_diff(trips: DataFrame, landings: DataFrame) -> DataFrame:
    """Rows withdrawn and added between each re-landed month's previous and latest file.

    Rows are compared as whole rows over the file columns, as multisets: a
    row present k times before and j times after counts |k - j| on one side.
    """
    pairs = previous_and_latest_landings(landings)
    tagged = trips.join(broadcast_if_small(pairs.select("landing_id", "side")), "landing_id")
    per_row = _equal_rows_together(tagged, "source_month", *schemas.TRIP_FILE_COLUMNS).agg(
        F.count_if(F.col("side") == "old").alias("_old"),
        F.count_if(F.col("side") == "new").alias("_new"),
    )
    diff = per_row.groupBy("source_month").agg(
        F.sum("_old").alias("old_rows"),
        F.sum("_new").alias("new_rows"),
        F.sum(F.greatest(F.col("_old") - F.col("_new"), F.lit(0))).alias("withdrawn"),
        F.sum(F.greatest(F.col("_new") - F.col("_old"), F.lit(0))).alias("added"),
    )
    months = pairs.select("source_month").distinct()
    return (
        months.join(diff, "source_month", "left")
        .select(
            "source_month",
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("old_rows", "new_rows", "withdrawn", "added")],
        )
        .orderBy("source_month")
    )


def zone_id_duplicates(zones: DataFrame) -> DataFrame:
    """Zone ids listed more than once; each would multiply trips in the zone joins."""
    return (
        zones.filter(F.col("locationid").isNotNull())
        .groupBy("locationid")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
        .orderBy("locationid")
    )


def zone_name_collisions(zones: DataFrame) -> DataFrame:
    """(borough, zone) names held by several zone ids, compared exactly as stored.

    The zone-hour mart groups by name, so these ids merge into one group.
    """
    return (
        zones.filter(F.col("locationid").isNotNull())
        .groupBy("borough", "zone")
        .agg(F.sort_array(F.collect_set("locationid")).alias("ids"))
        .withColumn("id_count", F.size("ids").cast("long"))
        .filter(F.col("id_count") >= 2)
        .orderBy("borough", "zone")
    )


def unmatched_zone_ids(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Valid trips whose pickup or dropoff id has no zone row, by end and id.

    A null id never matches, so it is reported with ``location_id`` null.
    """
    ids = broadcast_if_small(zones.select(F.col("locationid").alias("location_id")).distinct())
    ends = []
    for end, column in (("pickup", "pu_location_id"), ("dropoff", "do_location_id")):
        side = silver.select(F.lit(end).alias("trip_end"), F.col(column).alias("location_id"))
        ends.append(side.join(ids, "location_id", "left_anti").select("trip_end", "location_id"))
    return (
        ends[0].unionByName(ends[1])
        .groupBy("trip_end", "location_id")
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy("trip_end", "location_id")
    )


def rejection_summary(bronze: DataFrame) -> DataFrame:
    """Rows failing each silver rule, per source month, with the month's row count.

    A row failing several rules counts under each. One aggregate pass.
    """
    rules = rejection_rules()
    counts = bronze.groupBy("source_month").agg(
        F.count(F.lit(1)).alias("month_rows"),
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules],
    )
    long = counts.unpivot(["source_month", "month_rows"], list(REJECTION_RULE_NAMES), "rule", "rejected")
    return (
        long.filter(F.col("rejected") > 0)
        .select("source_month", "rule", F.col("rejected").cast("long"), F.col("month_rows").cast("long"))
        .orderBy("source_month", "rule")
    )
