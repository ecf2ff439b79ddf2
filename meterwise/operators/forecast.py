"""How many passengers to expect in each zone and hour of a coming week.

Most zones see few trips in any one hour, so their own past weeks say little.
The forecast starts from the zone's share of all trips, spread over the week as
trips are in the whole city, and leans on the zone's own count for a weekday
and hour as far as there are trips to learn from.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Weeks of trips that forecasts learn from.
PAST_WEEKS = 16
#: Weeks whose plain mean stands beside the forecast.
PLAIN_WEEKS = 4
#: Own trips of a zone, weekday and hour that weigh as much as the expectation from the city's week.
CITY_WEIGHT = 20.0


def forecast_zone_demand(trips: DataFrame, zones: DataFrame, first_day: dt.date) -> DataFrame:
    """Expected trips for every zone, day and hour of the week from ``first_day``.

    ``trips`` are silver trips. Forecasts use only those picked up before
    ``first_day``. ``plain_forecast`` is the mean of the same zone, weekday and
    hour over the last four weeks, and ``actual_trips`` what came, to judge
    both by. Zones without trips are expected to have none; trips from ids that
    ``zones`` doesn't list are left out.
    """
    start = F.lit(first_day)
    away = F.date_diff("pickup_date", start)
    counted = (
        trips.where(F.col("pickup_date").between(first_day - dt.timedelta(weeks=PAST_WEEKS), first_day + dt.timedelta(days=6)))
        .groupBy("pu_location_id", F.pmod(away, F.lit(7)).alias("day"), F.hour("pickup_at").cast("long").alias("pickup_hour"))
        .agg(
            F.count_if(away < 0).alias("past"),
            F.count_if((away < 0) & (away >= -7 * PLAIN_WEEKS)).alias("recent"),
            F.count_if(away >= 0).alias("actual_trips"),
        )
    )
    week = (
        zones.select(F.col("locationid").cast("long").alias("pu_location_id"))
        .distinct()
        .select("pu_location_id", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("day"))
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(23)).cast("array<long>")).alias("pickup_hour"))
    )
    slots = week.join(counted, ["pu_location_id", "day", "pickup_hour"], "left").fillna(0, ["past", "recent", "actual_trips"])

    # 168 rows for each zone, however many trips there were.
    of_zone = F.sum("past").over(Window.partitionBy("pu_location_id"))
    of_hour = F.sum("past").over(Window.partitionBy("day", "pickup_hour"))
    of_all = F.sum("past").over(Window.partitionBy(F.lit(0)))
    usual = F.coalesce(F.try_divide(of_zone * of_hour, of_all), F.lit(0.0))
    forecast = F.col("usual") / PAST_WEEKS * (CITY_WEIGHT + F.col("past")) / (CITY_WEIGHT + F.col("usual"))
    return slots.withColumn("usual", usual).select(
        "pu_location_id",
        F.date_add(start, F.col("day")).alias("pickup_date"),
        "pickup_hour",
        forecast.alias("forecast_trips"),
        (F.col("recent") / PLAIN_WEEKS).alias("plain_forecast"),
        "actual_trips",
    )
