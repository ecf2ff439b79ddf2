"""Running figures of each vehicle's shift, from trip records that arrive in any order.

The query's state keeps the distinct valid trips of every shift, a day's worth at
most for each. A record that arrives again adds nothing, and one that arrives late
corrects the wait it falls into. After each micro-batch the figures of the shifts
it touched are stored under its batch number; a replayed batch writes the same folder.

Any shift may still get a late record, so state is never dropped. For large fleets
set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider, which
keeps it on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterwise.functions import ratio
from meterwise.operators.clean import valid_trip
from meterwise.operators.shifts import SHIFT, fleet_trips, shift_figures

_MINUTE = 60_000_000


def shift_earnings(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep each shift's trips, earnings and waits up to date under ``root`` as rows of the fleet log arrive."""
    others = [c for c in stream.columns if c not in SHIFT]
    by_shift = stream.where(valid_trip()).groupBy(*SHIFT).agg(F.collect_set(F.struct(*others)).alias("trips"))

    def store(touched: DataFrame, batch_id: int) -> None:
        trips = touched.select(*SHIFT, F.inline("trips"))
        shift_figures(fleet_trips(trips)).write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")

    writer = by_shift.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_shift_earnings(spark: SparkSession, root: str) -> DataFrame:
    """The latest figures of every shift."""
    stored = spark.read.parquet(root)
    figures = F.struct(*[c for c in stored.columns if c not in (*SHIFT, "batch_id")])
    latest = stored.groupBy(*SHIFT).agg(F.max_by(figures, "batch_id").alias("f"))
    return latest.select(
        *SHIFT,
        F.col("f.trips").alias("trip_count"),
        "f.earnings",
        (F.col("f.waited") / _MINUTE).alias("waiting_min"),
        (F.col("f.longest_wait") / _MINUTE).alias("longest_wait_min"),
        "f.last_dropoff_at",
        ratio("f.earnings", F.col("f.micros") / (60 * _MINUTE)).alias("earnings_per_hour"),
    )
