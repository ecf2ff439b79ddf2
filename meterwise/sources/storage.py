"""Small helpers over Parquet directories shared by every stored table."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Name Spark gives the directory of a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Folders a task fills at once without sorting its rows. By Spark's defaults a
# task reads at most 32 files, each counted as 4 MB or more of its 128 MB.
OPEN_FOLDERS = 32

# Partition directories emptied at once when a month is cleared; each is a
# tiny Spark job, so a few run side by side.
PARALLEL_PARTITION_WRITES = 8


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def partition_value(value) -> str:
    if value is None:
        return NULL_PARTITION
    if isinstance(value, (_dt.date, _dt.datetime)):
        return value.isoformat()
    return str(value)


def partition_path(root: str, columns: Sequence[str], values: Sequence) -> str:
    parts = [f"{c}={partition_value(v)}" for c, v in zip(columns, values)]
    return "/".join([root.rstrip("/"), *parts])


def read_partitioned(
    spark: SparkSession, path: str, schema: T.StructType, columns: Sequence[str]
) -> DataFrame:
    """Read a partitioned Parquet table with a fixed schema, columns in ``columns`` order.

    A table that does not exist yet reads as empty, so first runs need no
    special case.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema).select(*columns)
    return spark.read.schema(schema).option("basePath", path).parquet(path).select(*columns)


def data_schema(schema: T.StructType, partition_columns: Iterable[str]) -> T.StructType:
    skip = set(partition_columns)
    return T.StructType([f for f in schema.fields if f.name not in skip])


def empty_partitions(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    partition_columns: Sequence[str],
    partitions: Iterable[Sequence],
) -> int:
    """Overwrite each listed partition directory with no rows.

    Dynamic partition overwrite leaves a partition alone when the new data
    has no rows for it, so a day that must disappear is replaced explicitly
    by an empty write of exactly that directory. Returns the partitions emptied.
    """
    empty = spark.createDataFrame([], data_schema(schema, partition_columns))
    paths = sorted({partition_path(root, partition_columns, p) for p in partitions})

    def _empty(p: str) -> None:
        empty.write.mode("overwrite").parquet(p)

    if len(paths) <= 1:
        for p in paths:
            _empty(p)
    else:
        with ThreadPoolExecutor(max_workers=min(PARALLEL_PARTITION_WRITES, len(paths))) as pool:
            list(pool.map(_empty, paths))
    return len(paths)


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """Rows with equal keys side by side in as few tasks as their size allows.

    Unlike a range partitioning, this reads the input once. Keys with many rows
    are split over several tasks, and small ones share a task.
    """
    return df.hint("rebalance", *[F.col(k) for k in keys])


def write_overwrite(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` in full."""
    df.write.mode("overwrite").parquet(path)


def write_dynamic(df: DataFrame, path: str, partition_columns: Sequence[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_columns)
        .parquet(path)
    )


def write_unsorted(df: DataFrame, path: str, partition_columns: Sequence[str]) -> None:
    """Replace the partitioned table at ``path`` in full, filling several folders side by side.

    Spark otherwise sorts each task's rows by folder, and so holds all of them
    in memory. Tasks with more than ``OPEN_FOLDERS`` folders still sort the rest.
    The setting stands in the session of ``df`` while the table is written.
    """
    conf, key = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(key)
    conf.set(key, OPEN_FOLDERS)
    try:
        df.write.mode("overwrite").partitionBy(*partition_columns).parquet(path)
    finally:
        conf.set(key, before)
