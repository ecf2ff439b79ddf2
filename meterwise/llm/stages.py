"""Tables written between the steps of a job, and component search on links.

Multi-step jobs write what several later steps read under the session's
shared folder (``spark.checkpoint.dir``) and read it back. A lost executor
then costs only the step that was running.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.plans.workspace import Workspace


class StageTables:
    """Writes a job's intermediate tables into a fresh folder of its own."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self.spark = spark
        self.workspace = Workspace.fresh(spark, label)
        self.written = 0

    def store(self, df: DataFrame) -> DataFrame:
        path = self.workspace.path(f"step-{self.written}")
        self.written += 1
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def deal(self, df: DataFrame, *keys: str) -> DataFrame:
        """Like ``store``, with rows dealt to buckets by ``keys``: they move once, and joins on all of these then move only the other side."""
        path = self.workspace.path(f"step-{self.written}")
        self.written += 1
        buckets, name = int(self.spark.conf.get("spark.sql.shuffle.partitions")), f"dealt_{uuid.uuid4().hex}"
        df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).option("path", path).saveAsTable(name, format="parquet")
        dealt = self.spark.table(name)
        self.spark.sql(f"DROP TABLE {name}")  # only the name: the files stay where they are
        return dealt


def merge_links(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``label`` (each point's smallest known companion) after adding links i-j."""
    while len(i):
        a, b = label[i], label[j]
        apart = a != b
        if not apart.any():
            break
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]
    return label


def connected_components(edges: DataFrame, tables: StageTables) -> DataFrame:
    """The component of every node that has an edge, as ``(node, root)``.

    ``edges`` has two columns of one type, in any direction, repeats allowed.
    ``root`` names the component: one of its nodes, the same for all of them.
    Nodes without an edge to another node are not returned.

    Every round gives each node the label that comes first in hash order among
    itself and its neighbours, and merges nodes of one label. Hash order makes
    long chains shrink by a constant share a round, so rounds grow with the
    logarithm of the component size. Labels are minima, which each task
    combines before the shuffle, so a node with very many edges is no hot spot.
    """
    a, b = edges.columns
    links = tables.store(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct())
    labels: DataFrame | None = None
    while True:
        reached = links.select(F.col("a").alias("node"), F.col("b").alias("near")).unionByName(
            links.select(F.col("b").alias("node"), F.col("a").alias("near"))
        )
        first = (
            reached.groupBy("node")
            .agg(F.min(F.struct(F.xxhash64("near").alias("h"), F.col("near").alias("id"))).alias("m"))
            .select("node", F.least("m", F.struct(F.xxhash64("node").alias("h"), F.col("node").alias("id"))).alias("m"))
            .select("node", F.col("m.id").alias("label"))
        )
        first = tables.store(first)
        if labels is None:
            labels = first.withColumnRenamed("label", "root")
        else:
            moved = first.select(F.col("node").alias("root"), F.col("label").alias("next"))
            labels = tables.store(
                labels.join(moved, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
            )
        links = tables.store(
            links.join(first.select(F.col("node").alias("a"), F.col("label").alias("la")), "a")
            .join(first.select(F.col("node").alias("b"), F.col("label").alias("lb")), "b")
            .where("la <> lb")
            .select(F.least("la", "lb").alias("a"), F.greatest("la", "lb").alias("b"))
            .distinct()
        )
        if links.isEmpty():
            return labels
