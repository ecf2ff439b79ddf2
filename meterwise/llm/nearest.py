"""Exact top-k search by inner product, with Voronoi cells.

Data vectors belong to the cell of their nearest pivot. For a query ``q`` and
a vector ``x`` at distance ``d`` from its pivot ``p``, the product ``q.x`` lies
within ``|q| d`` of ``q.p``. Each cell's summary (its radius and a few of its
smallest distances) therefore gives a score that ``k`` vectors surely reach,
and the cells that cannot reach it need not see the query. The others solve it
locally. Large cells, such as one around a very common vector, are cut into
blocks; a query goes to each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.llm.stages import StageTables

#: Vectors aimed at in a cell, and the most in a block of one.
CELL_SIZE = 1024
BLOCK_SIZE = 4096
#: Every task gets the pivots: at most this many vectors.
MAX_CELLS = 2048
#: Queries that meet a block of data at a time; a block is copied once for each so many queries that reach it.
QUERY_BLOCK = 32_768


def is_usable() -> Column:
    """Whether a row has a vector whose components are all finite numbers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size("embedding") > 0) & finite, F.lit(False))


def scaled(vectors: DataFrame, *kept: str) -> DataFrame:
    """``(vec_id, *kept, v)``: every component as ``floor(256 x)``, packed as 64-bit integers."""
    rows = vectors.where(is_usable()).select(F.col("vec_id").cast("long"), *kept, "embedding")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.floor(256 * np.array(x.as_py(), np.float64)).astype("<i8").tobytes() for x in batch.columns[-1]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(packed, pa.binary())], ["vec_id", *kept, "v"])

    return rows.mapInArrow(run, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema[:-1]) + ", v binary")


def one_row_per_id(vectors: DataFrame) -> DataFrame:
    """``vectors`` with one row of those that share a ``vec_id``, the first by content, and none without an id.

    Only ids are shuffled, unless some do repeat.
    """
    named = vectors.where("vec_id is not null")
    repeated = named.groupBy("vec_id").count().where("count > 1").select("vec_id")
    if repeated.isEmpty():
        return named
    first = named.join(repeated, "vec_id").groupBy("vec_id").agg(F.min(F.struct(*vectors.columns)).alias("row")).select("row.*")
    return named.join(repeated, "vec_id", "left_anti").unionByName(first)


def as_matrix(rows: list[bytes], width: int) -> np.ndarray:
    """Vectors as rows of one matrix; shorter ones are filled up with zeros."""
    out = np.zeros((len(rows), width), np.int64)
    for i, row in enumerate(rows):
        out[i, : len(row) // 8] = np.frombuffer(row, "<i8")
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products: in doubles while they hold every sum exactly."""
    largest = np.abs(a).max(initial=0) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < 2**53 else a @ b.T


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best vectors for each query.

    Both tables have ``vec_id`` and ``embedding``; a query's own ``vec_id`` is
    no candidate for it. Rows that share a ``vec_id`` count once in each table,
    by the first of their vectors, and rows without one take no part. The score is the inner product of the components taken
    as ``floor(256 x)``; ties go to the smaller ``vec_id``. Vectors that are
    null, empty, or hold null or non-finite components take no part; missing
    components of shorter vectors count as zero. With fewer than ``k``
    candidates, all are returned.
    """
    spark = queries.sparkSession
    tables = StageTables(spark, "top-k")
    data = one_row_per_id(tables.store(scaled(vectors)))
    size = data.agg(F.count("*").alias("n"), F.max(F.length("v")).alias("width")).first()
    width = (size.width or 0) // 8
    cells = max(1, min(MAX_CELLS, size.n // CELL_SIZE))
    chosen = data.orderBy(F.xxhash64("vec_id"), "vec_id").limit(cells).collect()
    pivots = as_matrix([bytes(r.v) for r in chosen], width).astype(np.float64)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = as_matrix(batch.column(1).to_pylist(), width).astype(np.float64)
            square = (x**2).sum(axis=1)[:, None] - 2 * x @ pivots.T + (pivots**2).sum(axis=1)
            cell = square.argmin(axis=1)
            distance = np.sqrt(((x - pivots[cell]) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(distance)], ["vec_id", "v", "cell", "distance"])

    placed = tables.store(data.mapInArrow(assign, "vec_id long, v binary, cell long, distance double"))
    # The nearest vector of each of a few random parts of a cell: that many different vectors near its pivot.
    parts = F.pmod(F.xxhash64("vec_id"), F.lit(4 * (k + 1)))
    summary = (
        placed.groupBy("cell", parts.alias("part"))
        .agg(F.count("*").alias("n"), F.max("distance").alias("radius"), F.min("distance").alias("near"))
        .toPandas()
    )
    counts = summary.groupby("cell")["n"].sum()
    blocks = -(-counts // BLOCK_SIZE)
    cell_ids, radius = counts.index.to_numpy(), summary.groupby("cell")["radius"].max().to_numpy()
    near_cell, near = summary["cell"].to_numpy(), summary["near"].to_numpy()
    block_count = blocks.to_numpy()

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, block, source = [], [], []
            for i, q in enumerate(as_matrix(batch.column(1).to_pylist(), width).astype(np.float64)):
                length, at_pivot = np.sqrt(q @ q), pivots @ q
                slack = 1e-9 * (1 + length * (np.abs(pivots).max(initial=0) * width + radius.max(initial=0)))
                sure = np.sort(at_pivot[near_cell] - length * near)[::-1]  # one of them may be the query itself
                reach = sure[k] if len(sure) > k else -np.inf
                for c in np.flatnonzero(at_pivot[cell_ids] + length * radius >= reach - slack):
                    cell += [cell_ids[c]] * block_count[c]
                    block += range(block_count[c])
                    source += [i] * block_count[c]
            at = pa.array(source, pa.int64())
            columns = [pa.array(cell, pa.int64()), pa.array(block, pa.int64()), batch.column(0).take(at), batch.column(1).take(at)]
            yield pa.RecordBatch.from_arrays(columns, ["cell", "block", "vec_id", "v"])

    def solve(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        there = there.sort_values("vec_id")
        ids, own = there["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        x, q, found = as_matrix(list(there["v"]), width), as_matrix(list(asked["v"]), width), []
        for low in range(0, len(q) if len(x) else 0, 256):
            score = products(q[low : low + 256], x)
            for query, row in zip(own[low : low + 256], score):
                least = np.partition(row, -k - 1)[-k - 1] if len(row) > k + 1 else row.min()
                at = np.flatnonzero(row >= least)  # ties included, in the order of vec_id
                at = at[ids[at] != query]
                at = at[np.argsort(-row[at], kind="stable")][:k]
                found.append((np.full(len(at), query), ids[at], row[at]))
        columns = zip(*found) if found else ([np.empty(0, np.int64)],) * 3
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, columns))))

    asked = one_row_per_id(tables.store(scaled(queries)))
    sent = tables.store(asked.mapInArrow(route, "cell long, block long, vec_id long, v binary"))
    reached = dict(sent.where("block = 0").groupBy("cell").count().collect())
    per_cell = spark.createDataFrame(
        [(int(c), int(b), -(-reached[c] // QUERY_BLOCK)) for c, b in blocks.items() if c in reached], "cell long, blocks long, parts long"
    )
    hashed = F.xxhash64("vec_id")
    there = (
        placed.join(F.broadcast(per_cell), "cell")  # at most MAX_CELLS rows; cells that no query reaches stay out
        .withColumn("block", F.pmod(hashed, F.col("blocks")))
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    )
    sent = sent.join(F.broadcast(per_cell), "cell").withColumn("part", F.pmod(hashed, F.col("parts")))
    keys = ["cell", "block", "part"]
    best = (
        sent.groupBy(*keys)
        .cogroup(there.select(*keys, "vec_id", "v").groupBy(*keys))
        .applyInPandas(solve, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
