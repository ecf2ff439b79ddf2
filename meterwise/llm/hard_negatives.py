"""Hard negatives: vectors of another label that lie nearly as close to an anchor as its positives.

Anchors are clustered by direction. A vector's angle to a cluster's centre,
less the cluster's width, bounds its inner product with every member. Each
block of vectors is sorted by that bound once per cluster, and all members walk
the one list. A member stops when the bound of what follows, times its own
length, cannot reach what it still looks for.

Positives and negatives are found by the same walk. What is looked for is a
slot: the first few vectors of the same or of another label with a score
between two limits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.llm.nearest import as_matrix, one_row_per_id, products, scaled
from meterwise.llm.stages import StageTables

#: Anchors that every task gets at a time; the table is read twice for each such block.
ANCHOR_BLOCK = 16_384
#: Anchors aimed at in a cluster, and vectors that its members look at between two looks at the bound.
CLUSTER_SIZE = 64
STEP = 512
LARGEST = 2**62


@dataclass
class Slots:
    """What anchors look for: row numbers of anchors, and the limits of the scores that count."""

    anchor: np.ndarray
    same_label: bool
    least: np.ndarray
    most: np.ndarray


class Clusters:
    """Anchors with their ids and labels, dealt to clusters of similar direction."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray) -> None:
        self.ids, self.labels, self.x = ids, labels, x
        self.length = np.sqrt((x.astype(np.float64) ** 2).sum(axis=1))
        unit = x / np.maximum(self.length, 1e-300)[:, None]
        centres = unit[::CLUSTER_SIZE] if len(unit) else np.zeros((1, x.shape[1]))
        for _ in range(4):
            nearest = (unit @ centres.T).argmax(axis=1)
            sums = np.zeros_like(centres)
            np.add.at(sums, nearest, unit)
            length = np.linalg.norm(sums, axis=1, keepdims=True)
            centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
        cosine = unit @ centres.T
        nearest = cosine.argmax(axis=1)
        away = np.arccos(np.clip(cosine[np.arange(len(unit)), nearest], -1, 1))
        self.centres = centres
        self.members = [np.flatnonzero(nearest == c) for c in range(len(centres))]
        self.width = np.array([away[m].max(initial=0) for m in self.members])


def walk(clusters: Clusters, slots: Slots, k: int, batches: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, ...]:
    """``(slot, id, score)``: the first ``k`` vectors for each slot among batches of ``(ids, labels, vectors)``."""
    none = np.empty(0, np.int64)
    found = [(none, none, none) for _ in clusters.members]
    bar = np.append(slots.least, LARGEST)  # scores below it are of no more use; the last entry fills up rows of ``own``
    start = np.searchsorted(slots.anchor, np.arange(len(clusters.ids) + 1))
    own = start[:-1, None] + np.arange(np.diff(start).max(initial=0))
    own = np.where(own < start[1:, None], own, len(slots.least))
    for ids, labels, x in batches:
        length = np.sqrt((x.astype(np.float64) ** 2).sum(axis=1))
        angle = np.arccos(np.clip((x @ clusters.centres.T) / np.maximum(length, 1e-300)[:, None], -1, 1))
        for c, active in enumerate(clusters.members):
            # A little is added to the bound, as angles are rounded.
            bound = length * (np.cos(np.maximum(angle[:, c] - clusters.width[c], 0)) + 1e-7)
            order = np.argsort(-bound, kind="stable")
            for low in range(0, len(order), STEP):
                needed = bar[own[active]].min(axis=1, initial=LARGEST)
                going = clusters.length[active] * bound[order[low]] >= needed
                active, needed = active[going], needed[going]
                if not len(active):
                    break
                near = order[low : low + STEP]
                score = products(clusters.x[active], x[near])
                fits = (score >= needed[:, None]) & ((labels[near] == clusters.labels[active, None]) == slots.same_label)
                who, what = np.nonzero(fits & (ids[near] != clusters.ids[active, None]))
                slot, score, what = own[active[who]], score[who, what][:, None], near[what]
                pair, column = np.nonzero((score >= bar[slot]) & (score <= np.append(slots.most, -LARGEST)[slot]))
                if len(pair):
                    more = slot[pair, column], ids[what[pair]], score[pair, 0]
                    found[c] = _first(k, *map(np.concatenate, zip(found[c], more)))
                    last = found[c][0]
                    full = np.flatnonzero(last[k - 1 :] == last[: max(len(last) - k + 1, 0)])  # where a slot's k vectors begin
                    bar[last[full]] = found[c][2][full + k - 1]
    return tuple(map(np.concatenate, zip(*found))) if found else (none, none, none)


def _first(k: int, slot: np.ndarray, ids: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of each slot, the ``k`` highest scores; equal ones by id."""
    order = np.lexsort((ids, -score, slot))
    slot = slot[order]
    kept = np.arange(len(slot)) - np.searchsorted(slot, slot) < k
    return slot[kept], ids[order][kept], score[order][kept]


def _search(data: DataFrame, clusters: Clusters, slots: Slots, k: int) -> DataFrame:
    """``(slot, rank, vec_id, score)``: the first ``k`` vectors of the whole table for each slot."""
    width = clusters.x.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = ((b.column(0).to_numpy(), b.column(1).to_numpy(), as_matrix(b.column(2).to_pylist(), width)) for b in batches if len(b))
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in walk(clusters, slots, k, blocks)], ["slot", "vec_id", "score"])

    order = Window.partitionBy("slot").orderBy(F.desc("score"), "vec_id")
    best = data.mapInArrow(run, "slot long, vec_id long, score long").withColumn("rank", F.row_number().over(order))
    return best.where(F.col("rank") <= k).select("slot", "rank", "vec_id", "score")


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 5, least_percent: int = 80
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    A score is the inner product with the anchor of components taken as
    ``floor(256 x)``; higher ones come first, equal ones by ``vec_id``. An
    anchor's positives are its first ``n_positives`` other vectors of the same
    label, and for each of them the first ``n_negatives`` vectors of another
    label are returned that score from ``least_percent`` percent of the positive
    up to as much as it; all, if there are fewer.

    ``is_anchor`` picks the anchors by columns of ``vectors``, which has
    ``vec_id``, ``label`` and ``embedding``. Rows with a null label or id, or
    with a vector that is null, empty or holds null or non-finite components,
    take no part. Missing components of shorter vectors count as zero. Rows that
    share a ``vec_id`` count once.
    """
    tables = StageTables(vectors.sparkSession, "hard-negatives")
    marked = vectors.where("label is not null").select("vec_id", F.col("label").cast("long").alias("label"), "embedding", is_anchor.alias("anchor"))
    data = one_row_per_id(tables.store(scaled(marked, "label", "anchor")))
    anchors = data.where("anchor")
    size = anchors.agg(F.count("*").alias("n")).first().n
    width = (data.agg(F.max(F.length("v"))).first()[0] or 8) // 8
    blocks, results = max(1, -(-size // ANCHOR_BLOCK)), []
    for block in range(blocks):
        part = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).select("vec_id", "label", "v").toPandas()
        part = part.sort_values("vec_id", ignore_index=True)
        ids = part["vec_id"].to_numpy(np.int64)
        clusters = Clusters(ids, part["label"].to_numpy(np.int64), as_matrix(list(part["v"]), width))
        rows = data.select("vec_id", "label", "v")
        anything = Slots(np.arange(len(ids)), True, np.full(len(ids), -LARGEST), np.full(len(ids), LARGEST))
        positives = _search(rows, clusters, anything, n_positives).toPandas().sort_values(["slot", "rank"], ignore_index=True)
        owner, score = positives["slot"].to_numpy(np.int64), positives["score"].to_numpy(np.int64)
        least = -(-least_percent * score // 100)
        wanted = Slots(owner, False, np.where(score < 0, LARGEST, least), score)  # below 0 the limits leave nothing
        pairs = zip(range(len(owner)), ids[owner].tolist(), positives["vec_id"].tolist(), score.tolist())
        named = vectors.sparkSession.createDataFrame(list(pairs), "slot long, anchor_id long, positive_id long, positive_score long")
        found = _search(rows, clusters, wanted, n_negatives).join(F.broadcast(named), "slot")  # at most ANCHOR_BLOCK * n_positives rows
        found = found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        results.append(found)
    return reduce(DataFrame.unionByName, results)
