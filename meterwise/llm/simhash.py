"""Near-duplicate documents by SimHash fingerprints and a vantage-point tree.

A document's fingerprint has 64 bits. Bit ``i`` is set when more than half of
the hashes of its word shingles have it set, so texts that share most shingles
get fingerprints that differ in few bits.

Fingerprints within ``max_bits`` of each other are found by a vantage-point
tree over Hamming distance. A tree node holds a pivot and a radius: distances
up to the radius go to the inner branch, the others to the outer one. Two
fingerprints within ``max_bits`` have distances to the pivot that differ by no
more than that (the triangle inequality). So when the radius parts them, the
outer one lies within ``max_bits`` of it, and copying that boundary ring into
the inner branch too keeps every pair together in some leaf. The top of the
tree deals fingerprints to shards; each shard grows its own subtree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.llm.stages import StageTables, connected_components, merge_links

HASH_SEED = 42
#: Distinct fingerprints aimed at in a shard of the tree.
SHARD_SIZE = 2048
#: The tree that every task gets has at most this many leaves, about 2 MB.
MAX_SHARDS = 65_536
#: Fingerprints per leaf used to choose pivots and radii. They shape the tree only, never its results.
SAMPLE_PER_SHARD = 32
LEAF_SIZE = 128


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The fingerprint of one UTF-8 text as an unsigned integer; 0 if it has no word."""
    words = (text or b"").lower().split()  # for bytes: A-Z, and the ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    digest = xxhash.xxh64_intdigest
    last = ends[min(shingle_words, len(words)) - 1 :].tolist()
    hashes = np.array([digest(joined[i:j], HASH_SEED) for i, j in zip(starts, last)], dtype="<u8")
    bits = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 65_536):
        block = hashes[part : part + 65_536].view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<u8")[0])


def _text_key() -> Column:
    """Tells texts that share a ``doc_id`` apart."""
    return F.xxhash64("text")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, text_key, fp)`` for every row of ``docs``; ``fp`` holds the 64 bits as a long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t.as_py(), shingle_words) for t in batch.column(2)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found.view(np.int64))], ["doc_id", "text_key", "fp"])

    texts = docs.select(F.col("doc_id").cast("long"), _text_key(), F.col("text").cast("binary"))
    return texts.mapInArrow(run, "doc_id long, text_key long, fp long")


def _choose_split(points: np.ndarray, max_bits: int) -> tuple[np.uint64, int] | None:
    """Pivot and radius that give the smallest larger branch, boundary copies counted; None if no split helps."""
    best = None
    for pivot in points[np.linspace(0, len(points) - 1, 6).astype(int)]:
        at = np.bincount(np.bitwise_count(points ^ pivot), minlength=65 + max_bits)
        upto = np.cumsum(at)
        larger = np.maximum(upto[max_bits:], len(points) - upto[: len(upto) - max_bits])
        radius = int(np.argmin(larger))
        if best is None or larger[radius] < best[0]:
            best = int(larger[radius]), pivot, radius
    return None if best is None or best[0] > 0.9 * len(points) else best[1:]


class VantageTree:
    """The top levels: arrays of pivots, radii and children, small enough to ship with each task."""

    def __init__(self, sample: np.ndarray, shards: int, max_bits: int) -> None:
        self.max_bits = max_bits
        nodes: list[list[int]] = []
        self._grow(sample, max(1, len(sample) // max(1, shards)), nodes)
        pivot, radius, inner, outer = zip(*nodes)
        self.pivot = np.array(pivot, dtype=np.uint64)
        self.radius, self.inner, self.outer = (np.array(x, dtype=np.int64) for x in (radius, inner, outer))

    def _grow(self, points: np.ndarray, leaf: int, nodes: list[list[int]]) -> int:
        at = len(nodes)
        nodes.append([0, -1, -1, -1])
        split = _choose_split(points, self.max_bits) if len(points) > leaf else None
        if split:
            pivot, radius = split
            distance = np.bitwise_count(points ^ pivot)
            inner = self._grow(points[distance <= radius], leaf, nodes)
            outer = self._grow(points[distance > radius], leaf, nodes)
            nodes[at] = [int(pivot), radius, inner, outer]
        return at

    def shards_of(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every (shard, fingerprint) that ``points`` belong to, boundary copies included."""
        at, done = np.zeros(len(points), dtype=np.int64), []
        while len(points):
            leaf = self.inner[at] < 0
            done.append((at[leaf], points[leaf]))
            at, points = at[~leaf], points[~leaf]
            distance = np.bitwise_count(points ^ self.pivot[at]).astype(np.int64)
            within, ring = distance <= self.radius[at], distance <= self.radius[at] + self.max_bits
            at = np.concatenate((self.inner[at[ring]], self.outer[at[~within]]))
            points = np.concatenate((points[ring], points[~within]))
        return np.concatenate([x for x, _ in done]), np.concatenate([x for _, x in done])


def links_within(points: np.ndarray, max_bits: int) -> np.ndarray:
    """Pairs that join up all fingerprints of a shard that lie within ``max_bits``, directly or in steps.

    A leaf of the subtree gives one link per member, to the first member of its
    group, so a dense group costs as many links as it has members.
    """
    found, todo = [], [np.unique(points)]
    while todo:
        part = todo.pop()
        split = _choose_split(part, max_bits) if len(part) > LEAF_SIZE else None
        if split:
            distance = np.bitwise_count(part ^ split[0])
            todo += [part[distance <= split[1] + max_bits], part[distance > split[1]]]
            continue
        label = np.arange(len(part))
        for low in range(0, len(part), 512):  # a leaf that no pivot splits can be larger
            rows = np.arange(low, min(low + 512, len(part)))
            i, j = np.nonzero(np.bitwise_count(part[rows, None] ^ part[None, :]) <= max_bits)
            i = rows[i]
            keep = i < j
            label = merge_links(label, i[keep], j[keep])
        moved = np.flatnonzero(label != np.arange(len(part)))
        found.append(np.stack((part[label[moved]], part[moved]), axis=1))
    return np.concatenate(found) if found else np.empty((0, 2), dtype=np.uint64)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, text_key, fp, component_id)``: fingerprints, and groups linked by near-equal ones.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest ``doc_id`` reachable by links.
    Null, empty and word-free texts have fingerprint 0 and are linked like any
    other. Rows with a null ``doc_id`` are fingerprinted and link others, but
    never name a group. Repeated rows stay repeated; ``text_key``, a hash of the
    text, tells rows of one ``doc_id`` apart. No table row gives an empty
    result. Only ``doc_id`` and ``text`` are read.
    """
    tables = StageTables(docs.sparkSession, "simhash")
    marked = tables.store(fingerprints(docs, shingle_words))
    distinct = tables.store(marked.groupBy("fp").agg(F.min("doc_id").alias("first_doc")))
    shards = min(MAX_SHARDS, -(-distinct.count() // SHARD_SIZE))
    every = max(1, distinct.count() // max(1, shards * SAMPLE_PER_SHARD))
    sample = distinct.where(F.pmod(F.xxhash64("fp"), F.lit(every)) == 0).select("fp").toPandas()["fp"]
    tree = VantageTree(np.sort(sample.to_numpy(dtype=np.int64).view(np.uint64)), shards, max_bits)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard, point = tree.shards_of(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(point.view(np.int64))], ["shard", "fp"])

    def search(part: pd.DataFrame) -> pd.DataFrame:
        links = links_within(part["fp"].to_numpy(dtype=np.int64).view(np.uint64), max_bits).view(np.int64)
        return pd.DataFrame({"a": links[:, 0], "b": links[:, 1]})

    links = distinct.select("fp").mapInArrow(deal, "shard long, fp long").groupBy("shard").applyInPandas(search, "a long, b long")
    roots = connected_components(links, tables)
    grouped = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_doc", F.coalesce("root", "fp").alias("root")
    )
    smallest = grouped.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    named = tables.store(grouped.join(smallest, "root").select("fp", "component_id"))
    return marked.join(named, "fp").select("doc_id", "text_key", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the smallest ``doc_id``.

    All columns stay. Rows with a null ``doc_id`` stay, as they cannot be told
    apart. Rows that share a ``doc_id`` but not a text are judged by themselves;
    those that repeat a kept document stay with it.
    """
    named = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("copy_id"), _text_key().alias("copy_key"))
    rows = StageTables(docs.sparkSession, "simhash").deal(named, "copy_id", "copy_key")
    found = near_duplicates(rows.select("row.doc_id", "row.text"), shingle_words, max_bits).where("doc_id <> component_id")
    copies = found.select(F.col("doc_id").alias("copy_id"), F.col("text_key").alias("copy_key")).distinct()
    return rows.join(copies, ["copy_id", "copy_key"], "left_anti").select("row.*")
