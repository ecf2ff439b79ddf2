"""Ranked search of documents by the words of query texts.

Documents are indexed in shards, each with the postings of the query words in
it. A search of a shard is a hybrid. Words with short lists are taken term at a
time: their scores are summed up in one accumulator per document. The
accumulators then count as one more list, with a known largest value, and meet
the long lists document by document. Documents are visited in blocks, the most
promising first. Once the largest scores of all lists in the next block cannot
reach the best results so far, all other blocks are skipped.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.llm.licences import words_of
from meterwise.llm.stages import StageTables

#: Query texts whose words are indexed and searched at a time.
ITEM_BLOCK = 4096
SHARD_DOCS = 4096
#: Lists that hold under one in this many of a shard's documents are short.
SHORT_LIST = 16
#: Documents in a block, and blocks visited before the bar is raised for the first time.
DOC_BLOCK = 64
FIRST_BLOCKS = 4

_SHARD = (
    "doc_id array<long>, n_terms array<long>, terms array<int>, sizes array<int>, place array<int>, times array<int>"
)


def index_documents(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """One row per shard of documents with a word: their ids and sizes, and each vocabulary word's postings.

    ``sizes`` counts the postings of each of ``terms``; ``place`` is a document's
    place in ``doc_id`` and ``times`` how often the word stands in it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        lengths: list[int] = []
        postings: list[np.ndarray] = []  # (term, place, times)

        def shard() -> pa.RecordBatch:
            term, place, times = np.concatenate(postings, axis=1) if postings else np.empty((3, 0), np.int32)
            order = np.argsort(term, kind="stable")
            terms, sizes = np.unique(term, return_counts=True)
            columns = [np.array(ids, np.int64), np.array(lengths, np.int64), terms, sizes.astype(np.int32), place[order], times[order]]
            ids.clear(), lengths.clear(), postings.clear()
            return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(c)], pa.array(c)) for c in columns], [p.split()[0] for p in _SHARD.split(", ")])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = words_of(text.as_py())
                if not words:
                    continue
                found = [(vocabulary[w], len(ids), n) for w, n in Counter(words).items() if w in vocabulary]
                if found:
                    postings.append(np.array(found, np.int32).T)
                ids.append(doc_id)
                lengths.append(len(words))
                if len(ids) == SHARD_DOCS:
                    yield shard()
        if ids:
            yield shard()

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(run, _SHARD)


class Shard:
    """A shard's postings with their scores, and the largest score of each long list in each block of documents."""

    def __init__(self, row: dict[str, np.ndarray], n_docs: int, n_words: int, weight: np.ndarray) -> None:
        self.doc_id = row["doc_id"]
        mass = 75 + np.array([25 * n * n_docs // n_words for n in row["n_terms"].tolist()], np.int64)
        times, self.place = row["times"].astype(np.int64), row["place"]
        score = (1_000_000_000 * times) // (1000 * times + 12 * mass[self.place])
        ends = np.cumsum(row["sizes"], dtype=np.int64)
        self.lists = {t: slice(end - n, end) for t, n, end in zip(row["terms"].tolist(), row["sizes"].tolist(), ends.tolist())}
        self.score = score * np.repeat(weight[row["terms"]], row["sizes"])
        self.blocks = -(-len(self.doc_id) // DOC_BLOCK)
        self.long: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _spread(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """A long list as one score per document, in rows of blocks, with each block's largest."""
        if term not in self.long:
            dense = np.zeros(self.blocks * DOC_BLOCK, np.int64)
            dense[self.place[self.lists[term]]] = self.score[self.lists[term]]
            dense = dense.reshape(self.blocks, DOC_BLOCK)
            self.long[term] = dense, dense.max(axis=1)
        return self.long[term]

    def search(self, item: dict[int, int], k: int, bar: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of documents that score at least ``bar``, among them the ``k`` best."""
        summed = np.zeros(self.blocks * DOC_BLOCK, np.int64)
        long = []
        for term, repeats in item.items():
            span = self.lists.get(term)
            if span is None:
                continue
            if (span.stop - span.start) * SHORT_LIST < len(self.doc_id):
                summed[self.place[span]] += repeats * self.score[span]
            else:
                long.append((*self._spread(term), repeats))
        summed = summed.reshape(self.blocks, DOC_BLOCK)
        bound = summed.max(axis=1) + sum(repeats * largest for _, largest, repeats in long)
        order = np.argsort(-bound, kind="stable")
        scores, places, done, step = np.empty(0, np.int64), np.empty(0, np.int64), 0, FIRST_BLOCKS
        while done < self.blocks and bound[order[done]] >= bar:
            visited = order[done : done + step]
            visited = visited[bound[visited] >= bar]
            total = summed[visited] + sum(repeats * dense[visited] for dense, _, repeats in long)
            row, column = np.nonzero(total >= bar)
            scores = np.concatenate((scores, total[row, column]))
            places = np.concatenate((places, visited[row] * DOC_BLOCK + column))
            if len(scores) > k:
                bar = max(bar, int(np.partition(scores, -k)[-k]))
                scores, places = scores[scores >= bar], places[scores >= bar]
            done, step = done + step, 2 * step
        return scores, self.doc_id[places]


def _search_block(docs: DataFrame, tables: StageTables, items: dict[int | None, Counter[bytes]], k: int) -> DataFrame:
    """``(item_id, doc_id, score)``: each task's best documents for each item."""
    vocabulary = {word: i for i, word in enumerate(sorted(set().union(*items.values())))}
    index = tables.store(index_documents(docs, vocabulary))
    size = index.agg(
        F.sum(F.size("doc_id")).alias("docs"), F.sum(F.aggregate("n_terms", F.lit(0).cast("long"), lambda a, b: a + b)).alias("words")
    ).first()
    held = np.zeros(len(vocabulary), np.int64)
    pairs = index.select(F.explode(F.arrays_zip("terms", "sizes")).alias("t"))
    for row in pairs.groupBy("t.terms").agg(F.sum("t.sizes").alias("n")).toPandas().itertuples(index=False):
        held[row.terms] = row.n
    n_docs, n_words = size.docs or 0, size.words or 0
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    asked = [(item_id, {vocabulary[w]: n for w, n in words.items()}) for item_id, words in items.items()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(asked)
        for batch in batches:
            for i in range(len(batch)):
                row = {name: column[i].values.to_numpy() for name, column in zip(batch.schema.names, batch.columns)}
                shard = Shard(row, n_docs, n_words, weight)
                for at, (_, item) in enumerate(asked):
                    scores, ids = best[at]
                    more = shard.search(item, k, int(scores[-1]) if len(scores) == k else 1)
                    scores, ids = np.concatenate((scores, more[0])), np.concatenate((ids, more[1]))
                    order = np.lexsort((ids, -scores))[:k]
                    best[at] = scores[order], ids[order]
        owner = [asked[at][0] for at, (scores, _) in enumerate(best) for _ in scores]
        scores, ids = (np.concatenate([b[i] for b in best]) if best else np.empty(0, np.int64) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(owner, pa.int64()), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])

    return index.mapInArrow(run, "item_id long, doc_id long, score long")


def rank_documents(items: DataFrame, docs: DataFrame, k: int = 20) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` documents that match each item's words best.

    Words are runs of letters, digits and all characters outside ASCII, with
    A-Z lower-cased. A word weighs ``floor(1000 ln((2N + 2) / (2 df + 1)))``, with
    ``N`` documents that have a word and ``df`` that have this one. Each time an
    item names it, a document that holds it ``tf`` times scores its weight times
    ``10^9 tf div (1000 tf + 12 m)``, where ``m`` is 75 and 25 times the document's
    length over the mean one, rounded down. Only scores above 0 count; equal ones
    go by ``doc_id``.

    Items without words get no rows, and texts that share an ``item_id`` are one
    item, repeated ones once. Documents without words, and rows without a
    ``doc_id``, take no part; rows that repeat are documents of their own.
    """
    spark = docs.sparkSession
    tables = StageTables(spark, "ranked-search")
    asked = items.where("text is not null").select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text")).distinct()
    blocks = max(1, -(-asked.count() // ITEM_BLOCK))
    found = []
    for block in range(blocks):
        words: dict[int | None, Counter[bytes]] = {}
        for row in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator():
            words.setdefault(row.item_id, Counter()).update(words_of(bytes(row.text)))
        found.append(tables.store(_search_block(docs, tables, words, k)))
    merged = found[0]
    for more in found[1:]:
        merged = merged.unionByName(more)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
