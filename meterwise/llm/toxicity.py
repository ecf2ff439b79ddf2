"""Toxicity by logistic regression on hashed word groups, trained with FTRL-proximal.

Features are the presence of single words, neighbouring word pairs and pairs
with one word between them, hashed into a fixed number of slots. Each slot has
its own learning rate, and the L1 term keeps all but the telling slots at
zero, so the trained weights are few and cheap to send to every task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents used for training, the first in the order of a hash of their id.
MAX_TRAINING_ROWS = 12_000
SLOTS = 2**22
EPOCHS = 8
#: Toxic documents are the rarer class, so an error on one counts as several.
TOXIC_WEIGHT = 2.0
FLAG_FROM = 0.7

_TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256)
)


def word_slots(text: bytes | None) -> np.ndarray:
    """The distinct feature slots of one UTF-8 text; slot 0 stands in every text."""
    words = (text or b"").translate(_TO_WORDS).split()
    one = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    left, right = one * np.uint64(0x9E3779B97F4A7C15), one * np.uint64(0xC2B2AE3D27D4EB4F)
    near, skip = left[:-1] ^ right[1:], (left[:-2] ^ right[2:]) + np.uint64(1)
    mixed = np.concatenate((left, near * np.uint64(0xFF51AFD7ED558CCD), skip * np.uint64(0xFF51AFD7ED558CCD)))
    return np.unique(np.append((mixed >> np.uint64(42)).astype(np.int32), np.int32(0)))


class FtrlProximal:
    """Online logistic regression with per-slot learning rates and L1 sparsity."""

    def __init__(self, slots: int = SLOTS, alpha: float = 3.0, beta: float = 1.0, l1: float = 10.0, l2: float = 0.0) -> None:
        self.z, self.n = np.zeros(slots), np.zeros(slots)
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2

    def weights(self, at: np.ndarray) -> np.ndarray:
        z = self.z[at]
        shrunk = np.sign(z) * self.l1 - z
        return np.where(np.abs(z) > self.l1, shrunk / ((self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2), 0.0)

    def learn(self, at: np.ndarray, label: int) -> None:
        w = self.weights(at)
        g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        g *= TOXIC_WEIGHT if label else 1.0
        n = self.n[at]
        self.z[at] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + g * g


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Slots and weights learned from the texts that ``labels`` (doc_id, toxic 0/1) marks.

    Online learning takes one example after another, so one task holds the
    training texts: at most ``max_rows`` of them, in hash order. Null labels
    are left out. Without any label, no slot has a weight.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            order, toxic, texts = (batch.column(i) for i in range(3))
            rows += [(o.as_py(), y.as_py(), word_slots(t.as_py())) for o, y, t in zip(order, toxic, texts)]
        rows.sort(key=lambda r: (r[0], r[1], len(r[2])))
        model = FtrlProximal()
        for _ in range(EPOCHS):
            for _, label, at in rows:
                model.learn(at, label)
        slots = np.flatnonzero(np.abs(model.z) > model.l1)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(model.weights(slots))], ["slot", "weight"])

    order = F.xxhash64("doc_id")
    chosen = (
        labels.where("toxic is not null and doc_id is not null")
        .select("doc_id", order.alias("position"), F.col("toxic").cast("int").alias("toxic"))
        .orderBy("position", "doc_id", "toxic")
        .limit(max_rows)
    )
    found = (
        docs.select("doc_id", F.col("text").cast("binary").alias("text"))
        .join(F.broadcast(chosen), "doc_id")
        .select("position", "toxic", "text")
        .repartition(1)
        .mapInArrow(run, "slot long, weight double")
        .toPandas()
    )
    return found["slot"].to_numpy(np.int64), found["weight"].to_numpy(np.float64)


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``(doc_id, score)`` for every row; the score is the probability of toxic text.

    Null and empty texts get the score of a text without words. Repeated rows
    get equal scores.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = np.zeros(SLOTS)
        weight[model[0]] = model[1]
        for batch in batches:
            total = np.array([weight[word_slots(t.as_py())].sum() for t in batch.column(1)])
            score = pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), score], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, score double")
