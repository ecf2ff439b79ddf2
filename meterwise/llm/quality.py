"""Document quality by boosted trees over text statistics.

The statistics describe form, not meaning: lengths, shares of letters, digits,
capitals and symbols, and how much words and lines repeat. The model is
trained on a bounded sample of labelled documents and scores whole texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm import boosting

#: Labelled documents used for training, the first in the order of a hash of their id.
MAX_TRAINING_ROWS = 20_000
ACCEPT_FROM = 0.7
STATISTICS = 19

_CLASS = np.full(256, 5)  # other symbols
_CLASS[list(b" \t\n\r\x0b\x0c")] = 0
_CLASS[ord("a") : ord("z") + 1] = 1
_CLASS[128:] = 1
_CLASS[ord("A") : ord("Z") + 1] = 2
_CLASS[ord("0") : ord("9") + 1] = 3
_CLASS[list(b".,;:'\"-()?")] = 4


def text_statistics(text: bytes | None) -> list[float]:
    """Numbers that describe the form of one UTF-8 text; all zero for a null or empty one."""
    text = text or b""
    words, lines = text.split(), [x for x in text.split(b"\n") if x.strip()]
    if not words:
        return [0.0] * STATISTICS
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    shares = np.bincount(_CLASS, counts, 6) / len(text)
    seen, pairs = Counter(words), set(zip(words, words[1:]))
    return [
        np.log1p(len(text)),
        np.log1p(len(words)),
        len(text) / len(words),
        *shares,
        counts[list(b"!*#$%&|<>{}@")].max() / len(words),
        counts[list(b".?!")].sum() / len(words),
        len(seen) / len(words),
        seen.most_common(1)[0][1] / len(words),
        (len(pairs) + 1) / len(words),
        len(set(lines)) / len(lines),
        np.log1p(len(lines)),
        len(words) / len(lines),
        sum(len(w) <= 3 for w in seen) / len(seen),
        max(map(len, seen)),
    ]


def _statistics(column: pa.Array) -> np.ndarray:
    return np.array([text_statistics(t.as_py()) for t in column], dtype=np.float64).reshape(len(column), STATISTICS)


def train_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> boosting.BoostedTrees:
    """Train on the texts of ``docs`` that ``labels`` (doc_id, quality 0/1) marks.

    At most ``max_rows`` labels are used. Null labels are left out; without any
    label, every text scores one half.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = pa.array([r.tobytes() for r in _statistics(batch.column(1))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), packed], ["quality", "row"])

    chosen = (
        labels.where("quality is not null and doc_id is not null")
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    found = (
        texts.join(F.broadcast(chosen), "doc_id")
        .select("quality", "text")
        .mapInArrow(describe, "quality int, row binary")
        .toPandas()
        .sort_values(["row", "quality"])  # the same model however the rows arrive
    )
    rows = np.frombuffer(b"".join(map(bytes, found["row"])), np.float64).reshape(len(found), STATISTICS)
    return boosting.train(rows, found["quality"].to_numpy(np.float64))


def score_quality(docs: DataFrame, model: boosting.BoostedTrees) -> DataFrame:
    """``(doc_id, score)`` for every row; the score is the probability of good quality.

    Null and empty texts are scored as texts without words. Repeated rows get
    equal scores.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                score = pa.array(model.probabilities(_statistics(batch.column(1))))
                yield pa.RecordBatch.from_arrays([batch.column(0), score], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, score double")


def keep_good_quality(docs: DataFrame, model: boosting.BoostedTrees, accept_from: float = ACCEPT_FROM) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores at least ``accept_from``."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                score = model.probabilities(_statistics(batch.column(at).cast(pa.binary())))
                yield batch.filter(pa.array(score >= accept_from))

    return docs.mapInArrow(run, docs.schema)
