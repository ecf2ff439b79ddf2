"""Byte-level BPE encoding and decoding, joined up a tree of text halves.

Encoded halves form a monoid: neighbours join by encoding anew a window around
their seam, and all tokens outside it stay. A window is wide enough when the
tokens beyond it cannot change, which is so in two cases:

* Its edge lies behind a letter or digit whose run ends there. Whatever comes
  before, the split pattern ends a match at such a place, and matches depend
  only on what follows their start.
* The seam lies far inside one match, such as a long run of letters, and the
  tokens on both sides of the edge, encoded together, come out unchanged. A
  sequence in which all neighbours do so is the encoding of its bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.packing import SPLIT_PATTERN

#: Characters of a text part that is encoded in one go, and ids that are decoded in one go.
LEAF = 1024
#: Characters on each side of a seam that are looked at first.
WINDOW = 32
#: Ids sent on at a time.
IDS_PER_BATCH = 2_000_000

_SURE_END = regex.compile(r"(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})")
_ONE_RUN = regex.compile(r"\p{L}+|\p{N}+|\s+|[^\s\p{L}\p{N}]+")


class ByteBpe:
    """The tokens of a rank file: one base64-coded token and its rank on each line."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, file))}
        self.leaves = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.token = {rank: token for token, rank in ranks.items()}

    def encode(self, text: str) -> list[int]:
        """The ids of ``text``; special tokens' names are ordinary text."""
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= LEAF:
            return self.leaves.encode_ordinary(text[start:end])
        seam = (start + end) // 2
        return self._join(text, start, seam, end, self._encode(text, start, seam), self._encode(text, seam, end))

    def _join(self, text: str, start: int, seam: int, end: int, left: list[int], right: list[int]) -> list[int]:
        width = WINDOW
        while True:
            low, high = max(start, seam - width), min(end, seam + width)
            before = [m.start() for m in _SURE_END.finditer(text[low:seam])]
            after = _SURE_END.search(text[seam:high])
            first = low + before[-1] if before else start if low == start else None
            last = seam + after.start() if after else end if high == end else None
            if first is not None and last is not None:
                kept = len(left) - self._count(reversed(left), text[first:seam])
                passed = self._count(right, text[seam:last])
                return left[:kept] + self.leaves.encode_ordinary(text[first:last]) + right[passed:]
            if _ONE_RUN.fullmatch(text, low, high):
                joined = self._join_inside(left, right, width // 2)
                if joined is not None:
                    return joined
            width *= 4

    def _count(self, ids: Iterator[int], text: str) -> int:
        """How many of ``ids`` make up ``text``."""
        left_over, n = len(text.encode()), 0
        for token in ids:
            if left_over <= 0:
                break
            left_over -= len(self.token[token])
            n += 1
        return n

    def _join_inside(self, left: list[int], right: list[int], reach: int) -> list[int] | None:
        """Join within one match, looking at no more than ``reach`` bytes on each side; None if that is too few."""
        size = 1
        while True:
            before, after = left[-size - 1 :], right[: size + 1]
            if max(sum(len(self.token[t]) for t in part) for part in (before, after)) > reach:
                return None
            outer = left[-size - 1 : -size], right[size : size + 1]
            middle = self._merge(left[-size:] + right[:size])
            if all(len(pair) < 2 or self._merge(pair) == pair for pair in (outer[0] + middle[:1], middle[-1:] + outer[1])):
                return left[:-size] + middle + right[size:]
            size *= 2

    def _merge(self, ids: list[int]) -> list[int]:
        return self.leaves._encode_single_piece(self.decode(ids))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of ``ids``, joined up a tree of halves."""
        if len(ids) <= LEAF:
            return b"".join([self.token[i] for i in ids])
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs``.

    Null and empty texts have no ids. Bytes that are not valid UTF-8 count as
    the replacement character. Repeated rows are encoded each. The rank file
    must be readable on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(ranks_path)
        for batch in batches:
            rows, held, sent = [], 0, 0
            for i, text in enumerate(batch.column(1)):
                rows.append(np.array(bpe.encode((text.as_py() or b"").decode(errors="replace")), np.int32))
                held += len(rows[-1])
                if held >= IDS_PER_BATCH or i == len(batch) - 1:
                    ends = np.cumsum([0, *map(len, rows)])
                    ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(rows)))
                    yield pa.RecordBatch.from_arrays([batch.column(0)[sent : i + 1], ids], ["doc_id", "ids"])
                    rows, held, sent = [], 0, i + 1

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``(doc_id, ids, decoded)``: the bytes that each row's ids stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(ranks_path)
        for batch in batches:
            texts = [bpe.decode(ids.values.tolist() if ids.is_valid else []) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")
