"""Packing tokenized documents into training sequences of balanced cost.

Training on a sequence costs time for each token, and for attention within
each document piece time for each pair of its tokens. Long documents fill
whole sequences; the remaining pieces go, longest first, to the sequence that
is cheapest so far and has room. Pieces that fit nowhere are cut to fill the
gaps. Each task packs the documents it reads, so no text or token moves
between machines, and a rerun of a task gives the same sequences.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Tokens collected before they are packed; a task's memory is a few times as many 4-byte numbers.
TOKENS_PER_BLOCK = 4_000_000
#: Cost of a pair of tokens in attention, next to 1 for a token: both halves are equal at 4096 tokens.
PAIR_COST = 1 / 4096
#: How byte-level BPE splits a text before merging; part of the vocabulary's definition.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """Token ids of a byte-level BPE vocabulary file of the ``tokenizers`` library.

    Ordinary text goes through ``tiktoken``, which gives the same ids several
    times faster; texts that hold a special token's name go through
    ``tokenizers`` itself.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)
        self.special = [t["content"] for t in vocabulary["added_tokens"]]
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that the file writes as themselves
        letters = {chr(b): b for b in shown}
        letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(shown))}
        ranks = {
            bytes(letters[c] for c in token): rank
            for token, rank in vocabulary["model"]["vocab"].items()
            if token not in self.special
        }
        self.fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.plain = Tokenizer.from_file(path)

    def ids(self, text: str) -> list[int]:
        if any(name in text for name in self.special):
            return self.plain.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


def balance(lengths: np.ndarray, size: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` for documents of these token counts.

    Sequences hold ``size`` tokens, and all are full but the last ones: what is
    left over at the end gets sequences whose sizes are powers of two, which
    need no padding.
    """
    pieces: list[tuple[int, int, int, int, int]] = []
    sequence = 0
    for document in np.flatnonzero(lengths >= size).tolist():
        for start in range(0, int(lengths[document]) // size * size, size):
            pieces.append((document, start, size, sequence, 0))
            sequence += 1
    rest = lengths % size
    order = np.argsort(-rest, kind="stable")
    order = order[rest[order] > 0]
    total = int(rest.sum())
    room = np.full(total // size, size)
    tail = total % size
    room = np.append(room, [1 << b for b in range(tail.bit_length() - 1, -1, -1) if tail >> b & 1]).astype(np.int64)
    full, cost = room.copy(), np.zeros(len(room))
    homeless = []
    for document in order.tolist():
        n = int(rest[document])
        open_to = np.where(room >= n, cost, np.inf)
        best = int(open_to.argmin())
        if open_to[best] == np.inf:
            homeless.append(document)
            continue
        pieces.append((document, int(lengths[document]) - n, n, sequence + best, int(full[best] - room[best])))
        room[best] -= n
        cost[best] += n + PAIR_COST * n * n
    gaps = iter(np.flatnonzero(room).tolist())
    gap = next(gaps, None)
    for document in homeless:
        start = int(lengths[document] - rest[document])
        while start < lengths[document]:
            n = min(int(room[gap]), int(lengths[document]) - start)
            pieces.append((document, start, n, sequence + gap, int(full[gap] - room[gap])))
            room[gap] -= n
            start += n
            if not room[gap]:
                gap = next(gaps, None)
    return pieces


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, size: int = 2048) -> DataFrame:
    """Where every token of ``docs`` stands: one row per piece of a document.

    A document's tokens are its text's ids and then ``end_id``; null and empty
    texts have only that one. ``start`` counts the document's tokens before the
    piece, ``offset`` the sequence's. ``ids_crc32`` is the checksum of the ids as
    little-endian 32-bit numbers. ``sequence_id`` is unique over the whole
    result. Repeated rows are packed as documents of their own. The vocabulary
    file must be readable on every executor. ``size`` must be a power of two.
    """
    schema = (
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    )
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(tokenizer_path)
        first = TaskContext.get().partitionId() << 36
        doc_ids: list[int | None] = []
        tokens: list[np.ndarray] = []
        held = 0

        def packed() -> pa.RecordBatch:
            nonlocal first, held
            lengths = np.array([len(t) for t in tokens], dtype=np.int64)
            rows = [
                (doc_ids[d], start, n, zlib.crc32(tokens[d][start : start + n].tobytes()), len(tokens[d]), first + s, offset)
                for d, start, n, s, offset in balance(lengths, size)
            ]
            first = rows and max(r[5] for r in rows) + 1
            doc_ids.clear()
            tokens.clear()
            held = 0
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = tokenizer.ids(text.as_py() or "")
                ids.append(end_id)
                tokens.append(np.array(ids, dtype="<u4"))
                doc_ids.append(doc_id.as_py())
                held += len(ids)
                if held >= TOKENS_PER_BLOCK:
                    yield packed()
        if tokens:
            yield packed()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)
