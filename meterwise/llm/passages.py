"""Passages that repeat across documents, by enhanced suffix arrays.

Every window of ``min_bytes`` bytes is keyed by its minimizer: the 8-byte
string in it with the smallest hash. Equal windows have equal keys wherever
they stand, so neighbouring windows with one key travel together, as one
short string, to the shard of that key, and no repeat is split between shards.
Keys are counted first. Strings around a very common passage differ by document
but share one key; such heavy keys are dealt window by window instead, each by
all of its bytes, and equal windows still meet.

A shard sorts the suffixes that share at least ``min_bytes`` bytes with another
one and scans their common prefixes with a stack. That walks the tree of
common-prefix intervals. An interval whose suffixes are all preceded by the
same byte is part of a longer repeat and is passed over; the others are the
maximal repeats, each with all its occurrences. They lie within one another, so
each place keeps only the longest that an earlier document has too. Repeats
longer than a shard's strings come out as overlapping parts, which cover the same bytes.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.stages import StageTables

#: Text read before its strings are sent on, and bytes of strings aimed at in a shard.
CHUNK_BYTES = 1_000_000
SEND_BYTES = 16_000_000
SHARD_BYTES = 8_000_000
#: Keys of a shard are searched in so many parts: large shards travel well compressed, small parts need little memory.
SHARD_PARTS = 4
KEY_BYTES = 8
#: Windows in a string.
MAX_WINDOWS = 128
#: Suffixes put in order at a time, repeats looked at together, and keys held before they are counted.
SORTED_AT_ONCE = 50_000
REPEATS_HELD = 2_000
KEYS_HELD = 250_000
#: Bytes of strings that make a key heavy, and the least that a task reports of a key.
HEAVY_BYTES = 4_000_000
REPORTED_BYTES = 4_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _words(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on as one number; the last 7 positions are left out."""
    out = np.empty(max(len(data) - 7, 0), "<u8")
    for shift in range(min(8, len(out))):
        part = data[shift : shift + (len(data) - shift) // 8 * 8].view("<u8")
        out[shift::8] = part
    return out


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * _MIX
    x ^= x >> np.uint64(29)
    x *= _MIX
    return x


def keyed_strings(data: np.ndarray, ends: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and key of the strings that joined texts ending at ``ends`` are cut into.

    Each string is a run of neighbouring windows of one text with one key.
    """
    smallest = _mixed(_words(data))
    span, wanted = 1, min_bytes - KEY_BYTES + 1
    while span < wanted:
        step = min(span, wanted - span)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        span += step
    starts = np.concatenate(([0], ends[:-1]))
    inside = np.zeros(len(smallest) + 1, np.int8)  # windows that lie in one text
    fits = ends - starts >= min_bytes
    np.add.at(inside, starts[fits], 1)
    np.add.at(inside, ends[fits] - min_bytes + 1, -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    new = np.ones(len(smallest), bool)
    new[1:] = smallest[1:] != smallest[:-1]
    new[starts[fits]] = True
    first = np.flatnonzero(new & inside)
    breaks = np.flatnonzero(np.append(new | ~inside, True))
    after = breaks[np.searchsorted(breaks, first, side="right")]
    # Text that repeats itself keeps one key for long; cut it up, as its suffixes would fill the memory.
    pieces = -(-(after - first) // MAX_WINDOWS)
    which = np.repeat(np.arange(len(first)), pieces)
    start = first[which] + MAX_WINDOWS * (np.arange(len(which)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    return start, np.minimum(after[which] - start, MAX_WINDOWS) + min_bytes - 1, smallest[start]


def window_marks(data: np.ndarray, min_bytes: int) -> np.ndarray:
    """A hash of the ``min_bytes`` bytes from each position on."""
    windows = max(len(data) - min_bytes + 1, 0)
    words, mark = _words(data), np.zeros(windows, "<u8")
    for at in [*range(0, min_bytes - 7, 8), min_bytes - 8]:
        mark *= _MIX
        mark += words[at : at + windows]
    return _mixed(mark)


def split_heavy(
    data: np.ndarray, strings: tuple[np.ndarray, np.ndarray, np.ndarray], heavy: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``strings`` (start, length, key) with those of ``heavy`` keys cut into single windows, keyed by all their bytes."""
    start, length, key = strings
    hot = np.isin(key, heavy)
    if not hot.any():
        return strings
    windows = length[hot] - min_bytes + 1
    single = np.repeat(start[hot] - (np.cumsum(windows) - windows), windows) + np.arange(windows.sum())
    cut = single, np.full(len(single), min_bytes), window_marks(data, min_bytes)[single]
    return tuple(np.concatenate((old[~hot], new)) for old, new in zip(strings, cut))


def _pack(columns: list[np.ndarray]) -> bytes:
    """Number columns as differences, and raw bytes last: what compresses best."""
    raw = [np.diff(c, prepend=0).astype("<i8") for c in columns[:-1]]
    split = [c.view(np.uint8).reshape(-1, 8).T.tobytes() for c in raw]  # high bytes are mostly zero
    return np.int64(len(raw[0])).tobytes() + zstandard.compress(b"".join(split) + columns[-1].tobytes(), 3)


def _unpack(blob: bytes, columns: int) -> tuple[np.ndarray, ...]:
    n, data = int(np.frombuffer(blob[:8], "<i8")[0]), np.frombuffer(zstandard.decompress(blob[8:]), np.uint8)
    numbers = [np.cumsum(np.ascontiguousarray(data[8 * n * i : 8 * n * (i + 1)].reshape(8, n).T).view("<i8").ravel()) for i in range(columns)]
    return *numbers, data[8 * columns * n :]


def _gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The bytes of many slices, one after the other."""
    before = np.cumsum(lengths) - lengths
    return data[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]


def alike(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which slices may equal another one: those that share key, length and both ends with it."""
    mark = keys + lengths.astype("<u8")
    for at in (starts, starts + lengths - 8):
        mark = _mixed(mark) + data[at[:, None] + np.arange(8)].view("<u8").ravel()
    order = np.argsort(mark)
    same = np.diff(mark[order]) == 0
    found = np.zeros(len(mark), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    return found


def merged_spans(doc: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same bytes in as few spans as possible: those that touch or overlap in a document become one."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], (start + length)[order]
    if not len(doc):
        return doc, start, end
    group = np.cumsum(np.append(True, doc[1:] != doc[:-1]))
    reach = np.maximum.accumulate(end + group * (int(end.max()) + 1)) - group * (int(end.max()) + 1)
    first = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > reach[:-1])))
    return doc[first], start[first], np.maximum.reduceat(end, first) - start[first]


def maximal_repeats(
    data: np.ndarray, lengths: np.ndarray, docs: np.ndarray, min_bytes: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(length, strings, offsets)`` of each maximal repeat that stands in two documents or more.

    ``data`` joins strings of these ``lengths`` and ``docs``; each repeat comes
    with all its occurrences.
    """
    starts = np.cumsum(lengths) - lengths
    string = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    offset = np.arange(len(data), dtype=np.int32) - starts.astype(np.int32)[string]
    windows = max(len(data) - min_bytes + 1, 0)
    mark = window_marks(data, min_bytes)
    window = np.flatnonzero(offset[:windows] <= lengths.astype(np.int32)[string[:windows]] - min_bytes).astype(np.int32)
    mark = mark[window]
    # Most windows have no equal and need no place in the order: a small table of slots tells them.
    ranked = np.sort(mark)
    table = np.zeros(2**20, bool)
    table[ranked[1:][ranked[1:] == ranked[:-1]] >> np.uint64(44)] = True
    company = table[mark >> np.uint64(44)]
    mark, window = mark[company], window[company]
    order = np.argsort(mark)
    mark, window = mark[order], window[order]
    shared = np.zeros(len(mark) + 1, bool)
    shared[1:-1] = mark[1:] == mark[:-1]
    shared = shared[1:] | shared[:-1]
    mark, window = mark[shared], window[shared].astype(np.int64)
    del order, ranked, company
    edges = np.flatnonzero(np.append(True, mark[1:] != mark[:-1])) if len(mark) else np.empty(0, np.int64)
    sizes = np.diff(np.append(edges, len(mark)))
    doc = docs[string[window]]
    before = np.where(offset[window] > 0, data[window - 1].astype(np.int64), -1)  # -1: nothing to extend into
    if not len(edges):
        return
    spread = np.minimum.reduceat(doc, edges) != np.maximum.reduceat(doc, edges)
    low, high = np.minimum.reduceat(before, edges), np.maximum.reduceat(before, edges)
    edge_kept = spread & ((low < 0) | (low != high))
    keep = np.repeat(edge_kept, sizes)
    window, doc, before = window[keep], doc[keep], before[keep]

    text, end = data.tobytes(), (starts + lengths)[string[window]]
    # An interval lies within the suffixes of one mark, so a few marks at a time can be put in order.
    bounds = np.append(0, np.cumsum(sizes[edge_kept]))
    cuts = np.searchsorted(bounds, np.arange(0, len(window) + SORTED_AT_ONCE, SORTED_AT_ONCE)).clip(max=len(bounds) - 1)
    for low, high in itertools.pairwise(bounds[np.unique(cuts)].tolist()):
        part = slice(low, high)
        suffixes = [text[i:j] for i, j in zip(window[part].tolist(), end[part].tolist())]
        rank = sorted(range(len(suffixes)), key=suffixes.__getitem__)
        array = low + np.array(rank, np.int64)
        for length, first, after in _intervals([suffixes[i] for i in rank], doc[array], before[array], min_bytes):
            at = window[array[first:after]]
            yield length, string[at], offset[at]


def _intervals(suffixes: list[bytes], doc: np.ndarray, before: np.ndarray, min_bytes: int) -> Iterator[tuple[int, int, int]]:
    """Common prefix, first suffix and end of the intervals of sorted suffixes that are maximal repeats."""
    open_: list[tuple[int, int]] = []  # (common prefix, first suffix) of the intervals around the scan
    closed: list[tuple[int, int, int]] = []
    previous = b""
    for i in range(len(suffixes) + 1):
        common, here = 0, suffixes[i] if i < len(suffixes) else b""
        if i and here[:min_bytes] == previous[:min_bytes]:
            n = min(len(here), len(previous))
            apart = int.from_bytes(here[:n]) ^ int.from_bytes(previous[:n])
            common = n - (apart.bit_length() + 7) // 8
        left = i - 1
        while open_ and open_[-1][0] > common:
            length, left = open_.pop()
            closed.append((length, left, i))
        if common and (not open_ or open_[-1][0] < common):
            open_.append((common, left))
        previous = here
    if closed:
        ends = np.array(closed)[:, 1:].ravel()

        def within(least_or_most: np.ufunc, values: np.ndarray) -> np.ndarray:
            return least_or_most.reduceat(np.append(values, 0), ends)[::2]

        low = within(np.minimum, before)
        maximal = (low < 0) | (low != within(np.maximum, before))
        spread = within(np.minimum, doc) != within(np.maximum, doc)
        yield from itertools.compress(closed, (maximal & spread).tolist())


def earlier_copies(data: np.ndarray, lengths: np.ndarray, docs: np.ndarray, min_bytes: int) -> np.ndarray:
    """For each byte of joined strings, the longest repeat that starts there and also stands in an earlier document.

    Arguments are those of ``maximal_repeats``. Repeats lie within one another, so a place can have
    many; only the longest counts for what it covers.
    """
    starts = np.cumsum(lengths) - lengths
    longest = np.zeros(len(data), np.int32)
    repeats = maximal_repeats(data, lengths, docs, min_bytes)
    while some := list(itertools.islice(repeats, REPEATS_HELD)):
        length, string, offset = zip(*some)
        sizes = np.array([len(s) for s in string])
        string, offset = np.concatenate(string), np.concatenate(offset)
        own = docs[string]
        later = own > np.repeat(np.minimum.reduceat(own, np.cumsum(sizes) - sizes), sizes)
        np.maximum.at(longest, (starts[string] + offset)[later], np.repeat(np.array(length, np.int32), sizes)[later])
    return longest


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[bytes]]:
    """Texts of the first column, ``CHUNK_BYTES`` or a little more at a time."""
    parts: list[bytes] = []
    held = 0
    for batch in batches:
        for text in batch.column(0):
            parts.append(text.as_py())
            held += len(parts[-1])
            if held >= CHUNK_BYTES:
                yield parts
                parts, held = [], 0
    yield parts


def repeated_spans(docs: DataFrame, tables: StageTables, min_bytes: int = 50) -> DataFrame:
    """``(doc_id, start, length)``: bytes of repeats that also stand in a document with a smaller id."""
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, 3 * size // SHARD_BYTES)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def counted() -> pa.RecordBatch:
            keys, at = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
            n = np.bincount(at, np.concatenate([n for _, n in held])).astype(np.int64)
            held.clear()
            much = n >= REPORTED_BYTES
            return pa.RecordBatch.from_arrays([pa.array(keys[much].view(np.int64)), pa.array(n[much])], ["key", "n"])

        for parts in _chunks(batches):
            data = np.frombuffer(b"".join(parts), np.uint8)
            if len(data) >= min_bytes:
                _, length, key = keyed_strings(data, np.cumsum([len(p) for p in parts]), min_bytes)
                held.append((key, length))
            if sum(len(k) for k, _ in held) >= KEYS_HELD:
                yield counted()
        if held:
            yield counted()

    # Heavy keys are at most one for each HEAVY_BYTES of strings, and few in practice.
    heavy = texts.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= HEAVY_BYTES)
    heavy = np.array([r.key for r in heavy.select("key").collect()], np.int64).view(np.uint64)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def sent() -> pa.RecordBatch:
            before = np.cumsum([0, *(len(h[5]) for h in held)])
            doc, start, length, key = (np.concatenate([h[i] for h in held]) for i in range(4))
            place = np.concatenate([h[4] + n for h, n in zip(held, before)])
            data = np.concatenate([h[5] for h in held])
            held.clear()
            # Equal strings in this task: the smallest document stands for all, the others are repeats of it.
            first: dict[bytes, int] = {}
            keep, text = np.ones(len(doc), bool), data.tobytes()
            for i in np.flatnonzero(alike(data, place, length, key)).tolist():
                string = text[place[i] : place[i] + length[i]]
                other = first.setdefault(string, i)
                if other != i and doc[other] != doc[i]:
                    worse = i if doc[other] < doc[i] else other
                    keep[worse] = False
                    if worse == other:
                        first[string] = i
            known = merged_spans(doc[~keep], start[~keep], length[~keep])
            rows, blobs, kinds = [], [], []
            piece = (key % np.uint64(shards * SHARD_PARTS)).astype(np.int64)
            shard = piece // SHARD_PARTS
            at = np.flatnonzero(keep)
            at = at[np.argsort(piece[at], kind="stable")]
            for part in np.split(at, np.flatnonzero(np.diff(shard[at])) + 1):
                rows.append(shard[part[0]])
                blobs.append(_pack([piece[part], doc[part], start[part], length[part], _gather(data, place[part], length[part])]))
                kinds.append(True)
            if len(known[0]):
                rows.append(shard[0])
                blobs.append(_pack([*known, np.empty(0, np.uint8)]))
                kinds.append(False)
            return pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(blobs, pa.binary()), pa.array(kinds, pa.bool_())], ["shard", "blob", "open"])

        def add(ids: list[int], parts: list[bytes]) -> None:
            data = np.frombuffer(b"".join(parts), np.uint8)
            if len(data) < min_bytes:
                return
            ends = np.cumsum([len(p) for p in parts])
            start, length, key = split_heavy(data, keyed_strings(data, ends, min_bytes), heavy, min_bytes)
            if not len(start):
                return
            owner = np.searchsorted(ends, start, side="right")
            begin = np.concatenate(([0], ends[:-1]))
            held.append((np.array(ids, np.int64)[owner], start - begin[owner], length, key, start, data))

        for batch in batches:
            ids, parts, n = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                parts.append(text.as_py())
                n += len(parts[-1])
                if n >= CHUNK_BYTES:
                    add(ids, parts)
                    ids, parts, n = [], [], 0
                    if sum(int(h[2].sum()) for h in held) >= SEND_BYTES:
                        yield sent()
            add(ids, parts)
        if held:
            yield sent()

    def search(part: pd.DataFrame) -> pd.DataFrame:
        found = [_unpack(b, 3)[:3] for b in part["blob"][~part["open"]]]
        strings = [_unpack(b, 4) for b in part["blob"][part["open"]]]
        pieces, *strings = (np.concatenate(c) for c in zip(*strings)) if strings else (np.empty(0, np.int64),)
        for piece in np.unique(pieces):
            doc, start, length = (c[pieces == piece] for c in strings[:3])
            place = np.cumsum(strings[2]) - strings[2]
            data = _gather(strings[3], place[pieces == piece], length)
            longest = earlier_copies(data, length, doc, min_bytes)
            at = np.flatnonzero(longest)
            ends = np.cumsum(length)
            string = np.searchsorted(ends, at, side="right")
            found.append(merged_spans(doc[string], start[string] + at - (ends - length)[string], longest[at].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 3
        return pd.DataFrame(dict(zip(("doc_id", "start", "length"), merged_spans(*columns))))

    rows = texts.mapInArrow(cut, "shard long, blob binary, open boolean")
    return rows.groupBy("shard").applyInPandas(search, "doc_id long, start long, length long")


def drop_repeated_passages(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Every document without the bytes that earlier documents have already.

    Returns ``(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept)``. A byte
    goes if it lies in ``min_bytes`` equal bytes that also start in a document
    with a smaller ``doc_id``; ``n_spans`` counts maximal removed runs and
    ``kept`` holds the bytes that stay. Null texts count as empty, and rows with
    a null ``doc_id`` neither lose bytes nor cost others any. Repeated rows are
    one document; rows that share a ``doc_id`` must have one text.
    """
    tables = StageTables(docs.sparkSession, "passages")
    spans = repeated_spans(docs, tables, min_bytes).groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("length").alias("lengths"))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, starts, lengths in zip(*batch.columns[1:]):
                data = text.as_py() or b""
                removed = runs = 0
                kept = data
                if starts.is_valid:
                    start = np.minimum(np.asarray(starts.values), len(data))
                    end = np.minimum(start + np.asarray(lengths.values), len(data))
                    depth = np.bincount(start, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1)
                    gone = np.cumsum(depth[:-1]) > 0
                    removed, runs = int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                rows.append((len(data), removed, runs, hashlib.sha256(kept).hexdigest(), kept))
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return texts.join(tables.store(spans), "doc_id", "left").mapInArrow(
        apply, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
