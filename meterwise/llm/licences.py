"""Licence notices in documents, by a positional index of rare words.

All words of the notices are indexed with their positions. For each notice, a
document looks up those of its own words that are rarest in the corpus (highest
inverse document frequency). Where their positions agree on a place, give or take
a few words, the notice is compared: most of its words and all of its key phrases
must stand there. So a notice is also found with words changed, missing or added.
Identifiers of source files and three exact base phrases are searched besides.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.licence_notices import BASE_PHRASES, NOTICES, SPDX_IDENTIFIERS

#: Rare words that a document looks up for each notice, and how many of them must agree on its place.
KEYS_PER_NOTICE = 6
KEYS_TO_AGREE = 2
#: Share of a notice's words that must stand in its place.
LEAST_SHARE = 0.75

_TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of letters and digits; every character outside ASCII counts as a letter."""
    return (text or b"").translate(_TO_WORDS).split()


def _spaced(words: list[bytes]) -> bytes:
    return b" " + b" ".join(words) + b" "


_VOCABULARY = frozenset(w for _, wording, _ in NOTICES for w in wording.encode().split())
_PHRASES = [(_spaced(words_of(phrase.encode())), label, True) for phrase, label in BASE_PHRASES.items()] + [
    (_spaced(words_of(f"SPDX-License-Identifier: {name}".encode())), label, False) for name, label in SPDX_IDENTIFIERS.items()
]


def document_frequencies(docs: DataFrame) -> dict[bytes, int]:
    """In how many documents each word of the notices stands, over all of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(_VOCABULARY.intersection(words_of(text.as_py())))
        yield pa.RecordBatch.from_pydict({"word": pa.array(found, pa.binary()), "n": pa.array(found.values(), pa.int64())})

    counts = docs.select(F.col("text").cast("binary")).mapInArrow(run, "word binary, n long")
    return {bytes(r.word): r.n for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}


@dataclass(frozen=True)
class Found:
    """A licence notice or phrase: its label, first word, and share of its wording that stands there."""

    label: str
    start: int
    score: float
    base: bool


def phrase_starts(text: bytes, phrase: bytes) -> Iterator[int]:
    """The words at which ``phrase`` starts in ``text``, both with a space around every word."""
    word, counted, at = 0, 0, text.find(phrase)
    while at >= 0:
        word, counted = word + text.count(b" ", counted, at), at
        yield word
        at = text.find(phrase, at + 1)


class NoticeIndex:
    """Positions of every word of each notice, and how rare the words are in the corpus."""

    def __init__(self, frequencies: dict[bytes, int]) -> None:
        self.frequencies = frequencies
        self.notices = []
        for label, wording, phrases in NOTICES:
            words, positions = wording.encode().split(), defaultdict(list)
            for position, word in enumerate(words):
                positions[word].append(position)
            self.notices.append((label, Counter(words), positions, [_spaced(p.encode().split()) for p in phrases]))

    def search(self, words: list[bytes]) -> list[Found]:
        """Every base phrase, identifier and notice in a text's words."""
        text = _spaced(words)
        found = [Found(label, start, 1.0, base) for phrase, label, base in _PHRASES for start in phrase_starts(text, phrase)]
        held = _VOCABULARY.intersection(words)
        likely = [
            notice
            for notice in self.notices
            if len(held & notice[2].keys()) >= LEAST_SHARE * len(notice[2]) / 2 and all(phrase in text for phrase in notice[3])
        ]
        if likely:
            places = defaultdict(list)
            for at, word in enumerate(words):
                if word in held:
                    places[word].append(at)
            for notice in likely:
                found += self._aligned(words, places, *notice)
        return found

    def _aligned(self, words, places, label, wording, positions, phrases) -> Iterator[Found]:
        """Where one notice stands, by the document's rarest words of it."""
        rarest = sorted(places.keys() & positions.keys(), key=lambda w: (self.frequencies.get(w, 0), w))[:KEYS_PER_NOTICE]
        starts = sorted((at - position, word) for word in rarest for at in places[word] for position in positions[word])
        length = wording.total()
        slack = 2 + length // 8  # words that may have been added or left out
        first = 0
        while first < len(starts):
            last = first
            agreed = set()
            while last < len(starts) and starts[last][0] <= starts[first][0] + slack:
                agreed.add(starts[last][1])
                last += 1
            if len(agreed) >= KEYS_TO_AGREE:
                start = max(starts[first][0], 0)
                there = words[max(start - slack, 0) : starts[last - 1][0] + length + slack]
                share = (wording & Counter(there)).total() / length
                if share >= LEAST_SHARE and all(phrase in _spaced(there) for phrase in phrases):
                    yield Found(label, start, share, False)
                    first = last
                    continue
            first += 1


def find_licences(docs: DataFrame) -> DataFrame:
    """What each document says about its licence, one row per row of ``docs``.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: how often base
    phrases stand in the text and the smallest and largest word they start at
    (null without one); ``base_labels`` and ``labels``: labels of base phrases,
    and of all that was found, distinct, sorted and joined by commas;
    ``notice_starts``: where notices and identifiers begin, to within the words
    added to them or missing; ``score``: the largest share of
    a notice's words found in place, 1 for a base phrase or identifier, 0 without any.
    Null and empty texts have no words and no labels.
    """
    index = NoticeIndex(document_frequencies(docs))
    schema = (
        "doc_id long, n_words long, n_base long, first_word long, last_word long,"
        " base_labels string, labels string, notice_starts array<long>, score double"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words = words_of(text.as_py())
                found = index.search(words)
                base = [f for f in found if f.base]
                starts = [f.start for f in base]
                rows.append(
                    (
                        len(words),
                        len(base),
                        min(starts, default=None),
                        max(starts, default=None),
                        ",".join(sorted({f.label for f in base})),
                        ",".join(sorted({f.label for f in found})),
                        sorted({f.start for f in found if not f.base}),
                        max((f.score for f in found), default=0.0),
                    )
                )
            kinds = (*[pa.int64()] * 4, pa.string(), pa.string(), pa.list_(pa.int64()), pa.float64())
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            names = [part.split()[0] for part in schema.split(",")]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, schema)
