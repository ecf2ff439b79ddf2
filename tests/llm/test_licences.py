"""Licence notices found in altered wordings, and base phrases against a plain scan. All texts are made up from public wordings."""

from __future__ import annotations

import random
import re
from collections import Counter

from meterwise.llm import licences
from meterwise.llm.licence_notices import BASE_PHRASES, NOTICES, SPDX_IDENTIFIERS

PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _search(texts):
    found = [licences.words_of(t.encode()) for t in texts]
    index = licences.NoticeIndex(Counter(w for words in found for w in set(words)))
    return [index.search(words) for words in found]


def _filler(rng, n):
    return [f"word{rng.randrange(500)}" for _ in range(n)]


def test_base_phrases_match_a_plain_scan():
    rng = random.Random(4)
    pieces = ["under the", "MIT", "License", "apache license, version 2", "CC-BY-NC", "cc by", "nc", "под the mit license", "Under the MIT license"]
    texts = ["", "cc by nc", *(" ".join(rng.choice(pieces) for _ in range(rng.randrange(40))) for _ in range(300))]
    for text, found in zip(texts, _search(texts)):
        words = PLAIN_WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        expected = sorted(
            (label, at) for phrase, label in BASE_PHRASES.items() for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()
        )
        assert sorted((f.label, f.start) for f in found if f.base) == expected


def test_altered_notices_are_found_where_they_stand():
    """Every tenth word outside the key phrases is changed, left out, or preceded by a new one."""
    rng, texts, expected = random.Random(5), [], []
    for label, wording, phrases in NOTICES:
        if len(wording.split()) < 15:
            continue
        kept = re.compile("|".join(map(re.escape, phrases)))
        for change in ("change", "drop", "add"):
            for _ in range(10):
                parts, at = [], 0
                for m in [*kept.finditer(wording), None]:
                    for word in wording[at : m.start() if m else None].split():
                        if rng.random() < 0.1:
                            parts += {"change": ["other"], "drop": [], "add": ["other", word]}[change]
                        else:
                            parts.append(word)
                    if m:
                        parts.append(m[0])
                        at = m.end()
                before = rng.randrange(200)
                texts.append(" ".join([*_filler(rng, before), *parts, *_filler(rng, 100)]))
                expected.append((label, before, len(wording.split())))
    hits = [
        any(f.label == label and abs(f.start - before) <= 2 + length // 8 for f in found)
        for found, (label, before, length) in zip(_search(texts), expected)
    ]
    assert sum(hits) / len(hits) >= 0.95


def test_words_of_a_notice_alone_are_no_notice():
    rng = random.Random(6)
    scattered = []
    for _, wording, _ in NOTICES:
        words = wording.split()
        rng.shuffle(words)
        scattered += [" ".join(words), " ".join(w for word in wording.split() for w in (word, *_filler(rng, 3)))]
    assert [found for found in _search(scattered) if found] == []


def test_identifiers_of_source_files():
    found = _search([f"// SPDX-License-Identifier: {name}\nint main()" for name in SPDX_IDENTIFIERS])
    assert [sorted({f.label for f in one}) for one in found] == [[label] for label in SPDX_IDENTIFIERS.values()]
