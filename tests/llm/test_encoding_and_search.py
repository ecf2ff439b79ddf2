"""Token encoding, ranked search and hard negatives against plain versions, on rows made up for the test."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterwise.llm import byte_pairs, hard_negatives, ranked_search

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def bpe():
    return byte_pairs.ByteBpe(RANKS)


@pytest.mark.parametrize("leaf, window", [(8, 2), (8, 32), (64, 4)])
def test_joined_halves_equal_encoding_at_once(bpe, monkeypatch, leaf, window):
    monkeypatch.setattr(byte_pairs, "LEAF", leaf)
    monkeypatch.setattr(byte_pairs, "WINDOW", window)
    parts = ["a", "aa", "the", "ing", "s", "'", "'re", "'ll", " ", "  ", "\n", "\t", "é", "中", "1", "23", "!", "--", "　", "🎉", "E"]
    chance = random.Random(leaf + window)
    for _ in range(1500):
        some = chance.sample(parts, chance.choice([2, 4, len(parts)]))
        text = "".join(chance.choice(some) for _ in range(chance.randint(0, 200)))
        ids = bpe.encode(text)
        assert ids == bpe.leaves.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()


def test_long_runs_without_a_break(bpe):
    letters = "".join(random.Random(1).choices("abcde", k=40_000))
    for text in (letters, "a" * 40_000, " " * 40_000 + "x", "-" * 40_000, letters + "'s " + letters):
        assert bpe.encode(text) == bpe.leaves.encode_ordinary(text)


def test_documents_come_back_whole(spark, monkeypatch):
    monkeypatch.setattr(byte_pairs, "IDS_PER_BATCH", 3)
    texts = {1: "Taxi ranks <|endoftext|> at 5 a.m.", 2: None, 3: "", 4: "naïve 中文 \x00", 5: "x " * 3000}
    rows = [(i, t, "x", 1) for i, t in texts.items()] + [(1, texts[1], "y", 2)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids string, decoded int")
    got = byte_pairs.decode_documents(byte_pairs.encode_documents(docs, RANKS), RANKS).collect()
    assert sorted(r.doc_id for r in got) == [1, 1, 2, 3, 4, 5]
    assert all(bytes(r.decoded) == (texts[r.doc_id] or "").encode() for r in got)
    assert byte_pairs.encode_documents(docs.limit(0), RANKS).isEmpty()


WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_ranking(items, docs, k):
    """Scores of all documents, one by one."""
    words = [(i, Counter(w.lower() for w in WORD.findall((t or "").encode()))) for i, t in docs if i is not None]
    words = [(i, c, sum(c.values())) for i, c in words if c]
    n_docs, total = len(words), sum(n for *_, n in words)
    held, out = Counter(w for _, c, _ in words for w in c), []
    for item_id, text in items:
        asked = Counter(w.lower() for w in WORD.findall((text or "").encode()))
        scored = []
        for doc_id, c, n in words:
            m = 75 + 25 * n * n_docs // total
            weigh = {w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1))) for w in asked}
            score = sum(r * weigh[w] * (1_000_000_000 * c[w] // (1000 * c[w] + 12 * m)) for w, r in asked.items() if c[w])
            scored += [(-score, doc_id)] if score else []
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("short_list", [1, 3, 10**6])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, short_list):
    for name, value in {"SHARD_DOCS": 90, "DOC_BLOCK": 8, "FIRST_BLOCKS": 1, "SHORT_LIST": short_list, "ITEM_BLOCK": 2}.items():
        monkeypatch.setattr(ranked_search, name, value)
    chance, vocabulary = random.Random(5), ["fare", "Tip", "zone", "été", "7", "rank", "queue", "toll", "a", "b"]
    docs = [(i, " ".join(chance.choices(vocabulary, weights=[2**-j for j in range(10)], k=chance.randint(1, 30)))) for i in range(400)]
    docs += [(900, None), (901, ""), (902, "?!"), (903, docs[7][1]), (None, "tip tip"), (904, "toll " * 5000)]
    items = [(1, "toll QUEUE toll"), (2, "fare tip zone fare"), (3, "unknown"), (4, None), (5, "B, été: 7"), (6, "a")]
    asked = spark.createDataFrame(items + items[:1], "item_id int, text string")
    found = ranked_search.rank_documents(asked, spark.createDataFrame(docs, "doc_id int, text string"), k=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == plain_ranking(items, docs, 7)


def test_ranking_without_documents_or_items(spark):
    none, one = spark.createDataFrame([], "item_id int, doc_id int, text string"), spark.createDataFrame([(1, 1, "fare")], "item_id int, doc_id int, text string")
    assert ranked_search.rank_documents(one, none).isEmpty() and ranked_search.rank_documents(none, one).isEmpty()


def plain_negatives(rows):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    x, out = np.array([[math.floor(256 * c) for c in r[1]] for r in rows]), []
    for q in np.flatnonzero(ids % 10 == 0):
        score = x @ x[q]
        order = [i for i in np.lexsort((ids, -score)) if i != q]
        for p in [i for i in order if labels[i] == labels[q]][:5]:
            near = [i for i in order if labels[i] != labels[q] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]][:5]
            out += [(ids[q], ids[p], rank, ids[i], score[p], score[i]) for rank, i in enumerate(near, 1)]
    return sorted(tuple(map(int, r)) for r in out)


@pytest.mark.parametrize("block", [16_384, 17])
def test_hard_negatives_equal_a_full_search(spark, monkeypatch, block):
    for name, value in {"ANCHOR_BLOCK": block, "CLUSTER_SIZE": 6, "STEP": 16}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(8)
    x = np.repeat(rng.normal(size=(40, 8)), 12, axis=0) + 0.3 * rng.normal(size=(480, 8))
    x[:60] = x[0]  # a very common vector, with ties
    rows = [(i, v.astype(np.float32).tolist(), int(rng.integers(0, 3))) for i, v in enumerate(x)] + [(480, [0.0] * 8, 1), (490, [-1.0] * 8, 2)]
    odd = [(500, None, 1), (510, [float("nan")] * 8, 1), (520, [None] * 8, 1), (530, [1.0] * 8, None), (None, [1.0] * 8, 1), (540, [], 1)]
    vectors = spark.createDataFrame(rows + odd + rows[:25], "vec_id long, embedding array<float>, label int").withColumn("anchor", F.lit("x"))
    found = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows)


def test_hard_negatives_of_an_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine_hard_negatives(none, F.col("vec_id") % 10 == 0).isEmpty()
