"""Operators on documents, each held to a plain version on rows made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from meterwise.llm import boosting, licences, lines, mixing, packing, passages, quality, simhash, toxicity
from meterwise.llm.stages import StageTables

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"
# Odd rows: null and empty texts, a repeated row, a column named like an output, one very long text.
ODD = [
    (1, None, "en", "a", None, "x"),
    (2, "", None, None, 0, None),
    (3, "  \n ", "en", "a", 4, "x"),
    (4, "one two three", "en", "b", 13, "x"),
    (4, "one two three", "en", "b", 13, "x"),
    (5, "word " * 60_000, "de", "b", 300_000, None),
    (None, "no id here at all", "en", "a", 17, "x"),
]


def frame(spark, rows=ODD):
    return spark.createDataFrame(rows, SCHEMA)


def texts(spark, values):
    return frame(spark, [(i, t, "en", "a", len(t or ""), None) for i, t in enumerate(values)])


def sentences(n, seed=1, words=40):
    rng = random.Random(seed)
    return [" ".join(f"w{rng.randrange(3000)}" for _ in range(words)) for _ in range(n)]


def plain_simhash(text):
    words = (text or "").lower().split()
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids, linked):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if linked(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_simhash_groups_match_all_pairs(spark):
    base = sentences(12, words=80)
    near = [t.rsplit(" ", 1)[0] for t in base[:6]] + base[:3] + ["", None]
    docs = texts(spark, base + near)
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    marks = {r.doc_id: plain_simhash(r.text) for r in docs.collect()}
    assert {i: r.fp % 2**64 for i, r in got.items()} == marks
    expected = components(list(marks), lambda a, b: (marks[a] ^ marks[b]).bit_count() <= 2)
    assert {i: r.component_id for i, r in got.items()} == expected
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(expected.values())


def test_vantage_tree_keeps_every_close_pair_together():
    rng = np.random.default_rng(3)
    points = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    points[1500:] = points[:1500] ^ (np.uint64(1) << rng.integers(0, 64, 1500, dtype=np.uint64))
    tree = simhash.VantageTree(np.sort(points[::5]), 16, 2)
    shard, where = tree.shards_of(points)
    members = {}
    for s, p in zip(shard.tolist(), where.tolist()):
        members.setdefault(p, set()).add(s)
    assert len(set(shard.tolist())) > 4
    assert all(members[a] & members[b] for a, b in zip(points[:1500].tolist(), points[1500:].tolist()))


def plain_passages(rows, n=50):
    first, out = {}, {}
    for doc, data in sorted(rows):
        for i in range(len(data) - n + 1):
            first.setdefault(data[i : i + n], doc)
    for doc, data in rows:
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - n + 1):
            if first[data[i : i + n]] < doc:
                gone[i : i + n] = True
        runs = int(np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[doc] = (len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())
    return out


def test_passages_match_a_scan_of_all_windows(spark):
    parts = sentences(6, seed=5, words=20)
    rng = random.Random(7)
    values = [" é ".join(rng.sample(parts, 3)) + f" own {i}" for i in range(20)]
    values += ["ab" * 300, "xab" * 150 + "ab" * 100, parts[0][:49], parts[0][:50], "", None]
    docs = texts(spark, values)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in passages.drop_repeated_passages(docs).collect()}
    assert got == plain_passages([(i, (t or "").encode()) for i, t in enumerate(values)])


def test_a_passage_in_every_document_is_spread_over_many_keys(spark, monkeypatch):
    monkeypatch.setattr(passages, "HEAVY_BYTES", 2000)
    monkeypatch.setattr(passages, "REPORTED_BYTES", 1)
    passage = sentences(1, seed=21, words=30)[0]
    values = [f"{own[:90]} {passage} {own[90:200]}" for own in sentences(120, seed=22)]
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in passages.drop_repeated_passages(texts(spark, values)).collect()}
    assert got == plain_passages([(i, t.encode()) for i, t in enumerate(values)])
    data = np.frombuffer("".join(values).encode(), np.uint8)
    strings = passages.keyed_strings(data, np.cumsum([len(v) for v in values]), 50)
    keys, n = np.unique(strings[2], return_counts=True)
    start, length, key = passages.split_heavy(data, strings, keys[n >= 100], 50)
    singles = len(set(zip(data[start[length == 50][:, None] + np.arange(50)].view("S50").ravel().tolist(), key[length == 50].tolist())))
    assert np.isin(keys[n >= 100], key).sum() == 0 and singles >= len(np.unique(key[length == 50]))


def test_short_texts_hold_no_passages(spark):
    docs = texts(spark, ["thirty bytes of text, about so."] * 8).coalesce(1)
    assert {(r.n_bytes, r.n_removed, r.kept) for r in passages.drop_repeated_passages(docs).collect()} == {(31, 0, b"thirty bytes of text, about so.")}


def test_maximal_repeats_have_all_occurrences():
    shared = b"the quick brown fox jumps over the lazy dog and runs away home"
    strings = [b"1" + shared + b"a", b"2" + shared + b"b", b"3" + shared + b"c"]
    data, lengths = np.frombuffer(b"".join(strings), np.uint8), np.array([len(s) for s in strings])
    found = [(n, sorted(zip(s.tolist(), o.tolist()))) for n, s, o in passages.maximal_repeats(data, lengths, np.arange(3), 50)]
    assert found == [(len(shared), [(0, 1), (1, 1), (2, 1)])]


def test_each_place_keeps_only_its_longest_copy_of_an_earlier_document(monkeypatch):
    monkeypatch.setattr(passages, "REPEATS_HELD", 3)
    whole = " ".join(sentences(1, seed=8, words=25)).encode()
    strings = [b"%c" % (65 + i) + whole[: 60 + 5 * i] + b"%c" % (65 + i) for i in range(12)]  # repeats that lie within one another
    data, lengths = np.frombuffer(b"".join(strings), np.uint8), np.array([len(s) for s in strings])
    docs = np.arange(12)[::-1].copy()
    longest = passages.earlier_copies(data, lengths, docs, 50)
    at = np.flatnonzero(longest)
    assert at.tolist() == (np.cumsum(lengths) - lengths + 1)[:-1].tolist()
    assert longest[at].tolist() == [60 + 5 * i for i in range(11)]


def test_repeats_do_not_depend_on_how_many_suffixes_are_sorted_at_once(monkeypatch):
    rng = random.Random(6)
    parts = [t.encode() for t in sentences(8, seed=3, words=30)]
    strings = [b"%d" % rng.randrange(9) + rng.choice(parts)[rng.randrange(40) :] for _ in range(200)]
    data, lengths = np.frombuffer(b"".join(strings), np.uint8), np.array([len(s) for s in strings])

    def repeats(at_once):
        monkeypatch.setattr(passages, "SORTED_AT_ONCE", at_once)
        found = passages.maximal_repeats(data, lengths, np.arange(200), 50)
        return sorted((n, sorted(zip(s.tolist(), o.tolist()))) for n, s, o in found)

    assert repeats(10) == repeats(10**6) != []


def plain_lines(rows):
    first, out = {}, {}
    solid = {doc: [(i, line) for i, line in enumerate(text.split("\n")) if line.strip(" ")] for doc, text in rows}
    for doc, seq in sorted(solid.items()):
        for k in range(len(seq) - 1):
            first.setdefault((seq[k][1], seq[k + 1][1]), (doc, k))
    for doc, text in rows:
        seq, gone = solid[doc], set()
        for k in range(len(seq) - 1):
            if first[seq[k][1], seq[k + 1][1]] != (doc, k):
                gone |= {seq[k][0], seq[k + 1][0]}
        kept = [line for i, line in enumerate(text.split("\n")) if i not in gone]
        out[doc] = "\n".join(kept) if not gone or any(line.strip(" ") for line in kept) else ""
    return out


def test_repeated_line_runs_match_a_scan(spark):
    rng = random.Random(2)
    values = ["\n".join(rng.choice(["a", "b", "c d", "e", "", "f"]) for _ in range(rng.randrange(1, 9))) for _ in range(40)]
    result = lines.drop_repeated_lines(texts(spark, values)).collect()
    assert {r.doc_id: r.text for r in result} == plain_lines(list(enumerate(values)))
    assert all(r.n_chars == len(r.text) for r in result)


def test_long_lines_repeat_by_themselves(spark):
    long, other = (t[:60].strip("w") for t in sentences(2, seed=12))
    values = [f"a\n{long}\nb", long, f"c\n{long}\nd\n{other}", f"a\n{other}\n{long}", "a", "c"]
    result = {r.doc_id: r.text for r in lines.drop_repeated_lines(texts(spark, values)).collect()}
    assert result == {0: values[0], 1: "", 2: f"c\nd\n{other}", 3: "a", 4: "a", 5: "c"}


def test_packed_ids_come_back_whole(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    values = sentences(30, words=400) + ["", None, "<|endoftext|> é\n\n x"]
    rows = packing.pack_documents(texts(spark, values), path).collect()
    plain, size = Tokenizer.from_file(path), Counter()
    for doc, text in enumerate(values):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for r in sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == packing.zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == size[r.sequence_id]
        size[r.sequence_id] += r.length
    assert all(n == 2048 or (n < 2048 and n.bit_count() == 1) for n in size.values())


def test_licences_in_made_up_notices(spark):
    values = [
        "Released under the MIT License. Yes, under the mit-license!",
        "This work is licensed under the GNU General Public License, version 3.",
        "apache license version 2 and CC BY-NC 4.0",
        "the general public may license this",
        None,
    ]
    got = [licences.find_licences(texts(spark, values)).orderBy("doc_id").collect()[i] for i in range(5)]
    assert [(r.n_base, r.first_word, r.last_word, r.base_labels) for r in got[:1]] == [(2, 1, 6, "mit")]
    assert (got[1].base_labels, got[1].labels, got[1].n_words) == ("", "gpl-3", 12)
    assert got[2].base_labels == "apache-2,cc-by-nc"
    assert [(r.labels, r.score) for r in got[3:]] == [("", 0.0)] * 2


def test_budgets_pass_shortages_to_siblings_first(spark):
    leaves = spark.createDataFrame(
        [("web", "en", 100.0), ("web", "de", 1000.0), ("books", "en", 1000.0)], "l0 string, l1 string, available double"
    ).withColumn("capacity", F.col("available"))
    weights = {("web",): 3.0, ("books",): 1.0}
    got = {(r.l0, r.l1): round(r.budget) for r in mixing.leaf_budgets(leaves, 2, weights, F.lit(800.0)).collect()}
    assert got == {("web", "en"): 100, ("web", "de"): 500, ("books", "en"): 200}


def test_mixture_holds_its_budget(spark):
    rows = [(i, "x" * 40, "en", "a" if i % 4 else "b", 40, None) for i in range(4000)]
    mixed = mixing.mix_sources(frame(spark, rows), [F.col("source")], {("b",): 1.0, ("a",): 1.0}, budget_share=0.5, max_epochs=4)
    got = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert got == {"a": 1000, "b": 1000}
    once = mixing.mix_sources(frame(spark, rows), [F.col("source")], {}, budget_share=0.9, max_epochs=1)
    assert once.groupBy("doc_id").count().where("count > 1").isEmpty() and once.count() == 3600


def test_the_pipeline_mix_repeats_scarce_domains_and_drops_nothing(spark):
    def mixed(crawled, curated):
        rows = [(i, "x" * 40, "en" if i % 3 else "de", "src0" if i < crawled else "src1", 40, None) for i in range(crawled + curated)]
        result = corpus_pipeline.mix_sources(spark, frame(spark, rows), "").groupBy("source", "doc_id").count().collect()
        assert len(result) == crawled + curated
        return {s: sum(r["count"] for r in result if r["source"] == s) for s in {r["source"] for r in result}}

    assert mixed(0, 500) == {"src1": 500}
    assert mixed(300, 700) == {"src0": 300, "src1": 700}
    assert mixed(20, 900) == {"src0": 80, "src1": 900}  # out of reach: four epochs
    found = mixed(200, 900)
    assert found["src1"] == 900 and abs(found["src0"] - 0.3 / 0.7 * 900) <= 2


def test_token_shares_of_a_mixture(spark):
    docs = frame(spark, [(1, "x" * 40, "en", "a", 40, None), (2, "x" * 120, "de", "a", 120, None), (3, None, "de", "a", None, None)])
    assert {r.node: (r.tokens, r.share) for r in mixing.token_shares(docs, F.col("lang")).collect()} == {"en": (10, 0.25), "de": (30, 0.75)}


def test_quality_and_toxicity_tell_held_out_documents(spark):
    plain = sentences(400, seed=9)
    values = [t.upper() + " !!" * 20 if i % 3 == 0 else t + (" you vile oaf" if i % 4 == 1 else "") for i, t in enumerate(plain)]
    docs = texts(spark, values)
    labels = spark.createDataFrame([(i, int(i % 3 != 0), int(i % 3 != 0 and i % 4 == 1)) for i in range(300)], "doc_id long, quality int, toxic int")
    good = {r.doc_id: r.score for r in quality.score_quality(docs, quality.train_quality(docs, labels)).collect()}
    assert np.mean([(good[i] >= 0.7) == (i % 3 != 0) for i in range(300, 400)]) > 0.95
    toxic = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).collect()}
    assert np.mean([(toxic[i] >= 0.5) == (i % 3 != 0 and i % 4 == 1) for i in range(300, 400)]) > 0.9


def test_columns_named_like_an_output(spark):
    docs = texts(spark, ["a\nb", "a\nb\nc"]).withColumns({"Epoch": F.lit("mine"), "n_lines": F.lit("mine"), "row": F.lit("mine")})
    counted = lines.drop_repeated_lines(docs)
    assert counted.columns.count("n_lines") == 1 and {r.n_lines for r in counted.collect()} == {2, 3}
    mixed = mixing.mix_sources(docs, [F.col("source")], {})
    assert [c.lower() for c in mixed.columns].count("epoch") == 1 and {r.epoch for r in mixed.collect()} == {0}
    for same in (
        lines.drop_repeated_lines(docs, counts=False),
        mixing.mix_sources(docs, [F.col("source")], {}, epoch=None),
        simhash.drop_near_duplicates(docs),
    ):
        assert same.columns == docs.columns and {(r.Epoch, r.n_lines, r["row"]) for r in same.collect()} == {("mine",) * 3}


def test_texts_that_share_an_id_are_judged_by_themselves(spark):
    one, other = sentences(2, seed=8)
    rows = [(1, one, "en", "a", 0, None), (2, one, "en", "a", 0, None), (2, other, "en", "a", 0, None)]
    assert {(r.doc_id, r.text) for r in simhash.drop_near_duplicates(frame(spark, rows)).collect()} == {(1, one), (2, other)}


def test_trees_without_rows_are_undecided():
    assert boosting.train(np.empty((0, 2)), np.empty(0)).probabilities(np.zeros((3, 2))).tolist() == [0.5] * 3


def _all(docs):
    labels = docs.sparkSession.createDataFrame([(4, 1, 0), (5, 0, None)], "doc_id long, quality int, toxic int")
    model = quality.train_quality(docs, labels)
    return {
        "simhash": simhash.near_duplicates(docs),
        "one of each": simhash.drop_near_duplicates(docs),
        "passages": passages.drop_repeated_passages(docs),
        "lines": lines.drop_repeated_lines(docs),
        "quality": quality.score_quality(docs, model),
        "good": quality.keep_good_quality(docs, model, 0.0),
        "toxicity": toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)),
        "licences": licences.find_licences(docs),
        "packing": packing.pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"),
        "mixing": mixing.mix_sources(docs, [F.col("lang"), F.col("source")], {}),
    }


@pytest.mark.parametrize("rows", [ODD, []], ids=["odd", "empty"])
def test_odd_and_empty_tables(spark, rows):
    counts = {name: df.count() for name, df in _all(frame(spark, rows)).items()}
    if not rows:
        assert set(counts.values()) == {0}
    else:
        whole = ("simhash", "passages", "lines", "quality", "good", "toxicity", "licences")
        assert {counts[n] for n in whole} == {len(rows)} and counts["packing"] >= len(rows)


def test_maximal_line_runs_of_any_length(spark):
    def runs(values):
        rows = spark.createDataFrame([(i, i, t) for i, t in enumerate(values)], "key long, doc_id long, text string")
        return sorted((r.key, r.start, r.end, r["first"].doc_id, r["first"]["at"]) for r in lines.repeated_runs(rows, StageTables(spark, "runs")).collect())

    def numbered(first, last):
        return "\n".join(f"line {i}" for i in range(first, last))

    values = [numbered(0, 40), f"new\n\n{numbered(3, 26)}\nnew too", numbered(30, 33) + "\nother\n" + numbered(10, 12), "line 5\nline 7", "x\nx\nx\nx"]
    assert runs(values) == [(1, 1, 24, 0, 3), (2, 0, 3, 0, 30), (2, 4, 6, 0, 10), (4, 1, 3, 4, 0), (4, 2, 4, 4, 0)]
    assert runs(["a", "b\nc"]) == []
