"""The jobs over a folder of tables, and the pipeline from documents to packed sequences."""

from __future__ import annotations

import random
import re
import zlib

import pytest

import corpus_pipeline
from meterwise.llm import jobs
from tests.llm.test_text_operators import plain_simhash, sentences

SHARED = "\n".join(f"this line number {i} stands in many of the documents" for i in range(5))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: good prose, shouted insults (every third), copies of earlier ones, and a passage that many share."""
    root, rng = str(tmp_path_factory.mktemp("corpus")), random.Random(3)
    plain = sentences(600, seed=21, words=60)
    rows = []
    for i, text in enumerate(plain):
        if i % 3 == 0:
            text = text.upper() + " YOU VILE OAF" + " !!" * 30
        elif i % 20 == 1 and i > 20:
            text = rows[i - 20][1]
        elif i % 5 == 2:
            text = f"{text}\n{SHARED}\nend {i}"
        rows.append((i, text, rng.choice(["en", "de"]), f"src{i % 4}", len(text)))
    rows.append((600, None, None, None, None))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i % 3 != 0), int(i % 3 == 0)) for i in range(600)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


@pytest.mark.parametrize("job,folds,fold,good", [(jobs.quality_scores, 4, 2, True), (jobs.toxicity_scores, 3, 1, False)])
def test_scores_come_with_their_fold_and_threshold(spark, folder, job, folds, fold, good):
    rows = job(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == list(range(601))
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == fold) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    held_out = [r.predicted == ((r.doc_id % 3 != 0) == good) for r in rows if r.held_out and r.doc_id < 600]
    assert sum(held_out) / len(held_out) > 0.9


def test_fingerprints_are_sixteen_hex_digits(spark, folder):
    texts = {r.doc_id: r.text for r in jobs.read(spark, folder, "documents").collect()}
    rows = jobs.simhash_groups(spark, folder).collect()
    assert len(rows) == 601 and all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) for r in rows)
    assert all(int(r.fingerprint, 16) == plain_simhash(texts[r.doc_id]) % 2**64 for r in rows)


def test_pipeline_drops_junk_and_copies_and_packs_the_rest(spark, folder):
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality", "repeated lines", "near duplicates", "source mix", "packing"]
    docs = jobs.read(spark, folder, "documents")
    kept = corpus_pipeline.keep_good_documents(spark, docs, folder)
    assert kept.columns == docs.columns
    pieces = corpus_pipeline.run(spark, folder).collect()
    packed = {r.doc_id for r in pieces}
    clean = {i for i in range(600) if i % 3 and not (i % 20 == 1 and i > 20)}
    assert len(clean & packed) / len(clean) > 0.97
    assert len({i for i in range(0, 600, 3)} & packed) < 10
    copies = {i for i in range(41, 600, 20) if i % 3 and (i - 20) % 3}
    assert not copies & packed
    filled = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 2048
