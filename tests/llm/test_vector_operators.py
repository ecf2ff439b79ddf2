"""Vector searches against brute force, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from meterwise.llm import nearest, vector_graph
from meterwise.llm.stages import StageTables, connected_components

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def clustered(n=600, seed=4):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(n // 12, 16))
    x = centres[rng.integers(0, len(centres), n)] + 0.05 * rng.normal(size=(n, 16))
    x[: n // 3] = x[0]  # one very common vector
    return x.astype(np.float32), rng.integers(0, 2, n)


def frame(spark, x, labels):
    odd = [(9001, None, 1, "x"), (9002, [], 1, None), (9003, [0.0] * 16, 1, None), (9004, [float("nan")] * 16, 1, None), (9005, [None, 1.0], 1, None)]
    return spark.createDataFrame([(i, v.tolist(), int(l), None) for i, (v, l) in enumerate(zip(x, labels))] + odd, SCHEMA)


def test_top_k_is_exact(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CELL_SIZE", 50)
    monkeypatch.setattr(nearest, "BLOCK_SIZE", 64)
    x, labels = clustered()
    vectors = frame(spark, x, labels)
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest.top_k(vectors.where("vec_id % 50 = 0"), vectors).collect()}
    v = np.vstack((np.floor(256 * x.astype(float)), np.zeros((1, 16)))).astype(int)
    ids = np.append(np.arange(len(x)), 9003)
    for q in range(0, len(x), 50):
        score = v @ v[q]
        best = [i for i in np.lexsort((ids, -score)) if i != q][:5]
        assert [got[q, k + 1] for k in range(5)] == [(ids[i], score[i]) for i in best]


@pytest.mark.parametrize("shard", [4096, 120])
def test_links_of_near_duplicates(spark, monkeypatch, shard):
    monkeypatch.setattr(vector_graph, "SHARD_SIZE", shard)
    x, labels = clustered()
    got = {r.vec_id: r for r in vector_graph.near_duplicate_vectors(frame(spark, x, labels)).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(near, False)
    found = np.array([got[i].n_links for i in range(len(x))])
    assert (found <= near.sum(axis=1)).all() and found.sum() >= 0.9 * near.sum()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(9001, 9006))


def test_links_across_many_shards(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "SHARD_SIZE", 50)
    rng = np.random.default_rng(6)
    x = rng.normal(size=(2000, 64))
    x = np.concatenate((x, x + 0.37 * rng.normal(size=x.shape))).astype(np.float32)
    got = {r.vec_id: r.n_links for r in vector_graph.near_duplicate_vectors(frame(spark, x, np.ones(len(x)))).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    found = np.array([got[i] for i in range(len(x))])
    assert near.sum() > 1000 and (found <= near).all() and found.sum() >= 0.9 * near.sum()


def test_empty_vector_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert nearest.top_k(none, none).isEmpty() and vector_graph.near_duplicate_vectors(none).isEmpty()


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(200)] + [(1000, 1000 + i) for i in range(300)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), StageTables(spark, "test")).collect()
    roots = {r.node: r.root for r in found}
    assert len({roots[i] for i in range(201)}) == 1 and len({roots[1000 + i] for i in range(300)}) == 1 and roots[0] != roots[1000]


def test_repeated_and_missing_ids(spark):
    rows = [(i, [float(i % 7), 1.0, float(i % 3)], 1, None) for i in range(100)]
    odd = [(50, [0.0, 1.0, 9.0], 1, None), (None, [1.0, 1.0, 1.0], 1, None), (60, None, 1, None)]
    vectors = spark.createDataFrame(rows + rows[:60] + odd, SCHEMA)
    best = sorted((r.query_id, r.rank, r.vec_id) for r in nearest.top_k(vectors.where("vec_id % 50 = 0"), vectors).collect())
    assert [b[:2] for b in best] == [(q, k) for q in (0, 50) for k in range(1, 6)]
    assert len({(q, v) for q, _, v in best}) == 10 and all(v is not None for *_, v in best)
    groups = [r.vec_id for r in vector_graph.near_duplicate_vectors(vectors).collect()]
    assert sorted(groups, key=str) == sorted([r[0] for r in rows + rows[:60] + odd], key=str)


def test_searches_in_a_dense_group_keep_to_their_width():
    rng = np.random.default_rng(2)
    x = np.ones(32) + 0.05 * rng.normal(size=(1500, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    graph = vector_graph.with_reverse_edges(vector_graph.build_graph(x))
    assert graph.shape == (1500, vector_graph.WIDTH)
    queries = np.arange(0, 1500, 10)
    i, _ = vector_graph.search_graph(x, graph, queries, 0.93)
    assert len(i) >= 0.98 * (np.count_nonzero(x[queries] @ x.T >= 0.93) - len(queries))
