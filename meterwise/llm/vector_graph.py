"""Near-duplicate embeddings by search in a pruned neighbour graph.

Vectors of one label are dealt to shards around sampled centres, each vector to
its nearest two, so shards overlap. Every shard builds a flat graph: each
vector's nearest others, pruned so that no neighbour is much nearer to another
one than to the vector itself. The lists that a vector has in several shards
are united. A search walks greedily from the shard's medoid towards the query,
then widens over all neighbours that lie within the similarity bound. A vector
is searched in every shard whose centre is nearly as close as its nearest one.
How nearly is told by an audit of sampled vectors against all of their label,
and by partners made up at the similarity bound, as links may be rare. Each
shard audits its recall on a few vectors against a full scan, and scans fully
where the graph misses too much. Links are cosines computed in double
precision, so none is below the bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.nearest import is_usable
from meterwise.llm.stages import StageTables, connected_components, merge_links

SHARD_SIZE = 4096
#: Every task gets the centres: at most this many vectors. Beyond that, shards grow.
MAX_CENTRES = 4096
OVERLAP = 2
CANDIDATES = 48
DEGREE = 24
#: The most edges of a vector in a search: its own from ``OVERLAP`` shards, and the reverse of others' as far as there is room.
WIDTH = 2 * DEGREE
#: Vectors that a search looks at in one go; it bounds the memory of searches in dense groups.
VISITED_AT_ONCE = 16_384
#: A neighbour is pruned if another one is this many times nearer to it than the vector is.
PRUNE = 1.2
AUDITED = 64
LEAST_RECALL = 0.98
#: Vectors of a label that are compared with all others of it, and partners made up for them.
SAMPLED = 256
MADE_UP = 4096
#: Steps in a unit of similarity in which the audit counts.
STEPS = 200


def build_graph(x: np.ndarray) -> np.ndarray:
    """Neighbour lists of unit vectors, ``DEGREE`` wide and filled up with -1."""
    graph, width = np.full((len(x), DEGREE), -1, np.int64), min(CANDIDATES, len(x) - 1)
    for low in range(0, len(x) if width > 0 else 0, 512):
        rows = np.arange(low, min(low + 512, len(x)))
        near = x[rows] @ x.T
        near[np.arange(len(rows)), rows] = -2
        close = np.argpartition(-near, width - 1, axis=1)[:, :width]
        close = np.take_along_axis(close, np.argsort(-np.take_along_axis(near, close, 1), axis=1, kind="stable"), 1)
        away = np.sqrt(np.maximum(2 - 2 * np.take_along_axis(near, close, 1), 0))
        among = np.sqrt(np.maximum(2 - 2 * np.einsum("rid,rjd->rij", x[close], x[close]), 0))
        open_, kept = np.ones(close.shape, bool), np.zeros(len(rows), np.int64)
        for j in range(width):
            take = np.flatnonzero(open_[:, j] & (kept < DEGREE))
            graph[rows[take], kept[take]] = close[take, j]
            kept[take] += 1
            open_[take] &= PRUNE * among[take, j] > away[take]
    return graph


def search_graph(x: np.ndarray, graph: np.ndarray, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, other) with a cosine of at least ``least`` that a walk and a widening search find."""
    at = np.full(len(queries), int((x @ x.mean(axis=0)).argmax()))
    best = np.einsum("qd,qd->q", x[queries], x[at])
    moving = np.arange(len(queries))
    while len(moving):
        near = graph[at[moving]]
        score = np.where(near >= 0, np.einsum("qd,qnd->qn", x[queries[moving]], x[near]), -2)
        step = score.argmax(axis=1)
        better = score[np.arange(len(moving)), step] > best[moving] + 1e-12
        at[moving[better]] = near[better, step[better]]
        best[moving[better]] = score[better, step[better]]
        moving = moving[better]
    seen = np.zeros((len(queries), len(x)), bool)
    found = np.zeros_like(seen)
    who = np.concatenate((np.arange(len(queries)),) * 2)
    todo = [np.unique(who * len(x) + np.concatenate((at, queries)))]  # what to visit, as numbers of cells in ``seen``
    np.put(seen, todo[0], True)
    while todo:
        cells = todo.pop()
        if len(cells) > VISITED_AT_ONCE:
            todo.append(cells[VISITED_AT_ONCE:])
            cells = cells[:VISITED_AT_ONCE]
        who, where = np.divmod(cells, len(x))
        near = np.einsum("pd,pd->p", x[queries[who]], x[where]) >= least
        who, where = who[near], where[near]
        found[who, where] = True
        onward = graph[where]
        there = onward >= 0
        onward = np.unique((who[:, None] * len(x) + onward)[there])
        onward = onward[~seen.ravel()[onward]]
        np.put(seen, onward, True)
        if len(onward):
            todo.append(onward)
    i, j = np.nonzero(found)
    apart = queries[i] != j
    return queries[i[apart]], j[apart]


def _scan(x: np.ndarray, stored: int, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    i, j = np.nonzero(x[queries] @ x[:stored].T >= least)
    apart = queries[i] != j
    return queries[i[apart]], j[apart]


def with_reverse_edges(graph: np.ndarray) -> np.ndarray:
    """The graph with edges usable both ways: each vector's own edges, then reverse ones until ``WIDTH`` are taken."""
    source, target = np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()
    source, target = source[target >= 0], target[target >= 0]
    reverse = np.repeat((False, True), len(source))
    source, target = np.concatenate((source, target)), np.concatenate((target, source))
    order = np.lexsort((reverse, target, source))
    once = order[np.append(True, (np.diff(source[order]) != 0) | (np.diff(target[order]) != 0))[: len(order)]]
    once = once[np.lexsort((reverse[once], source[once]))]
    source, target = source[once], target[once]
    position = np.arange(len(source)) - np.searchsorted(source, source)
    out = np.full((len(graph), WIDTH), -1, np.int64)
    fits = position < WIDTH
    out[source[fits], position[fits]] = target[fits]
    return out


def _unit(rows: pd.Series) -> np.ndarray:
    width = max(map(len, rows), default=8) // 8
    return np.stack([np.pad(np.frombuffer(r, "<f8"), (0, width - len(r) // 8)) for r in rows])


def stored_in(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The shards that hold each vector, nearest first."""
    parts = [np.argsort(-(x[i : i + 1024] @ centres.T), axis=1, kind="stable")[:, :OVERLAP] for i in range(0, len(x), 1024)]
    return np.concatenate(parts) if parts else np.empty((0, OVERLAP), np.int64)


def lacking(near: np.ndarray, i: np.ndarray, shards: np.ndarray) -> np.ndarray:
    """How much farther than its nearest centre vector ``i`` must look to meet a partner held in ``shards``.

    ``near`` has the similarity of each vector to each centre.
    """
    return near.max(axis=1)[i] - near[i[:, None], shards].max(axis=1)


def made_up_reach(x: np.ndarray, centres: np.ndarray, least: float) -> float:
    """How far vectors must look to meet partners that lie at the similarity bound in random directions."""
    if not len(x):
        return 2.0  # everywhere
    i = np.arange(MADE_UP) % len(x)
    away = np.random.default_rng(5).normal(size=(MADE_UP, x.shape[1]))
    away -= np.einsum("id,id->i", away, x[i])[:, None] * x[i]
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    partners = least * x[i] + np.sqrt(max(0.0, 1 - least * least)) * away
    return float(np.quantile(lacking(x @ centres.T, i, stored_in(partners, centres)), LEAST_RECALL))


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors``.

    Vectors with equal, non-null labels and a cosine of at least ``least`` are
    linked. ``component_id`` is the smallest ``vec_id`` reachable; ``kept``
    marks it. Null, empty and zero vectors, and those with null or non-finite
    components, link with nothing. Equal vectors are searched once and counted
    as often as they occur, so a very common vector costs no more than others.
    Rows that share a ``vec_id`` are vectors of their own, and those without
    one link with nothing.
    """
    spark = vectors.sparkSession
    tables = StageTables(spark, "vector-graph")

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for x in batch.column(2):
                x = np.array(x.as_py(), "<f8")
                x = x / np.abs(x).max()
                rows.append((x / np.sqrt(x @ x)).tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(rows, pa.binary())], ["vec_id", "label", "v"])

    can_link = is_usable() & F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0)
    unit = vectors.where(can_link).select(F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding").mapInArrow(
        normalise, "vec_id long, label string, v binary"
    )
    unit = tables.store(unit)
    distinct = unit.groupBy("label", "v").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    distinct = tables.store(distinct.withColumn("node", F.monotonically_increasing_id()))

    sizes = distinct.groupBy("label").count()
    share = max(SHARD_SIZE, -(-distinct.count() // MAX_CENTRES))
    large = sizes.where(F.col("count") > share).select("label", F.ceil(F.col("count") / share).alias("shards"))  # at most MAX_CENTRES
    wanted = {r.label: r.shards for r in large.collect()}
    dense = min(SAMPLED, max(4, 4 * MAX_CENTRES // max(1, sum(wanted.values()))))  # sampled vectors a shard
    every = F.pmod(F.xxhash64("v", F.lit(5)), F.lit(max(1, share // dense))) == 0
    sample = distinct.join(F.broadcast(large), "label").where(every).select("label", "v").toPandas() if wanted else None
    sampled = {label: _unit(rows) for label, rows in sample.groupby("label")["v"]} if wanted else {}
    centres = {label: x[: max(2, wanted[label])] for label, x in sampled.items()}
    audited = {label: x[len(centres[label]) :][:SAMPLED] for label, x in sampled.items()}
    reach = {label: made_up_reach(x, centres[label], least) for label, x in audited.items()}

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        near = {label: x @ centres[label].T for label, x in audited.items()}
        for batch in batches:
            for label, rows in batch.to_pandas().groupby("label")["v"]:
                if len(audited.get(label, ())):
                    x = _unit(rows)
                    cosine = audited[label] @ x.T
                    i, j = np.nonzero((cosine >= least) & (cosine < 1 - 1e-12))  # not with itself
                    met, j = np.unique(j, return_inverse=True)
                    steps = np.ceil(STEPS * lacking(near[label], i, stored_in(x[met], centres[label])[j])).astype(np.int64)
                    counts[label] = counts.get(label, 0) + np.bincount(steps, minlength=2 * STEPS + 2)
        rows = [(label, step, int(n[step])) for label, n in counts.items() for step in np.flatnonzero(n).tolist()]
        columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.string(), pa.int64(), pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["label", "step", "n"])

    if centres:
        links = distinct.select("label", "v").mapInArrow(audit, "label string, step long, n long").groupBy("label", "step").agg(F.sum("n").alias("n"))
        for label, found in links.toPandas().sort_values("step").groupby("label"):
            enough = found["n"].cumsum() >= LEAST_RECALL * found["n"].sum()
            reach[label] = max(reach[label], found["step"][enough].iloc[0] / STEPS)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard, rank, searched, source = [], [], [], []
            for i, (label, v) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                near = centres[label] @ np.frombuffer(v, "<f8") if label in centres else np.zeros(1)
                order = np.argsort(-near, kind="stable")
                wide = int(np.count_nonzero(near >= near.max() - reach.get(label, 0)))
                first = order[: max(wide, OVERLAP)].tolist()
                shard += first
                rank += range(len(first))
                searched += [first[:wide]] * len(first)
                source += [i] * len(first)
            at = pa.array(source, pa.int64())
            columns = [c.take(at) for c in batch.columns] + [pa.array(shard, pa.int64()), pa.array(rank, pa.int64()), pa.array(searched, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["label", "v", "node", "copies", "shard", "rank", "searched"])

    dealt = tables.store(
        distinct.select("label", "v", "node", "copies").mapInArrow(
            deal, "label string, v binary, node long, copies long, shard long, rank long, searched array<long>"
        )
    )

    def build(part: pd.DataFrame) -> pd.DataFrame:
        nodes, graph = part["node"].to_numpy(), build_graph(_unit(part["v"]))
        return pd.DataFrame({"node": nodes, "near": [nodes[row[row >= 0]] for row in graph]})

    lists = dealt.where(F.col("rank") < OVERLAP).groupBy("label", "shard").applyInPandas(build, "node long, near array<long>")
    united = tables.store(lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")))  # OVERLAP lists a node

    def search(part: pd.DataFrame) -> pd.DataFrame:
        part = part.assign(guest=part["rank"] >= OVERLAP).sort_values(["guest", "node"], ignore_index=True)
        x, nodes, copies, rank = _unit(part["v"]), part["node"].to_numpy(), part["copies"].to_numpy(), part["rank"].to_numpy()
        stored = int(np.count_nonzero(rank < OVERLAP))  # the others are only searched for
        if not stored:
            return pd.DataFrame({"node": nodes, "first": nodes, "links": np.zeros(len(nodes), np.int64)})
        lists = [np.asarray(near, np.int64) for near in part["near"]]
        flat = np.concatenate(lists)
        place = np.searchsorted(nodes[:stored], flat).clip(max=stored - 1)
        owner = np.repeat(np.arange(len(nodes)), [len(near) for near in lists])
        here = nodes[place] == flat
        edges = np.full((len(nodes), WIDTH), -1, np.int64)
        owner, place = owner[here], place[here]
        edges[owner, np.arange(len(owner)) - np.searchsorted(owner, owner)] = place
        graph = np.concatenate((with_reverse_edges(edges[:stored]), edges[stored:]))

        def walk(queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            i, j = search_graph(x, graph, queries, least)
            return i[j < stored], j[j < stored]

        def scan(queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return _scan(x, stored, queries, least)

        wide = part["searched"].map(len).to_numpy()
        asking = np.flatnonzero(rank < wide)
        audited = asking[:: max(1, len(asking) // AUDITED)]
        find = walk if len(walk(audited)[0]) >= LEAST_RECALL * len(scan(audited)[0]) else scan
        home = np.array([shards[0] for shards in part["searched"]])
        links, label = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        for low in range(0, len(asking), 256):
            block = asking[low : low + 256]
            i, j = find(block)
            label = merge_links(label, i, j)
            # A partner held in two shards that are both searched counts in its home.
            visited = np.zeros((len(block), max(int(home.max()), *(max(part["searched"][q]) for q in block)) + 1), bool)
            visited[np.repeat(np.arange(len(block)), wide[block]), np.concatenate(part["searched"][block].tolist())] = True
            once = (rank[j] == 0) | ~visited[np.searchsorted(block, i), home[j]]
            links += np.bincount(i[once], copies[j[once]], len(nodes)).astype(np.int64)
        return pd.DataFrame({"node": nodes, "first": nodes[label], "links": links})

    found = tables.store(dealt.join(united, "node").groupBy("label", "shard").applyInPandas(search, "node long, first long, links long"))
    roots = connected_components(found.select("node", "first"), tables)
    grouped = found.groupBy("node").agg(F.sum("links").alias("links")).join(roots, "node", "left").select("node", "links", F.coalesce("root", "node").alias("root"))
    grouped = tables.store(distinct.join(grouped, "node"))
    nodes = grouped.join(grouped.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    nodes = tables.store(nodes.select("label", "v", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id"))
    linked = unit.join(nodes, ["label", "v"]).select("vec_id", "n_links", "component_id")
    rest = vectors.where(~F.coalesce(can_link, F.lit(False))).select(F.col("vec_id").cast("long").alias("vec_id"))
    alone = rest.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
