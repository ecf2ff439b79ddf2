"""Mixing sources to target weights, down a tree such as domain, language, source.

Weights divide a token budget among the children of each tree node. A child
with too little text gets what it has; its siblings share the rest by weight,
and only what a whole branch cannot use goes to the branch's own siblings.
Each leaf then takes its budget from its documents in a seeded random order:
whole epochs first, then the start of one more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.llm.stages import StageTables
from meterwise.sizing import broadcast_if_small

BYTES_PER_TOKEN = 4
#: Slices of a leaf's random order; only the slice that holds the cut is sorted.
SLICE_BITS = 12


def estimated_tokens(text: str = "text") -> Column:
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / BYTES_PER_TOKEN)


def _share_out(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """``budget`` for each node: its parent's ``total``, by ``weight``, at most its ``capacity``.

    All children fill up at a rate in proportion to their weights. In the order
    in which they fill, the level at which the total is used up follows from
    running sums.
    """
    by_fill = Window.partitionBy(*parents).orderBy(F.col("capacity") / F.col("weight"), "node").rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy(*parents)
    before, weight_before = (F.coalesce(F.sum(c).over(by_fill), F.lit(0.0)) for c in ("capacity", "weight"))
    level = (F.col("total") - before) / (F.sum("weight").over(everyone) - weight_before)
    leveled = nodes.withColumn("level", level).withColumn("fills", F.col("capacity") <= F.col("level") * F.col("weight"))
    open_level = F.max(F.when(~F.col("fills"), F.col("level"))).over(everyone)
    return leveled.withColumn(
        "budget", F.when(F.col("fills") | open_level.isNull(), F.col("capacity")).otherwise(open_level * F.col("weight"))
    )


def _add_repeats(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """``budget`` for each node: all that it holds, and what its parent's ``total`` has beyond that, shared out for repeats."""
    held = F.sum("available").over(Window.partitionBy(*parents))
    room = nodes.withColumns({"total": F.col("total") - held, "capacity": F.col("capacity") - F.col("available")})
    return _share_out(room, parents).withColumn("budget", F.col("budget") + F.col("available"))


def leaf_budgets(leaves: DataFrame, levels: int, weights: dict[tuple[str, ...], float], budget: Column | None) -> DataFrame:
    """``(l0 .. ln, available, budget)`` from leaves ``(l0 .. ln, available, capacity)``.

    ``weights`` maps a path from the top, such as ``("web", "en")``, to the
    node's weight among its siblings; unnamed nodes weigh 1. ``budget`` is an
    aggregate of the top nodes. With None nothing is cut: the top node that
    holds most for its weight stays as it is, and the others repeat to match it.
    """
    table = F.create_map(*[x for path, w in weights.items() for x in (F.lit("\x1f".join(path)), F.lit(float(w)))]) if weights else None
    upper: DataFrame | None = None
    for depth in range(levels):
        path = [f"l{i}" for i in range(depth + 1)]
        node = F.concat_ws("\x1f", *path)
        nodes = leaves.groupBy(*path).agg(F.sum("capacity").alias("capacity"), F.sum("available").alias("available"))
        nodes = nodes.withColumn("node", node).withColumn("weight", F.coalesce(table[F.col("node")], F.lit(1.0)) if weights else F.lit(1.0))
        nodes = nodes.where("weight > 0")
        if upper is not None:
            nodes = nodes.join(upper, path[:-1])
            shared = (_add_repeats if budget is None else _share_out)(nodes, path[:-1])
        elif budget is None:
            matched = F.max(F.col("available") / F.col("weight")).over(Window.partitionBy(F.lit(0))) * F.col("weight")
            shared = nodes.withColumn("budget", F.greatest("available", F.least("capacity", matched)))
        else:
            nodes = nodes.withColumn("top", F.lit(0)).join(F.broadcast(nodes.agg(budget.alias("total"))))  # one row
            shared = _share_out(nodes, ["top"])
        upper = shared.select(*path, F.col("budget").alias("total"))
        result = shared.select(*path, "available", "budget")
    return result


def token_shares(docs: DataFrame, level: Column) -> DataFrame:
    """``(node, tokens, share)``: how the estimated tokens of ``docs`` spread over the values of ``level``."""
    tokens = docs.groupBy(level.alias("node")).agg(F.sum(estimated_tokens()).alias("tokens"))
    return tokens.withColumn("share", F.col("tokens") / F.sum("tokens").over(Window.partitionBy(F.lit(0))))


def mix_sources(
    docs: DataFrame,
    levels: list[Column],
    weights: dict[tuple[str, ...], float],
    budget_share: float | None = 1.0,
    max_epochs: int = 4,
    seed: int = 17,
    epoch: str | None = "epoch",
) -> DataFrame:
    """``docs`` in the asked mixture; the column ``epoch`` (from 0) tells repeats of a document apart.

    It takes the place of a column of that name in ``docs``; None leaves it out.

    The budget is ``budget_share`` times the estimated tokens of all documents.
    With None every document is kept: no text is cut to make room for repeats
    of another. The top nodes that hold too little for their weights repeat
    until they match the others, as far as ``max_epochs`` lets them.
    No document is used more than ``max_epochs`` times. A leaf's part epoch
    ends before the document that would exceed its budget. Null levels count as
    an empty name. Documents without text cost nothing: they come with every
    whole epoch, and in a part epoch if their turn comes before the cut. Rows
    that share a ``doc_id``, or have none, take one turn together. Nodes with
    weight 0 are left out.
    """
    tables = StageTables(docs.sparkSession, "mixing")
    names = [f"l{i}" for i in range(len(levels))]
    paths = [F.coalesce(level.cast("string"), F.lit("")).alias(name) for name, level in zip(names, levels)]
    turns = tables.store(docs.select(*paths, "doc_id", estimated_tokens().alias("tokens")))
    leaves = turns.groupBy(*names).agg(F.sum("tokens").cast("double").alias("available"))
    leaves = tables.store(leaves.withColumn("capacity", F.col("available") * max_epochs))
    budget = None if budget_share is None else F.sum("available") * budget_share
    plan = leaf_budgets(leaves, len(levels), weights, budget)
    whole = F.when(F.col("available") > 0, F.floor(F.col("budget") / F.col("available") + 1e-9)).otherwise(1).cast("int")
    plan = plan.withColumn("epochs", F.least(whole, F.lit(max_epochs)))
    plan = broadcast_if_small(
        tables.store(plan.select(*names, "epochs", (F.col("budget") - F.col("epochs") * F.col("available")).alias("left_over")))
    )

    turn = F.xxhash64(F.lit(seed), "epochs", "doc_id")
    part = F.shiftrightunsigned(turn.bitwiseXOR(F.lit(-(2**63))), 64 - SLICE_BITS)
    dealt = turns.join(plan, names).withColumn("turn", turn).withColumn("part", part)
    leaf = Window.partitionBy(*names)
    slices = dealt.groupBy(*names, "part").agg(F.sum("tokens").alias("tokens"), F.first("left_over").alias("left_over"))
    upto = F.sum("tokens").over(leaf.orderBy("part"))
    cut = (
        slices.withColumn("upto", upto)
        .where("upto > left_over")
        .groupBy(*names)
        .agg(F.min(F.struct("part", (F.col("upto") - F.col("tokens")).alias("before"))).alias("cut"))
        .select(*names, F.col("cut.part").alias("cut_part"), F.col("cut.before").alias("before"))
    )
    cut = broadcast_if_small(tables.store(cut))
    near_cut = dealt.join(cut, names).where("part = cut_part").groupBy(*names, "turn").agg(
        F.sum("tokens").alias("tokens"), F.first("before").alias("before"), F.first("left_over").alias("left_over")
    )
    ends = (
        near_cut.withColumn("upto", F.col("before") + F.sum("tokens").over(leaf.orderBy("turn")))
        .where("upto > left_over")
        .groupBy(*names)
        .agg(F.min("turn").alias("end"))
    )
    ends = broadcast_if_small(tables.store(ends))

    own = [F.col(c) for c in docs.columns]
    chosen = docs.select(F.struct(*own).alias("doc"), *paths).join(plan, names).join(ends, names, "left")
    turn = F.xxhash64(F.lit(seed), "epochs", F.col("doc.doc_id"))
    again = F.when(F.col("end").isNull() | (turn < F.col("end")), 1).otherwise(0)
    uses = F.least(F.col("epochs") + again, F.lit(max_epochs))
    repeats = F.explode(F.when(uses > 0, F.sequence(F.lit(0), uses - 1)).otherwise(F.array().cast("array<int>")))
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if epoch is None or c.lower() != epoch.lower()]
    return chosen.select("doc", repeats.alias("use")).select(*kept, *([F.col("use").alias(epoch)] if epoch else []))
