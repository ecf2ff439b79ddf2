"""Removing repeated runs of lines, such as boilerplate and quoted passages.

A document is a sequence of line ids (hashes of its lines that are not blank),
and each place in it starts a suffix. Suffixes that share their first ``n``
line ids are one interval of the suffix array, named by a hash. Prefix doubling
names the intervals of ``2n`` lines by pairs of names: a suffix's own, and that
of the suffix ``n`` lines on. Only suffixes that still share a prefix with
another one go on to the next round, so work shrinks as prefixes grow, and it
ends with the longest repeated run.

The earliest suffix of an interval is the copy to keep; the others start later
copies. Neighbouring places whose longest shared prefixes lead to neighbouring
places of one earlier document make up one maximal run. Documents that repeat
an earlier one as a whole are told first and need no suffixes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.llm.stages import StageTables

#: Shortest repeated run, in lines that are not blank; must be a power of two.
MIN_LINES = 2
#: Characters from which a single line is a run: shorter ones, such as headings and list items, may repeat by chance.
LONG_LINE = 50


def _place() -> Column:
    return F.struct("doc_id", "key", "at")


def _solid_lines(text: str) -> Column:
    """Lines that are not blank, each with its number in the text, from 0."""
    numbered = F.transform(F.split(text, "\n"), lambda line, i: F.struct(i.alias("i"), line.alias("line")))
    return F.filter(numbered, lambda x: F.trim(x["line"]) != "")


def _is_long(line: Column) -> Column:
    return F.length(line) >= LONG_LINE


def _shared(named: DataFrame, tables: StageTables) -> DataFrame:
    """Suffixes whose interval holds others too, with its earliest place as ``first``."""
    intervals = named.groupBy("name").agg(F.min(_place()).alias("first"), F.max(_place()).alias("last"))
    return tables.store(named.join(intervals.where("first <> last").select("name", "first"), "name"))


def repeated_runs(rows: DataFrame, tables: StageTables, min_lines: int = MIN_LINES) -> DataFrame:
    """``(key, start, end, first)``: maximal runs of lines that also stand earlier.

    ``rows`` has ``key``, ``doc_id`` and ``text``. Lines are numbered from 0
    without blank ones; ``end`` is behind the run, and ``first`` is the earlier
    place: ``(doc_id, key, at)``.
    """
    lines = rows.select("key", "doc_id", F.posexplode(F.transform(_solid_lines("text"), lambda x: x["line"])).alias("at", "line"))
    single = tables.store(lines.select("key", "doc_id", "at", F.xxhash64("line").alias("name"), _is_long(F.col("line")).alias("long")))
    shared = _shared(single, tables)
    later, length = ~_place().eqNullSafe(F.col("first")), 1
    found = shared.where(later & F.col("long")).select("key", "at", F.lit(length).alias("length"), "first")
    while not shared.isEmpty():
        ahead = Window.partitionBy("key").orderBy("at").rangeBetween(length, length)
        pairs = shared.select("key", "doc_id", "at", "name", F.first("name").over(ahead).alias("next")).where("next is not null")
        shared = _shared(pairs.select("key", "doc_id", "at", F.xxhash64("name", "next").alias("name")), tables)
        length *= 2
        if length >= min_lines:
            found = found.unionByName(shared.where(later).select("key", "at", F.lit(length).alias("length"), "first"))

    by_place = Window.partitionBy("key").orderBy("at")
    longest = found.repartition("key").groupBy("key", "at").agg(F.max_by(F.struct("length", "first"), "length").alias("m")).select("key", "at", "m.*")
    before = F.lag(F.struct("at", "length", "first")).over(by_place)
    goes_on = (
        (before["at"] == F.col("at") - 1)
        & (before["length"] == F.col("length"))
        & (before["first"]["key"] == F.col("first.key"))
        & (before["first"]["at"] == F.col("first.at") - 1)
    )
    run = F.sum(F.when(goes_on, 0).otherwise(1)).over(by_place)
    runs = longest.withColumn("run", run).groupBy("key", "run").agg(
        F.min("at").alias("start"), F.max(F.col("at") + F.col("length")).alias("end"), F.min_by("first", "at").alias("first")
    )
    covered = F.max("end").over(Window.partitionBy("key").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    return runs.withColumn("covered", covered).where("covered is null or end > covered").select("key", "start", "end", "first")


def drop_repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES, counts: bool = True) -> DataFrame:
    """``docs`` without later copies of repeated line runs.

    With ``counts``, the columns ``n_lines`` and ``n_removed`` are added, in
    place of columns of these names in ``docs``.

    A run of at least ``min_lines`` lines, or a single line of ``LONG_LINE``
    characters or more, is removed if it also stands earlier, in a document
    with a smaller ``doc_id`` or further up in the same one; the first copy of
    every line stays. Blank lines are not compared and stay, unless nothing
    else is left, which gives an empty text. Null
    texts stay null with 0 lines. Every row and column stays; rows that repeat
    id and text are one document and keep the same lines. ``n_chars``, if
    there is one, follows the new text.
    """
    tables = StageTables(docs.sparkSession, "lines")
    # Rows are told apart by id and text. A key by text alone would bring all copies of one text to one task.
    rows = tables.deal(
        docs.select(
            F.xxhash64("doc_id", "text").alias("key"), F.xxhash64("text").alias("text_key"), F.struct(*docs.columns).dropFields("text").alias("row"), "text"
        ),
        "key",
    )
    texts = rows.where("text is not null").select("key", "text_key", F.col("row.doc_id").cast("long").alias("doc_id"))
    firsts = texts.groupBy("text_key").agg(F.min(F.struct("doc_id", "key")).alias("first"))
    firsts = tables.store(firsts.select("first.key").distinct())
    single = rows.join(firsts, "key").select("key", F.col("row.doc_id").cast("long").alias("doc_id"), "text")
    runs = repeated_runs(single, tables, min_lines).groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("runs"))
    known = firsts.join(runs, "key", "left").select("key", F.coalesce("runs", F.array().cast(runs.schema["runs"].dataType)).alias("runs"))
    joined = rows.join(tables.store(known), "key", "left").withColumns({"lines": F.split("text", "\n"), "solid": _solid_lines("text")})

    in_runs = F.flatten(F.transform("runs", lambda r: F.transform(F.slice("solid", r["start"] + 1, r["end"] - r["start"]), lambda x: x["i"])))
    whole = F.transform(F.filter("solid", lambda x: _is_long(x["line"]) | (F.size("solid") >= min_lines)), lambda x: x["i"])
    removed = F.array_distinct(F.when(F.col("runs").isNull(), whole).otherwise(in_runs))
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed"), lambda i: F.get("lines", i))
    rest = F.when(F.exists(kept, lambda line: F.trim(line) != ""), F.array_join(kept, "\n")).otherwise("")
    changed = joined.withColumn("removed", removed).select(
        "row", F.when(F.size("removed") > 0, rest).otherwise(F.col("text")).alias("text"), F.size("lines").alias("n_lines"), F.size("removed").alias("n_removed")
    )
    columns = [
        F.col("text").alias(c) if c == "text" else F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col("row")[c].alias(c)
        for c in docs.columns
        if not (counts and c.lower() in ("n_lines", "n_removed"))
    ]
    if counts:
        columns += [F.greatest(F.coalesce(c, F.lit(0)), F.lit(0)).alias(c) for c in ("n_lines", "n_removed")]
    return changed.select(*columns)
