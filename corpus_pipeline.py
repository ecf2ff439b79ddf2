"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it wrote, so a stage that fails can run
again by itself. ``run`` applies them all; ``STAGES`` lists them for callers
that schedule stages themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterwise.llm import jobs, lines, mixing, packing, quality, simhash
from meterwise.llm.stages import StageTables


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and drop those it rejects."""
    return quality.keep_good_quality(docs, quality.train_quality(docs, jobs.read(spark, sf_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of line runs that stand in several places."""
    return lines.drop_repeated_lines(docs, counts=False)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with nearly equal fingerprints."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring domains towards their target weights by repeating scarce ones up to four times; no document is dropped."""
    return mixing.mix_sources(docs, jobs.mix_levels(), jobs.MIX_WEIGHTS, budget_share=None, max_epochs=4, epoch=None)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every token in a training sequence."""
    return packing.pack_documents(docs, jobs.tokenizer_path())


STAGES = [
    ("quality", keep_good_documents),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    tables = StageTables(spark, "corpus")
    docs = jobs.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = tables.store(stage(spark, docs, sf_dir))
    return docs
