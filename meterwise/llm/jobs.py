"""Jobs that apply the operators to a folder of tables.

Each takes the session and a folder holding ``documents.parquet``,
``labels.parquet`` and ``embeddings.parquet``, and works on whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm import (
    byte_pairs,
    hard_negatives,
    licences,
    lines,
    mixing,
    nearest,
    packing,
    passages,
    quality,
    ranked_search,
    simhash,
    toxicity,
    vector_graph,
)

#: The largest source is crawled text; all others count as curated.
CRAWLED_SOURCES = ["src0"]
#: Weights among siblings of the domain, language and source tree; nodes not named weigh 1.
MIX_WEIGHTS = {
    ("crawl",): 0.3,
    ("curated",): 0.7,
    ("crawl", "en"): 3.0,
    ("curated", "en"): 3.0,
}
TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def mix_levels() -> list[Column]:
    domain = F.when(F.col("source").isin(CRAWLED_SOURCES), "crawl").otherwise("curated")
    return [domain, F.col("lang"), F.col("source")]


def tokenizer_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names, on the driver and on every executor."""
    return f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"


def _in_fold(folds: int, fold: int) -> Column:
    """A fixed share of documents, told by a checksum of their id, kept out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def _scores(scored: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a model that never saw the held-out quarter's labels."""
    docs, held_out = read(spark, folder, "documents"), _in_fold(4, 2)
    model = quality.train_quality(docs, read(spark, folder, "labels").where(~held_out))
    return _scores(quality.score_quality(docs, model), held_out, quality.ACCEPT_FROM)


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licences.find_licences(read(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of every document stands in training sequences of 2048 tokens."""
    return packing.pack_documents(read(spark, folder, "documents"), tokenizer_path())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a training mixture as large as the corpus; scarce sources repeat up to four times."""
    return mixing.mix_sources(read(spark, folder, "documents"), mix_levels(), MIX_WEIGHTS)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without later copies of repeated line runs."""
    return lines.drop_repeated_lines(read(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, by a model that never saw the held-out third's labels."""
    docs, held_out = read(spark, folder, "documents"), _in_fold(3, 1)
    model = toxicity.train_toxicity(docs, read(spark, folder, "labels").where(~held_out))
    return _scores(toxicity.score_toxicity(docs, model), held_out, toxicity.FLAG_FROM)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read(spark, folder, "embeddings")
    return nearest.top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return vector_graph.near_duplicate_vectors(read(spark, folder, "embeddings"), least=0.93)


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when passages that earlier documents hold are removed, with a digest of the rest."""
    return passages.drop_repeated_passages(read(spark, folder, "documents"), min_bytes=50).drop("kept")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids, and of the text that they decode to."""
    ranks = f"{os.environ['TOKENIZER_DIR']}/{RANKS_FILE}"
    coded = byte_pairs.decode_documents(byte_pairs.encode_documents(read(spark, folder, "documents"), ranks), ranks)
    written = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(written, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item's words best, to inspect for leaked test questions."""
    return ranked_search.rank_documents(read(spark, folder, "benchmark"), read(spark, folder, "documents"), k=20)


def training_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector; every seventh vector's label is moved on by one, as a wrong label would."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read(spark, folder, "embeddings").withColumn("label", moved)
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)
