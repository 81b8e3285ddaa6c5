"""Corpus jobs over a folder of Parquet tables, each taking ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import quality, toxicity
from tillroll.llm.decontaminate import find_passages
from tillroll.llm.jaccard_join import near_duplicates
from tillroll.llm.labelled import held_out, training_texts
from tillroll.llm.lookup_clusters import cluster_vectors
from tillroll.llm.mixing import mix_sources
from tillroll.llm.neighbours import nearest_neighbours
from tillroll.llm.personal_data import find_personal_data, train_field
from tillroll.llm.sharding import assign_shards
from tillroll.llm.source_audit import audit_sources
from tillroll.llm.token_counts import apply_edits, count_tokens, redactions
from tillroll.llm.warc import archive_pages
from tillroll.sources.tables import read_table

# Text bytes of one training shard.
SHARD_BYTES = 16 << 20


def passage_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat benchmark passages, and the items they come from."""
    found = find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, with no shard over the byte limit."""
    return assign_shards(read_table(spark, folder, "documents"), SHARD_BYTES, keep=["doc_id"])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mix_sources(read_table(spark, folder, "documents"), keep=["doc_id"])


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of documents that share most of their five-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"))


def _marked(scored: DataFrame, threshold: float) -> DataFrame:
    """Scores with the decision at a threshold, and which documents training never saw."""
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, folder, "documents")
    examples = training_texts(docs, read_table(spark, folder, "labels"), "quality", quality.TRAINING_TEXTS)
    return _marked(quality.score_quality(docs, quality.train_quality(examples)), 0.5)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, folder, "documents")
    examples = training_texts(docs, read_table(spark, folder, "labels"), "toxic", toxicity.TRAINING_TEXTS)
    return _marked(toxicity.score_toxicity(docs, toxicity.train_toxicity(examples)), toxicity.THRESHOLD)


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), "vec_id % 20 = 0")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to web archives, as they read back."""
    return archive_pages(read_table(spark, folder, "pages"))


def token_counts_after_redaction(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document before and after personal data is blanked out.

    Only the blocks of pre-tokens that a redaction touches are encoded again.  The rank file
    lies in the folder that TOKENIZER_DIR names.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    counted = count_tokens(read_table(spark, folder, "documents"), ranks)
    counted = counted.withColumn("edits", redactions(F.col("text")))
    return apply_edits(counted, ranks).select("doc_id", "n_tokens", "n_encoded")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: what the patterns match, and spans found by context."""
    docs = read_table(spark, folder, "documents")
    return find_personal_data(docs, train_field(docs))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the word use of each source is from others of its language, and by which terms."""
    return audit_sources(read_table(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding after three rounds of k-means on whole numbers."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
