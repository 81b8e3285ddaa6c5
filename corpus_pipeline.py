"""From raw documents to training shards.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, folder)``, where ``docs``
is what the stage before it kept, and returns a DataFrame.  ``run`` writes every stage's
result to the shared folder and reads it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontaminate import find_passages
from tillroll.llm.jaccard_join import near_duplicates
from tillroll.llm.labelled import training_texts
from tillroll.llm.mixing import mix_sources
from tillroll.llm.queries import SHARD_BYTES
from tillroll.llm.sharding import assign_shards
from tillroll.llm.toxicity import TRAINING_TEXTS, drop_toxic, train_toxicity
from tillroll.operators.joins import bounded_broadcast
from tillroll.session import new_workspace
from tillroll.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with a toxic passage."""
    examples = training_texts(docs, read_table(spark, folder, "labels"), "toxic", TRAINING_TEXTS)
    return drop_toxic(docs, train_toxicity(examples))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Rows without an id stay.  Of rows that repeat an id, one stays.
    """
    groups = near_duplicates(docs)
    copies = bounded_broadcast(groups.where("doc_id <> component_id").select("doc_id").distinct())
    repeated = bounded_broadcast(
        groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    kept = docs.join(copies, "doc_id", "left_anti")
    return kept.join(repeated, "doc_id", "left_anti").unionByName(
        kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = find_passages(docs, read_table(spark, folder, "benchmark"))
    leaks = found.where("contaminated").select("doc_id").distinct()
    return docs.join(bounded_broadcast(leaks), "doc_id", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out or repeat documents so that sources meet their target weights."""
    mixed = mix_sources(docs).where("times > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times")))).select(docs.columns)


def cut_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Assign every document to a shard of bounded size."""
    return assign_shards(docs, SHARD_BYTES)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("source mix", mix_to_weights),
    ("shards", cut_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; returns them with their shards."""
    docs = read_table(spark, folder, "documents")
    results = new_workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{results}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
