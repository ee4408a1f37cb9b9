"""The training corpus in five stages, from raw documents to shards.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps. ``run`` writes every
stage's result and reads it again for the next one, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patchwell.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from patchwell.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    scores = toxicity.toxicity_scores(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.join(scores.where("score >= 0.5"), "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the least id of each class of near-duplicates."""
    copies = near_duplicates.classes(docs).where("doc_id != class_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontamination.find_items(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents in the proportions of the mix, some cut and some there more than once."""
    return mixing.mixed_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with their shard."""
    return sharding.assign_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mix_sources", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the sharded corpus."""
    docs, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
