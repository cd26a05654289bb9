"""Prepare a corpus for training: each stage reads what the one before has kept.

Run it over a folder of tables with ``run(spark, tables_dir)``.  Rows without a
doc_id end at the first stage, since nothing could refer to them later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.curriculum import in_training_order
from quotelake.llm.decontaminate import benchmark_matches
from quotelake.llm.jaccard_join import ngram_jaccard_join
from quotelake.llm.language_id import UNKNOWN, fold, identify_language, train_language_model
from quotelake.llm.sharding import with_shard
from quotelake.llm.staging import staged

#: Documents whose likeliest language has less than this probability are rejected.
LEAST_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents in a language that the labels teach; texts without letters go."""
    model = train_language_model(docs.filter(fold() != 2))
    found = identify_language(docs, model)
    sure = found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return docs.join(sure.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group; of rows that repeat an id, one."""
    first = ngram_jaccard_join(docs).filter("doc_id = class_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = benchmark_matches(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return docs.join(staged(found.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and leave out documents until sources have their target weights, in training order."""
    return in_training_order(docs)


def sharded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each document's shard; all readings of a document share it.

    The column is ``shard``, with underscores in front where documents have one already.
    """
    name = "shard"
    while name in docs.columns:
        name = f"_{name}"
    return with_shard(docs, name=name)


STAGES = [
    ("language", known_language),
    ("near-duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("mix", mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
