"""The corpus pipeline on made-up documents, odd rows among them."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_on_repeated_rows(spark, sf0001):
    """Every document twice, and a column named as the one that sharding adds."""
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    twice = docs.unionByName(docs).withColumn("shard", F.lit("mine"))
    kept = corpus_pipeline.without_near_duplicates(spark, twice, sf0001)
    assert kept.columns == twice.columns
    assert kept.count() == kept.select("doc_id").distinct().count() == corpus_pipeline.without_near_duplicates(
        spark, docs, sf0001).count() > 0
    sharded = corpus_pipeline.sharded(spark, kept, sf0001)
    assert sharded.columns == [*twice.columns, "_shard"]
    assert {row["shard"] for row in sharded.select("shard").distinct().collect()} == {"mine"}


def test_empty_documents(spark, sf0001, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
