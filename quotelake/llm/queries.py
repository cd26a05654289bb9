"""The corpus operators applied to whole tables of a folder: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import (
    curriculum,
    decontaminate,
    exact_dedup,
    jaccard_join,
    language_id,
    licenses,
    line_templates,
    packing,
    pseudo_likelihood,
    sharding,
    warc,
)
from quotelake.session import new_location


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return jaccard_join.ngram_jaccard_join(_documents(spark, tables_dir))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat a text, and which row of each group stays."""
    return exact_dedup.exact_duplicates(_documents(spark, tables_dir))


def shard_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document."""
    return sharding.assign_shards(_documents(spark, tables_dir))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document a curriculum over all sources reads, sorted by when it is first read."""
    mixed = curriculum.mix_sources(_documents(spark, tables_dir))
    return (
        mixed.withColumn("first_position", F.array_min("positions"))
        .repartitionByRange(F.col("first_position"), F.col("doc_id"))
        .sortWithinPartitions("first_position", "doc_id")
        .select("doc_id", "size", "source_size", "target", "taken", "first_position")
    )


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of training."""
    docs = _documents(spark, tables_dir)
    model = language_id.train_language_model(docs.filter(language_id.fold() != 2))
    held_out = F.coalesce(language_id.fold() == 2, F.lit(False)).alias("held_out")
    return language_id.identify_language(docs, model).select("doc_id", held_out, "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that stand in documents."""
    return decontaminate.benchmark_matches(
        _documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def licenses_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and labels of every document."""
    return licenses.license_scan(_documents(spark, tables_dir))


def documents_without_template_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return line_templates.drop_template_lines(_documents(spark, tables_dir))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC files and report each from the merged index of these.

    The table has no capture times; page ids count up in the order of capture,
    so each page gets a second of its own.
    """
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").withColumn(
        "captured_at", F.timestamp_seconds(F.lit(1_700_000_000) + F.pmod("page_id", F.lit(10**9))))
    return warc.archive_pages(pages, new_location(spark, "warc")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked pseudo-likelihood of every document under a network trained on all of them."""
    return pseudo_likelihood.pseudo_likelihood(_documents(spark, tables_dir))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every document's tokens in sequences of 4096.

    The tokenizer comes from ``tokenizer_dir``, by default the folder that the
    environment variable TOKENIZER_DIR names.  Its token 1 ends documents.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        packed = packing.pack_documents(_documents(spark, tables_dir), file.read(), end_id=1)
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


#: What ``exact_duplicates`` returns, as SQL over the same table.
EXACT_DUPLICATES_SQL = """
WITH normalised AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
  FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(body) AS text_sha256
FROM normalised
WINDOW same AS (PARTITION BY body)
"""
