"""Weighted rendezvous hashing of records over shards.

Each shard draws a score for a record's key, and the best score wins.  A new
shard can only win records for itself, so growing the set moves no record
between the old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARDS = 16
RUNS = 1024


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, 0 to ``len(weights) - 1``, of a record; its chance is in proportion to its weight.

    The score ``-ln(u) / weight`` is exponential with the weight as its rate,
    and the smallest of such scores falls to each shard in proportion.
    """
    draws = []
    for shard, weight in enumerate(weights):
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard), F.lit("shard")), 11)
        u = (bits.cast("double") + 0.5) / float(1 << 53)
        draws.append(F.struct((-F.log(u) / F.lit(float(weight))).alias("score"), F.lit(shard).alias("shard")))
    return F.array_min(F.array(*draws))["shard"] if draws else F.lit(None).cast("int")


def number_in_shards(rows: DataFrame, shard: str, key: str, slot: str) -> DataFrame:
    """Add ``slot``, gapless from 0 in each shard.

    A shard's rows are cut into ``RUNS`` runs by a hash of the key.  Runs are
    numbered apart and shifted by the sizes of those before, so no shard has to
    pass through one task.
    """
    cut = rows.withColumn("_run", F.pmod(F.xxhash64(F.col(key), F.lit("run")), F.lit(RUNS)))
    before = Window.partitionBy(shard).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    shifts = cut.groupBy(shard, "_run").agg(F.count(F.lit(1)).alias("_n")).select(
        shard, "_run", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    own = F.row_number().over(Window.partitionBy(shard, "_run").orderBy(key))
    return cut.withColumn("_own", own).join(shifts, [shard, "_run"]).withColumn(
        slot, F.col("_shift") + F.col("_own") - 1).drop("_run", "_own", "_shift")


def assign_shards(docs: DataFrame, weights: Sequence[float] = (1.0,) * SHARDS) -> DataFrame:
    """Place every document (doc_id, text) in a shard by its doc_id.

    Returns a row per input row: ``doc_id``; ``size``, the text's UTF-8 bytes
    plus 1; ``text_crc32``; ``law`` (``key``: only the doc_id and the shards
    decide); ``shard``; ``slot``, gapless from 0 in the shard; ``grown_shard``,
    the shard if one more of mean weight were there.

    A null text has size 1 and the checksum of the empty text.  Rows that
    repeat a doc_id, or have none, share a shard and have slots of their own.
    Other columns are ignored.
    """
    grown = [*weights, sum(weights) / len(weights)]
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    placed = docs.select(
        F.col("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), grown).alias("grown_shard"))
    return number_in_shards(placed, "shard", "doc_id", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def with_shard(docs: DataFrame, weights: Sequence[float] = (1.0,) * SHARDS, name: str = "shard") -> DataFrame:
    """Whole rows of ``docs`` with their shard in a new column ``name``; no row moves."""
    if name.lower() in map(str.lower, docs.columns):
        raise ValueError(f"the documents have a column {name} already; pass another name")
    return docs.withColumn(name, rendezvous_shard(F.col("doc_id"), weights))


def write_shards(docs: DataFrame, location: str, weights: Sequence[float] = (1.0,) * SHARDS) -> None:
    """Write whole documents as Parquet to the new folder ``location``, a subfolder ``shard=N`` for each shard."""
    with_shard(docs, weights).hint("rebalance", "shard").write.partitionBy("shard").parquet(location)
