"""Exact deduplication in the manner of a Grace hash join.

Records are dealt to buckets by a hash of their text.  A bucket whose texts
exceed the memory set for one is dealt out again with another hash, until all
fit; the shuffle's files hold the records between.  Then each bucket fills one
open-addressing table, which compares complete texts.  Every task first merges
the copies that it reads, so a text that fills a third of the corpus reaches
its bucket a few times only.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.staging import staged

BUCKET_BYTES = 64 << 20
SPLIT = 16

RECORD = "doc_id long, text_sha256 string, size long, copies long, last_id long, text string"
CONTENT = "text_sha256 string, keep_id long, group_size long"


class ContentTable:
    """Open addressing with linear probing: complete texts to their copies and largest id."""

    def __init__(self) -> None:
        self.slots = [-1] * 1024
        self.hashes: list[int] = []
        self.texts: list[bytes] = []
        self.copies: list[int] = []
        self.last: list[int | None] = []

    def _place(self, key: int, text: bytes) -> int:
        """The slot that holds ``text``, or the free one where it belongs."""
        at = key % len(self.slots)
        while (entry := self.slots[at]) >= 0:
            if self.hashes[entry] == key and self.texts[entry] == text:
                return at
            at = (at + 1) % len(self.slots)
        return at

    def add(self, key: int, text: bytes, copies: int, last: int | None) -> int:
        """Count ``copies`` of ``text``; returns its entry."""
        at = self._place(key, text)
        entry = self.slots[at]
        if entry >= 0:
            self.copies[entry] += copies
            known = self.last[entry]
            self.last[entry] = last if known is None else known if last is None else max(known, last)
            return entry
        self.slots[at] = entry = len(self.texts)
        for held, value in ((self.hashes, key), (self.texts, text), (self.copies, copies), (self.last, last)):
            held.append(value)
        if 2 * len(self.texts) > len(self.slots):
            self.slots = [-1] * (2 * len(self.slots))
            for k, (own, content) in enumerate(zip(self.hashes, self.texts, strict=True)):
                self.slots[self._place(own, content)] = k
        return entry


def _merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document; of equal texts in a batch only the first row carries the text and counts."""
    for batch in batches:
        ids = batch.column("doc_id").to_pylist()
        texts = pc.ascii_lower(pc.fill_null(batch.column("text"), ""))
        table, rows, digests = ContentTable(), [], []
        for k, text in enumerate(texts):
            content = text.as_buffer().to_pybytes()
            digest = hashlib.sha256(content)
            entry = table.add(int.from_bytes(digest.digest()[:8]), content, 1, ids[k])
            if entry == len(rows):
                rows.append(k)
            digests.append(digest.hexdigest())
        first = {k: entry for entry, k in enumerate(rows)}
        heads = [first.get(k) for k in range(len(ids))]
        yield pa.record_batch({
            "doc_id": pa.array(ids, pa.int64()),
            "text_sha256": pa.array(digests, pa.string()),
            "size": pa.array([0 if h is None else len(table.texts[h]) + 64 for h in heads], pa.int64()),
            "copies": pa.array([0 if h is None else table.copies[h] for h in heads], pa.int64()),
            "last_id": pa.array([None if h is None else table.last[h] for h in heads], pa.int64()),
            "text": texts.take(pa.array([k if h is not None else None for k, h in enumerate(heads)], pa.int64())),
        })


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fill one table with a bucket's records, a batch at a time."""
    table, digests = ContentTable(), {}
    for batch in batches:
        columns = (batch.column(name).to_pylist() for name in ("text_sha256", "copies", "last_id"))
        for text, digest, copies, last in zip(batch.column("text"), *columns, strict=True):
            entry = table.add(int(digest[:16], 16), text.as_buffer().to_pybytes(), copies, last)
            if digests.setdefault(digest, entry) != entry:
                raise ValueError(f"two texts have the SHA-256 {digest}")
    yield pa.record_batch({
        "text_sha256": pa.array(list(digests), pa.string()),
        "keep_id": pa.array([table.last[e] for e in digests.values()], pa.int64()),
        "group_size": pa.array([table.copies[e] for e in digests.values()], pa.int64()),
    })


def in_buckets(records: DataFrame, bucket_bytes: int) -> DataFrame:
    """``records`` with a ``bucket`` whose texts have up to ``bucket_bytes``, or are all the same text."""
    total = records.agg(F.sum("size")).first()[0] or 0
    buckets = 1 + 2 * total // bucket_bytes
    placed = records.withColumn("bucket", F.pmod(F.xxhash64("text_sha256"), F.lit(buckets)))
    for level in itertools.count(1):
        full = staged(
            placed.groupBy("bucket").agg(
                F.sum("size").alias("size"), F.min("text_sha256").alias("low"), F.max("text_sha256").alias("high"))
            .filter((F.col("size") > bucket_bytes) & (F.col("low") != F.col("high")))
            .select("bucket", F.lit(level).alias("again")), "full-buckets")
        if full.isEmpty():
            return placed
        part = F.pmod(F.xxhash64("text_sha256", "again"), F.lit(SPLIT))
        placed = placed.join(full, "bucket", "left").withColumn(
            "bucket", F.when(F.col("again").isNull(), F.col("bucket"))
            .otherwise(F.xxhash64("bucket", "again", part))).drop("again")


def exact_duplicates(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Groups of documents (doc_id long, text string) whose texts are equal but for the case of A-Z.

    Returns a row per input row: ``doc_id``; ``keep_id``, the largest doc_id of
    the group; ``group_size`` in rows; ``kept``, whether this row stays; and
    ``text_sha256`` of the lower-cased text.

    Null counts as the empty text.  Rows that repeat a doc_id and a text are
    the same document and share its result.  A null doc_id ranks below all
    others.  Other columns are ignored.
    """
    records = staged(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_merge_copies, RECORD),
        "records")
    groups = in_buckets(records.filter("text is not null"), bucket_bytes).select(
        "bucket", "text_sha256", "copies", "last_id", "text").groupBy("bucket").applyInArrow(_build, CONTENT)
    return records.select("doc_id", "text_sha256").join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
