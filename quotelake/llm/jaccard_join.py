"""Near-duplicate join on word n-grams: MinHash candidates, Bayesian pruning, exact verification.

1. Texts with the same run of words become one *class*; only its smallest
   ``doc_id`` goes on, with the number of copies.
2. Each class gets a MinHash signature.  Classes that agree on all rows of
   some band share a bucket.
3. Within a bucket, signatures are compared a few values at a time, and a pair
   is dropped as soon as the posterior probability that its similarity reaches
   the threshold falls below the tolerance.  What is left of a bucket is
   written as a spanning forest, never as all of its pairs.
4. Inside each component of those forests every pair is verified on the full
   n-gram sets.  Per document, the links are counted and the group is named.

Large buckets and components are cut into blocks, and each pair of blocks is a
row group of its own, so no task gets an unbounded group.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.components import connected_components
from quotelake.llm.staging import staged
from quotelake.llm.words import mix, shingle_hashes, word_hashes

WIDTH = 5
THRESHOLD = 0.8
BANDS, ROWS = 30, 5
TOLERANCE = 1e-6
STEP = 30
BLOCK = 512
#: Characters of text that a block holds, about; one text alone may have more.
BLOCK_CHARS = 8 << 20
CELL_ROWS = 4096

_RNG = np.random.default_rng(1)
_FACTORS = _RNG.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_FLIPS = _RNG.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)


def minhashes(runs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A row of MinHash values for each text; every text needs one run at least."""
    out = np.empty((len(starts) - 1, BANDS * ROWS), dtype=np.uint32)
    short = (runs >> np.uint64(32)).astype(np.uint32)
    scratch = np.empty_like(short)
    for k in range(BANDS * ROWS):
        np.bitwise_xor(short, _FLIPS[k], out=scratch)
        np.multiply(scratch, _FACTORS[k], out=scratch)
        out[:, k] = np.minimum.reduceat(scratch, starts[:-1])
    return out


@functools.lru_cache(maxsize=8)
def least_matches(threshold: float, tolerance: float) -> tuple[int, ...]:
    """For 1, 2, ... compared signature bytes, the fewest equal ones that keep a pair.

    The similarity has a uniform prior.  Two bytes are equal with probability
    ``s + (1 - s) / 256`` at similarity ``s``.
    """
    s = (np.arange(4000) + 0.5) / 4000
    equal = s + (1 - s) / 256
    least = []
    for n in range(1, BANDS * ROWS + 1):
        m = np.arange(n + 1)[:, None]
        logs = m * np.log(equal) + (n - m) * np.log1p(-equal)
        weight = np.exp(logs - logs.max(axis=1, keepdims=True))
        posterior = weight[:, s >= threshold].sum(axis=1) / weight.sum(axis=1)
        least.append(int((posterior >= tolerance).argmax()))
    return tuple(least)


def _pieces(starts: np.ndarray, most: int = 1 << 17) -> Iterator[tuple[int, int]]:
    """Ranges of texts that have about ``most`` runs together."""
    at, n = 0, len(starts) - 1
    while at < n:
        end = max(at + 1, int(np.searchsorted(starts, starts[at] + most)) - 1)
        yield at, min(end, n)
        at = min(end, n)


def _sketch(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """doc_id, two sums that identify the text's runs of words, signature bytes and band keys."""
    for batch in batches:
        words, starts = word_hashes(batch.column("text"))
        for lo, hi in _pieces(starts):
            own = starts[lo: hi + 1] - starts[lo]
            runs, places = shingle_hashes(words[starts[lo]: starts[hi]], own, width)
            full = np.flatnonzero(np.diff(places))
            if not len(full):
                continue
            bounds = np.append(places[:-1][full], places[-1])
            order = mix(runs + np.arange(len(runs), dtype=np.uint64)
                        - np.repeat(bounds[:-1], np.diff(bounds)).astype(np.uint64))
            one = np.add.reduceat(order, bounds[:-1])
            two = np.add.reduceat(mix(order ^ np.uint64(0x5851F42D4C957F2D)), bounds[:-1])
            values = minhashes(runs, bounds)
            keys = np.zeros((len(full), BANDS), dtype=np.uint64)
            for r in range(ROWS):
                keys = mix(keys ^ values[:, r::ROWS]) + np.arange(BANDS, dtype=np.uint64)
            signature = np.ascontiguousarray(values.astype(np.uint8))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(full + lo)),
                "key1": one.view(np.int64), "key2": two.view(np.int64),
                "signature": pa.array([row.tobytes() for row in signature], pa.binary()),
                "bands": pa.ListArray.from_arrays(
                    np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel().view(np.int64)),
            })


def blocks_of(size: Column, chars: Column | None = None) -> Column:
    """Into how many blocks a group of ``size`` rows, with ``chars`` characters together, is cut."""
    blocks = F.ceil(size / F.lit(BLOCK))
    if chars is not None:
        blocks = F.least(size, F.greatest(blocks, F.ceil(chars / F.lit(BLOCK_CHARS))))
    return blocks.cast("int")


def in_cells(rows: DataFrame, group: Column, size: Column, member: Column, chars: Column | None = None) -> DataFrame:
    """Deal rows of groups to cells of bounded size so that each pair of a group meets in one cell.

    A group of up to ``BLOCK`` rows and ``BLOCK_CHARS`` characters is one cell.  A larger one is cut into
    blocks; each pair of blocks, and each block alone, is a cell.  Adds
    ``cell``, ``slot`` (the row's block) and ``cross`` (only pairs from
    different blocks count).
    """
    blocks = blocks_of(size, chars)
    dealt = rows.withColumns({
        "_group": group, "_blocks": blocks, "slot": F.pmod(F.xxhash64(member), blocks).cast("int")})
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    return (
        dealt.withColumn("_other", other)
        .withColumn("cell", F.xxhash64(
            "_group", F.least("slot", "_other"), F.greatest("slot", "_other")))
        .withColumn("cross", F.col("slot") != F.col("_other"))
        .drop("_group", "_blocks", "_other")
    )


def cell_pairs(cell: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i, j) of rows that share a cell; ``cell`` is sorted."""
    ends = np.searchsorted(cell, cell, side="right")
    left, step = np.arange(len(cell)), 1
    while True:
        left = left[left + step < ends[left]]
        if not len(left):
            return
        yield left, left + step
        step += 1


def forest(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """For rows 0 to n - 1, the smallest row that the links (left, right) connect each to."""
    root = np.arange(n)
    while len(left):
        a, b = root[left], root[right]
        open_ = a != b
        left, right, a, b = left[open_], right[open_], a[open_], b[open_]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root


def _sorted_cells(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    table = table.sort_by("cell").combine_chunks()
    return table, table.column("cell").to_numpy()


def _prune(table: pa.Table, threshold: float, tolerance: float) -> pa.Table:
    """Compare signatures step by step; the pairs that last, as a spanning forest (a, b)."""
    table, cell = _sorted_cells(table)
    signature = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8)
    signature = signature.reshape(len(cell), -1)
    slot, cross = table.column("slot").to_numpy(), table.column("cross").to_numpy()
    least = least_matches(threshold, tolerance)
    kept = []
    for i, j in cell_pairs(cell):
        apart = ~cross[i] | (slot[i] != slot[j])
        i, j = i[apart], j[apart]
        same = np.zeros(len(i), dtype=np.int64)
        for at in range(0, signature.shape[1], STEP):
            end = min(at + STEP, signature.shape[1])
            same += (signature[i, at:end] == signature[j, at:end]).sum(axis=1)
            likely = same >= least[end - 1]
            i, j, same = i[likely], j[likely], same[likely]
            if not len(i):
                break
        if len(i):
            kept.append((i, j))
    left = np.concatenate([k[0] for k in kept]) if kept else np.zeros(0, np.int64)
    right = np.concatenate([k[1] for k in kept]) if kept else np.zeros(0, np.int64)
    root = forest(left, right, len(cell))
    rep = table.column("rep").to_numpy()
    hung = np.flatnonzero(root != np.arange(len(cell)))
    return pa.table({"a": rep[hung], "b": rep[root[hung]]})


def _verify(table: pa.Table, width: int, threshold: float) -> pa.Table:
    """Exact similarity of the pairs in each cell: links by document, and a spanning forest."""
    table, cell = _sorted_cells(table)
    rep, copies = table.column("rep").to_numpy(), table.column("copies").to_numpy()
    slot, cross = table.column("slot").to_numpy(), table.column("cross").to_numpy()
    words, starts = word_hashes(table.column("text").combine_chunks())
    runs, places = shingle_hashes(words, starts, width)
    links, root_of = np.zeros(len(cell), np.int64), np.arange(len(cell))
    edges = np.flatnonzero(np.diff(cell, prepend=cell[0] - 1, append=cell[-1] + 1))
    for lo, hi in zip(edges[:-1], edges[1:], strict=True):
        sets = [np.unique(runs[places[k]: places[k + 1]]) for k in range(lo, hi)]
        sizes = np.array([len(s) for s in sets])
        bounds = np.concatenate([[0], np.cumsum(sizes)])[:-1]
        vocabulary, ids = np.unique(np.concatenate(sets), return_inverse=True)
        seen = np.zeros(len(vocabulary), dtype=np.int32)
        left, right = [], []
        for k in range(hi - lo - 1):
            own = ids[bounds[k]: bounds[k] + sizes[k]]
            seen[own] = 1
            shared = np.add.reduceat(seen[ids[bounds[k + 1]:]], bounds[k + 1:] - bounds[k + 1])
            seen[own] = 0
            close = shared >= threshold * (sizes[k] + sizes[k + 1:] - shared) - 1e-9
            if cross[lo]:
                close &= slot[lo + k + 1: hi] != slot[lo + k]
            near = np.flatnonzero(close) + lo + k + 1
            links[lo + k] += copies[near].sum()
            links[near] += copies[lo + k]
            left.append(np.full(len(near), lo + k))
            right.append(near)
        if left:
            part = forest(np.concatenate(left) - lo, np.concatenate(right) - lo, hi - lo)
            root_of[lo:hi] = part + lo
    return pa.table({"rep": rep, "root": rep[root_of], "links": links})


def ngram_jaccard_join(
    docs: DataFrame, width: int = WIDTH, threshold: float = THRESHOLD, tolerance: float = TOLERANCE
) -> DataFrame:
    """Near-duplicate groups of ``docs`` (doc_id long, text string) by n-gram Jaccard similarity.

    Returns a row per input row: ``doc_id``; ``class_id``, the smallest doc_id
    that chains of links reach from it; ``n_links``, how many other documents
    have a similarity of at least ``threshold`` to it, copies included.

    A text shorter than ``width`` words is one n-gram.  Null texts and texts
    without words have no links and are their own class; so are rows with a
    null doc_id, whose class is null.  Rows that repeat a doc_id count as
    copies.  Other columns are ignored.

    Texts at exactly the default threshold miss each other in all bands with a
    probability of 7 in a million, closer ones far less often.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = docs.filter("doc_id is not null")
    sketches = staged(known.mapInArrow(
        lambda batches: _sketch(batches, width),
        "doc_id long, key1 long, key2 long, signature binary, bands array<long>"), "sketches")
    classes = staged(
        sketches.groupBy("key1", "key2").agg(
            F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("copies")), "classes")
    unique = sketches.join(
        classes.select("key1", "key2", F.col("rep").alias("doc_id")), ["key1", "key2", "doc_id"], "left_semi"
    ).dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "rep")

    banded = unique.select("rep", F.explode("bands").alias("band"))
    shared = staged(banded.groupBy("band").agg(F.count(F.lit(1)).alias("size")).filter("size > 1"), "bands")
    met = staged(banded.join(shared, "band"), "buckets")
    cells = in_cells(
        met.join(unique.select("rep", "signature"), "rep"), F.col("band"), F.col("size"), F.col("rep"))
    # Each row goes to as many cells as its bucket has blocks.
    dealt = shared.agg(F.sum(F.col("size") * blocks_of(F.col("size")))).first()[0] or 0
    packs = 1 + dealt // CELL_ROWS
    likely = (
        cells.select(F.pmod("cell", F.lit(packs)).alias("pack"), "cell", "slot", "cross", "rep", "signature")
        .groupBy("pack")
        .applyInArrow(lambda table: _prune(
            table.select(["cell", "slot", "cross", "rep", "signature"]), threshold, tolerance),
            "a long, b long")
    )
    part_of = connected_components(likely)

    members = staged(
        part_of.select(F.col("node").alias("rep"), F.col("root").alias("part"))
        .unionByName(part_of.select(F.col("root").alias("rep"), F.col("root").alias("part")).distinct()),
        "members")
    lengths = known.groupBy(F.col("doc_id").alias("rep")).agg(F.max(F.length("text")).alias("chars"))
    sizes = members.join(lengths, "rep").groupBy("part").agg(F.count(F.lit(1)).alias("size"), F.sum("chars").alias("chars"))
    texts = known.withColumnRenamed("doc_id", "rep").join(members, "rep").dropDuplicates(["rep"])
    copies = classes.groupBy("rep").agg(F.max("copies").alias("copies"))
    verified = staged(
        in_cells(texts.join(sizes, "part").join(copies, "rep"), F.col("part"), F.col("size"), F.col("rep"),
                 F.col("chars"))
        .groupBy("cell")
        .applyInArrow(lambda table: _verify(table, width, threshold), "rep long, root long, links long"),
        "verified")
    links = verified.groupBy("rep").agg(F.sum("links").alias("links"))
    roots = connected_components(verified.select(F.col("rep").alias("a"), F.col("root").alias("b")))

    named = (
        classes.join(links, "rep", "left")
        .join(roots.withColumnRenamed("node", "rep"), "rep", "left")
        .select("key1", "key2", F.coalesce("root", "rep").alias("class_id"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    found = sketches.select("doc_id", "key1", "key2").join(named, ["key1", "key2"]).groupBy("doc_id").agg(
        F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links"))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))
