"""Hard negatives of anchor vectors: rows of another label that score just below a positive.

Each positive of an anchor opens a window of scores, from a share of its own
score up to a larger share.  Windows of one anchor overlap, so the upper limits
cut the scores into disjoint slots.  Every task keeps the best rows of each
slot only, these are merged, and since slots follow each other, the best rows
under any upper limit are the first of its slot and all lower ones: one pass
from the lowest slot up answers all windows.

Anchors are scored in blocks of bounded size against all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.staging import staged
from quotelake.session import new_location

BLOCK_ANCHORS = 8192
BLOCK_BYTES = 32 << 20
TILE = 128
SLAB = 16384

SCORED = "anchor_id long, slot int, score long, vec_id long"
MINED = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
         "negative_score long")
NOTHING = np.iinfo(np.int64).min


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """One row per vec_id with a label and finite components, each scaled and rounded down."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("long"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(
        F.col("label").cast("long").alias("label"), scaled.alias("vector")).alias("_row")).groupBy("vec_id").agg(
        F.min("_row").alias("_row")).select("vec_id", "_row.label", "_row.vector")


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of ``width``; shorter ones end in zeros, longer ones are cut."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (sizes == width).all():
        return values.reshape(len(vectors), width)
    out = np.zeros((len(vectors), width))
    row = np.repeat(np.arange(len(vectors)), sizes)
    column = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inside = column < width
    out[row[inside], column[inside]] = values[inside]
    return out


class Anchors:
    """A block of anchors, and for each of its slots the scores it takes and whether labels must agree.

    Slot ``j`` takes scores up to ``upper[:, j]`` and above ``lower[:, j]``.
    """

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.combine_chunks()
        self.ids = rows.column("vec_id").to_numpy()
        self.labels = rows.column("label").to_numpy()
        vectors = rows.column("vector").combine_chunks()
        self.width = int(np.diff(vectors.offsets.to_numpy()).max(initial=0))
        self.matrix = as_matrix(vectors, self.width)
        self.same_label = True
        self.upper = np.full((len(self.ids), 1), np.inf)
        self.lower = np.full((len(self.ids), 1), -np.inf)

    def best(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """For each anchor and slot the ``k`` best rows, by score and then by least id.

        ``ids`` ascend.  A score and a place among the rows form one number, so
        that ties are settled while selecting.
        """
        rows, slots = len(ids), self.upper.shape[1]
        scores = np.full((len(self.ids), slots, k), NOTHING)
        found = np.zeros((len(self.ids), slots, k), dtype=np.int64)
        place = np.arange(rows - 1, -1, -1)
        for at in range(0, len(self.ids), TILE):
            tile = slice(at, at + TILE)
            score = self.matrix[tile] @ vectors.T
            taken = (self.labels[tile, None] == labels) == self.same_label
            taken &= self.ids[tile, None] != ids
            key = score.astype(np.int64) * rows + place
            for slot in range(slots):
                inside = taken & (score <= self.upper[tile, slot, None]) & (score > self.lower[tile, slot, None])
                keys = np.where(inside, key, NOTHING)
                if rows > k:
                    keys = np.partition(keys, rows - k, axis=1)[:, rows - k:]
                own = keys != NOTHING
                scores[tile, slot, : keys.shape[1]] = np.where(own, keys // rows, NOTHING)
                found[tile, slot, : keys.shape[1]] = np.where(own, ids[rows - 1 - keys % rows], 0)
        return scores, found


def _slabs(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and matrices of up to ``SLAB`` rows or so, in order of their ids."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= SLAB:
            yield _slab(held, width)
            held, rows = [], 0
    if rows:
        yield _slab(held, width)


def _slab(batches: list[pa.RecordBatch], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.concatenate([batch.column("vec_id").to_numpy() for batch in batches])
    labels = np.concatenate([batch.column("label").to_numpy() for batch in batches])
    matrix = np.concatenate([as_matrix(batch.column("vector"), width) for batch in batches])
    order = np.argsort(ids)
    return ids[order], labels[order], matrix[order]


def best_in_slots(rows: DataFrame, anchors: Anchors, k: int) -> DataFrame:
    """The ``k`` best rows of each anchor and slot: combined in every task, then merged.

    Adds ``place``, from 1, within the slot.
    """
    shared = rows.sparkSession.sparkContext.broadcast(anchors)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        scores = ids = None
        for slab in _slabs(batches, own.width):
            new_scores, new_ids = own.best(*slab, k)
            if scores is not None:
                new_scores = np.concatenate([scores, new_scores], axis=2)
                new_ids = np.concatenate([ids, new_ids], axis=2)
            order = np.lexsort((new_ids, -(new_scores + 1)), axis=2)[..., :k]
            scores, ids = (np.take_along_axis(own, order, axis=2) for own in (new_scores, new_ids))
        if scores is None:
            return
        for at in range(0, len(own.ids), BLOCK_ANCHORS // 8):
            anchor, slot, place = np.nonzero(scores[at: at + BLOCK_ANCHORS // 8] != NOTHING)
            anchor += at
            yield pa.record_batch({
                "anchor_id": own.ids[anchor], "slot": slot.astype(np.int32),
                "score": scores[anchor, slot, place], "vec_id": ids[anchor, slot, place]})

    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return rows.mapInArrow(score, SCORED).withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def set_slots(anchors: Anchors, positives: pa.Table, count: int, least: int, most: int) -> None:
    """Cut each anchor's scores at the upper limits of its positives; the lowest window ends the last slot."""
    at = np.searchsorted(anchors.ids, positives.column("anchor_id").to_numpy())
    place = positives.column("place").to_numpy() - 1
    score = positives.column("score").to_numpy()
    upper = np.full((len(anchors.ids), count + 1), -np.inf)
    upper[at, place] = most * score // 100
    end = np.full(len(anchors.ids), np.inf)
    np.minimum.at(end, at, -(-least * score // 100) - 1)
    anchors.same_label = False
    anchors.upper = upper[:, :-1]
    anchors.lower = np.maximum(upper[:, 1:], end[:, None])


def in_windows(slots: DataFrame, positives: DataFrame, count: int, k: int, least: int, most: int) -> DataFrame:
    """Answer each positive's window from the merged slots of its anchor."""
    row = F.struct("place", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    held = slots.groupBy("anchor_id").agg(*[
        F.sort_array(F.collect_list(F.when(F.col("slot") == slot, row))).alias(f"_s{slot}")
        for slot in range(count)])
    below = F.array().cast("array<struct<place:int,negative_id:bigint,negative_score:bigint>>")
    best = []
    for slot in reversed(range(count)):
        held = held.withColumn(f"_s{slot}", F.slice(F.concat(f"_s{slot}", below), 1, k))
        below = F.col(f"_s{slot}")
        best.insert(0, below)
    windows = positives.select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.col("place").alias("_slot"))
    inside = F.filter(F.get(F.array(*best), F.col("_slot") - 1), lambda x: (
        (F.lit(least) * F.col("positive_score") <= 100 * x["negative_score"])
        & (100 * x["negative_score"] <= F.lit(most) * F.col("positive_score"))))
    return windows.join(held, "anchor_id").select(
        "anchor_id", "positive_id", "positive_score", F.posexplode(inside).alias("_at", "_n")).select(
        "anchor_id", "positive_id", (F.col("_at") + 1).alias("rank"), "_n.negative_id", "positive_score",
        "_n.negative_score")


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
    least: int = 30, most: int = 90, scale: int = 256, block_anchors: int = BLOCK_ANCHORS,
) -> DataFrame:
    """Hard negatives among ``vectors`` (vec_id long, label int, embedding array of numbers).

    ``is_anchor`` says by vec_id or label which rows are anchors.  Components
    are multiplied by ``scale`` and rounded down, so scores, the inner products
    with an anchor, are exact integers (while below 2**48).  Higher scores come
    first, then smaller vec_ids.  An anchor's positives are its best
    ``positives`` other rows of its label.  For each, the best ``negatives``
    rows of other labels are returned whose score is from ``least`` to ``most``
    percent of the positive's: ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score``, ``negative_score``.

    Rows with a null vec_id, label, vector or component, or one that isn't
    finite, take no part.  Rows that repeat a vec_id count once, as the one
    with the least label and vector.  Shorter vectors count as ending in zeros.
    A positive with a score below 0 has no window.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = staged(whole_vectors(vectors, scale), "vectors")
    number, width = rows.where(is_anchor).agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    blocks = 1 + number // max(1, min(block_anchors, BLOCK_BYTES // (8 * max(1, width or 0))))
    location = new_location(spark, "hard-negatives")
    block = F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(blocks))
    for own in range(blocks):
        anchors = Anchors(rows.where(is_anchor & (block == own)).orderBy("vec_id").toArrow())
        nearest = staged(best_in_slots(rows, anchors, positives), "positives")
        set_slots(anchors, nearest.select("anchor_id", "place", "score").toArrow(), positives, least, most)
        mined = in_windows(best_in_slots(rows, anchors, negatives), nearest, positives, negatives, least, most)
        mined.write.parquet(f"{location}/block={own}")
    return spark.read.schema(f"{MINED}, block int").parquet(location).drop("block")
