"""Mix sources to target weights along a curriculum.

Each source has a weight that changes over training time, from 0 to 1.  The
integral of its weight, scaled to the source's target, says how many of its
words training has asked for at any time.  A document stands at some count of
words in its source's stream; the time at which that count is asked for is the
document's training position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1.0, 2.0, 3.0)
#: Relative weight at equal steps of training time; sources take them in turn.
SCHEDULES = ((1.5, 1.0, 0.5), (0.5, 1.0, 1.5))
MOST_COPIES = 3
RUNS = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """(source, size) with ``rank``, ``weight`` and ``target``.

    All sizes together are shared by weight, no target above ``most`` times its
    source's size.  That is one level ``l`` with targets ``min(most * size, l *
    weight)``: sources are sorted by the level at which they are full, and the
    first that isn't full when all before it are gives ``l``.
    """
    ranked = sizes.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    ranked = ranked.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), F.col("rank") % len(weights) + 1))
    full_at = F.col("size") * most / F.col("weight")
    order = Window.orderBy(full_at, "rank")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("size").over(everything) - F.coalesce(F.sum("size").over(before), F.lit(0)) * most) \
        / F.sum("weight").over(rest)
    levels = ranked.withColumns({"_full_at": full_at, "_level": level})
    found = F.min(F.when(F.col("_level") <= F.col("_full_at"), F.struct("_full_at", "_level"))).over(everything)
    return levels.withColumn("target", F.least(
        F.col("size") * most, F.coalesce(found["_level"], F.lit(0.0)) * F.col("weight"))
    ).drop("_full_at", "_level")


def time_of(share: Column, schedule: Sequence[float]) -> Column:
    """The time, 0 to 1, by which ``share`` of a piecewise linear schedule's area is covered."""
    step = 1 / (len(schedule) - 1)
    areas = [step * (a + b) / 2 for a, b in zip(schedule[:-1], schedule[1:], strict=True)]
    wanted, passed, time = share * sum(areas), 0.0, F.lit(1.0)
    pieces = []
    for k, area in enumerate(areas):
        a, slope = schedule[k], (schedule[k + 1] - schedule[k]) / step
        left = F.greatest(wanted - passed, F.lit(0.0))
        root = F.sqrt(F.greatest(a * a + 2 * slope * left, F.lit(0.0)))
        passed += area
        pieces.append((passed, k * step + F.least(2 * left / (a + root), F.lit(step))))
    for end, at in reversed(pieces):
        time = F.when(wanted <= end, at).otherwise(time)
    return time


def words_in(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    schedules: Sequence[Sequence[float]] = SCHEDULES,
    most: int = MOST_COPIES,
) -> DataFrame:
    """Training positions of every document (doc_id, text, source) in a weighted mix of sources.

    Returns a row per input row: ``doc_id``, ``source``; ``size`` in words;
    ``source_size``; ``target``, the words wanted of the source; ``positions``,
    the times at which the document is read, up to ``most`` of them; ``taken``,
    the words that these readings give.

    Sources are ranked by code point, null last, and take ``weights`` and
    ``schedules`` in turn.  A source's stream is its documents in an order
    drawn from their ids, again and again; a reading counts if its middle comes
    before the target.  Documents above a source's mean size are read first, and
    the others make up for what these miss of the target.  Null and blank texts
    have size 0 and are never read.  Repeated rows stand next to each other in
    the stream.
    """
    return _mixed(docs.select("doc_id", "source", words_in(F.col("text")).alias("size")), weights, schedules, most)


def _mixed(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, schedules: Sequence[Sequence[float]] = SCHEDULES,
    most: int = MOST_COPIES,
) -> DataFrame:
    """``mix_sources`` for documents whose sizes are known (doc_id, source, size)."""
    sized = staged(sizes, "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("size"), F.avg("size").alias("mean"))
    targets = source_targets(sources, weights, most).select(
        F.col("source").alias("_name"), F.col("size").alias("source_size"), "target", "mean", "rank")
    known = sized.join(targets, F.col("source").eqNullSafe(F.col("_name"))).drop("_name")

    long = _read(known.filter("size > mean"), F.col("target") * F.col("_stream") / F.col("source_size"), most)
    long = staged(_with_times(long, schedules), "long-documents")
    given = long.groupBy("source").agg(F.sum(F.col("size") * F.size("positions")).alias("_given")).select(
        F.col("source").alias("_name"), "_given")
    rest = known.filter("size <= mean").join(
        given, F.col("source").eqNullSafe(F.col("_name")), "left").drop("_name")
    wanted = F.greatest(F.col("target") - F.coalesce("_given", F.lit(0)), F.lit(0.0))
    short = _with_times(_read(rest, F.least(wanted, F.col("_stream") * F.lit(float(most))), most), schedules)
    return long.unionByName(short).select(
        "doc_id", "source", "size", "source_size", "target", "positions",
        (F.col("size") * F.size("positions")).alias("taken"))


def _read(rows: DataFrame, wanted: Column, most: int) -> DataFrame:
    """Add ``_shares``: at which shares of the ``wanted`` words each row of a source's stream is read.

    The stream is cut into ``RUNS`` runs by a hash, which are summed up apart
    and shifted by the sizes of those before, so no source has to pass through
    one task.  ``wanted`` may use the stream's size, ``_stream``.
    """
    cut = rows.withColumns({
        "_order": F.xxhash64("doc_id", F.lit("mix")),
        "_run": F.pmod(F.xxhash64("doc_id", F.lit("mix run")), F.lit(RUNS))})
    whole = Window.partitionBy("source")
    before = whole.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    shifts = cut.groupBy("source", "_run").agg(F.sum("size").alias("_size")).select(
        F.col("source").alias("_its_source"), F.col("_run").alias("_its_run"),
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_shift"),
        F.sum("_size").over(whole).alias("_stream"))
    within = Window.partitionBy("source", "_run").orderBy("_order", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    placed = cut.withColumn("_upto", F.sum("size").over(within)).join(
        shifts, F.col("source").eqNullSafe(F.col("_its_source")) & (F.col("_run") == F.col("_its_run")))
    middle = F.col("_shift") + F.col("_upto") - F.col("size") / 2
    shares = [F.try_divide(F.col("_stream") * copy + middle, wanted) for copy in range(most)]
    return placed.withColumn("_shares", F.filter(F.array(*shares), lambda share: share < 1)).withColumn(
        "_shares", F.when(F.col("size") > 0, F.col("_shares")).otherwise(F.array().cast("array<double>"))
    ).select("doc_id", "source", "size", "source_size", "target", "rank", "_shares")


def _with_times(rows: DataFrame, schedules: Sequence[Sequence[float]]) -> DataFrame:
    """Turn shares of the demand into times, by each source's schedule."""
    def time(share: Column) -> Column:
        by_rank = [F.when(F.col("rank") % len(schedules) == k, time_of(share, schedule))
                   for k, schedule in enumerate(schedules)]
        return F.coalesce(*by_rank)

    positions = F.transform("_shares", time)
    return rows.withColumn("positions", positions).drop("_shares", "rank")


def in_training_order(docs: DataFrame, **mix) -> DataFrame:
    """Whole rows of ``docs``, once for each reading, range-sorted by training position.

    Rows that repeat a doc_id are one document, of which the row whose text and
    source have the smallest hash is read.  Rows without a doc_id are left out.
    """
    known = docs.filter("doc_id is not null")
    order = F.xxhash64("text", "source")

    def one_of(*columns: Column) -> DataFrame:
        return known.groupBy("doc_id").agg(F.min_by(F.struct(*columns), order).alias("one"))

    sizes = one_of(F.col("source"), words_in(F.col("text")).alias("size")).select("doc_id", "one.source", "one.size")
    readings = _mixed(sizes, **mix).select(
        F.col("doc_id").alias("read_id"), F.explode("positions").alias("position"))
    # Only these three names stand beside the struct, so columns of documents can't clash with them.
    rows = one_of(*(known[name] for name in docs.columns))
    return (
        rows.join(readings, F.col("doc_id") == F.col("read_id"))
        .repartitionByRange("position")
        .sortWithinPartitions("position", "doc_id")
        .select("one.*")
    )
