"""Refinement: previous close, daily return, moving average and daily aggregates.

A refinement run for an arrived raw day ``D`` (its batch is the rows filed
under ``dt = D``) works on the history of the batch's symbols inside a
calendar-day lookback ending on the batch's latest trade date ``M``:
``M - L <= trade_date <= M``.  Within that work set, rows of a symbol are
ordered by ``(trade_date, ingest_seq)``; the previous close is the close of
the preceding row, the moving average the mean of the non-null closes of the
row and up to six rows before it.  Only rows filed under ``D`` are output.

All days are refined in one pass.  For a row of day ``D`` the usable
predecessors are the (at most six) preceding rows of its symbol whose trade
date is at least ``M_D - L``.  The window is therefore partitioned by symbol
*and* a calendar bucket whose width adapts to the symbol's rows per day, and
each bucket also receives, as context only, the last six rows of its symbol
before it.  A symbol that holds a large share of all rows is thereby spread
over many tasks, and one window shuffle serves every indicator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotelake.schema import (
    CONFORMED_COLUMNS,
    DEFAULT_LOOKBACK_DAYS,
    MIN_LOOKBACK_DAYS,
    REFINED_COLUMNS,
)

# Widest window bucket, in calendar days, and the rows a bucket aims at: a
# symbol with more rows per day than fit gets narrower buckets, down to a range
# of arrivals within a day, so a heavily refreshed symbol is spread over many tasks.
BUCKET_DAYS = 32
ROWS_PER_BUCKET = 1_000_000

MA_ROWS = 7

CONFORMED_NAMES = [n for n, _ in CONFORMED_COLUMNS]


class RefineError(ValueError):
    """The refinement input fails one of its checks."""


def check_lookback(lookback_days: int) -> None:
    if lookback_days < MIN_LOOKBACK_DAYS:
        raise RefineError(f"lookback must be at least {MIN_LOOKBACK_DAYS} days, got {lookback_days}")


def day_batch(conformed: DataFrame, day: str) -> DataFrame:
    """The rows filed under one ``dt``."""
    return conformed.where(F.col("dt") == F.lit(day))


def processing_date(batch: DataFrame) -> DataFrame:
    """One row: the batch's greatest trade date, greatest ``dt`` and symbol count.

    The two maxima are independent: the first anchors the lookback, the
    second names the output day.
    """
    return batch.agg(
        F.max("trade_date").alias("max_trade_date"),
        F.max("dt").alias("processing_dt"),
        F.count_distinct("ticker").alias("ticker_count"),
    )


def lookback_slice(df: DataFrame, as_of: Column, days: int) -> DataFrame:
    """Rows with ``as_of - days <= trade_date <= as_of``, both ends included."""
    return df.where(F.col("trade_date").between(F.date_sub(as_of, days), as_of))


def day_anchors(conformed: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Per target ``dt``: the greatest trade date of its batch (``_anchor``)."""
    days = conformed
    if start is not None:
        days = days.where(F.col("dt") >= F.lit(start))
    if end is not None:
        days = days.where(F.col("dt") <= F.lit(end))
    return days.groupBy("dt").agg(F.max("trade_date").alias("_anchor"))


def bucket_widths(history: DataFrame, bucket_days: int, rows_per_bucket: int) -> DataFrame:
    """Tickers whose window buckets are narrower than ``bucket_days``: their width, and days to be cut further.

    A symbol refreshed many times a day gets narrower buckets, down to one day,
    so that a bucket holds about ``rows_per_bucket`` rows.  ``_cuts`` maps each
    day with more rows than that to its first and last ``ingest_seq`` and the
    number of ranges to cut it into.  All other tickers have no row here, so
    there is at most one per ``rows_per_bucket / bucket_days`` rows of history.
    """
    ud = F.unix_date("trade_date")
    stats = history.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("_n"), (F.max(ud) - F.min(ud) + 1).alias("_days"))
    # At most one ticker per rows_per_bucket rows.
    large = F.broadcast(stats.where(F.col("_n") > rows_per_bucket).select("ticker"))
    parts = F.ceil(F.count(F.lit(1)) / rows_per_bucket)
    cuts = (
        history.join(large, "ticker", "left_semi").groupBy("ticker", "trade_date").agg(
            F.struct(F.min("ingest_seq").alias("low"), F.max("ingest_seq").alias("high"), parts.alias("parts"))
            .alias("_cut"))
        .where(F.col("_cut.parts") > 1)
        .groupBy("ticker").agg(F.map_from_entries(F.collect_list(F.struct("trade_date", "_cut"))).alias("_cuts"))
    )
    per_day = F.col("_n") / F.col("_days")
    width = F.greatest(F.lit(1), F.least(F.lit(bucket_days), F.floor(F.lit(rows_per_bucket) / per_day)))
    return stats.join(F.broadcast(cuts), "ticker", "left").select(
        "ticker", F.when(F.col("_cuts").isNull(), width).otherwise(1).cast("int").alias("_width"), "_cuts"
    ).where(F.col("_width") < bucket_days)


def bucket_of(bucket_days: int = BUCKET_DAYS) -> Column:
    """A row's window bucket from its ticker's ``_width`` and ``_cuts``; later rows never have lower ones."""
    cut = F.col("_cuts")[F.col("trade_date")]
    place = F.floor((F.col("ingest_seq") - cut["low"]) * cut["parts"] / (cut["high"] - cut["low"] + 1))
    days = F.floor(F.unix_date("trade_date") / F.coalesce("_width", F.lit(bucket_days))).cast("long")
    return days * F.lit(1 << 32) + F.coalesce(place, F.lit(0))


def indicator_columns(preceding: list[Column]) -> list[Column]:
    """Previous close, daily return and moving average from the preceding closes, nearest first."""
    total = F.lit(0.0)
    count = F.lit(0)
    for close in [*reversed(preceding), F.col("closing_price")]:
        total = total + F.coalesce(close, F.lit(0.0))
        count = count + F.when(close.isNotNull(), 1).otherwise(0)
    prev = preceding[0]
    return [
        prev.alias("prev_close"),
        ((F.try_divide(F.col("closing_price"), prev) - F.lit(1.0)) * F.lit(100.0)).alias("daily_return_pct"),
        F.when(count > 0, total / count).alias("ma7_close"),
    ]


def with_indicators(
    history: DataFrame,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    bucket_days: int = BUCKET_DAYS,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Indicators for the target rows of ``history``.

    ``history`` holds conformed rows with a non-null ticker and a column
    ``_lower``: for a target row, the first trade date of its day's lookback
    (``M_D - L``); null for rows that serve only as predecessors.  Returns the
    target rows inside their lookback, with ``prev_close``,
    ``daily_return_pct`` and ``ma7_close``.

    The window is partitioned by ticker and calendar bucket (see
    ``bucket_widths``).  A row needs at most the six rows before it, so each
    bucket is given, as context, the last six rows of its ticker before the
    bucket: the tails (last six rows) of the six preceding buckets, found
    with a per-bucket top-k and a window over the small per-bucket table.
    """
    if bucket_days <= 0 or rows_per_bucket <= 0:
        raise ValueError("bucket_days and rows_per_bucket must be positive")
    keep = MA_ROWS - 1
    # Broadcast, so that rows are never dealt out by ticker alone: the windows would
    # keep that layout, with all rows of a symbol in one task.
    widths = F.broadcast(bucket_widths(history, bucket_days, rows_per_bucket))
    rows = history.join(widths, "ticker", "left").withColumn("_bucket", bucket_of(bucket_days)).drop("_width", "_cuts")

    last_first = Window.partitionBy("ticker", "_bucket").orderBy(F.desc("trade_date"), F.desc("ingest_seq"))
    tails = (
        rows.select("ticker", "_bucket", "trade_date", "ingest_seq", "closing_price",
                    F.row_number().over(last_first).alias("_r"))
        .where(F.col("_r") <= keep)
        .groupBy("ticker", "_bucket")
        .agg(F.collect_list(F.struct("trade_date", "ingest_seq", "closing_price")).alias("_tail"))
    )
    before = Window.partitionBy("ticker").orderBy("_bucket").rowsBetween(-keep, -1)
    earlier = tails.select(
        "ticker", "_bucket", F.array_sort(F.flatten(F.collect_list("_tail").over(before))).alias("_prev"))
    last = F.slice("_prev", F.greatest(F.size("_prev") - F.lit(keep - 1), F.lit(1)), F.lit(keep))
    context = earlier.select("ticker", "_bucket", F.explode(last).alias("_h")).select(
        "ticker", "_bucket", "_h.trade_date", "_h.ingest_seq", "_h.closing_price")

    both = rows.unionByName(context, allowMissingColumns=True)
    w = Window.partitionBy("ticker", "_bucket").orderBy("trade_date", "ingest_seq")
    lags = []
    for k in range(1, MA_ROWS):
        lags.append(F.lag("closing_price", k).over(w).alias(f"_c{k}"))
        lags.append(F.lag("trade_date", k).over(w).alias(f"_d{k}"))
    framed = both.select("*", *lags).where(
        F.col("_lower").isNotNull() & (F.col("trade_date") >= F.col("_lower"))
    )

    def usable(k: int) -> Column:
        return F.when(F.col(f"_d{k}") >= F.col("_lower"), F.col(f"_c{k}"))

    return framed.select(*CONFORMED_NAMES, *indicator_columns([usable(k) for k in range(1, MA_ROWS)]))


def daily_aggregate(quotes: DataFrame) -> DataFrame:
    """Per ``(dt, year, month, day, ticker)``: mean, sum, max, min and row count.

    Null closes and volumes are ignored by the measures but counted in
    ``row_count``.  Partial aggregation runs before the shuffle, so a hot
    symbol-day is reduced to one row per task first.
    """
    return quotes.groupBy("dt", "year", "month", "day", "ticker").agg(
        F.avg("closing_price").alias("avg_close"),
        F.sum("volume").alias("sum_volume"),
        F.max("closing_price").alias("max_close"),
        F.min("closing_price").alias("min_close"),
        F.count(F.lit(1)).alias("row_count"),
    )


def to_refined(df: DataFrame, dataset: str) -> DataFrame:
    """Tag rows with their dataset and fix the 20 refined columns and types.

    Absent columns become typed nulls; aggregate rows take their trade date
    from ``dt``.
    """
    cols = []
    for name, dtype in REFINED_COLUMNS:
        if name == "dataset":
            expr = F.lit(dataset)
        elif name == "trade_date" and dataset == "daily_agg":
            expr = F.try_to_date(F.col("dt"))
        elif name in df.columns:
            expr = F.col(name)
        else:
            expr = F.lit(None)
        cols.append(expr.cast(dtype).alias(name))
    return df.select(*cols)


def union_refined(quotes: DataFrame, aggregates: DataFrame) -> DataFrame:
    return to_refined(quotes, "quotes").unionByName(to_refined(aggregates, "daily_agg"))


def refine_quotes(
    conformed: DataFrame,
    anchors: DataFrame,
    lookback_days: int,
    bucket_days: int = BUCKET_DAYS,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Quote rows with indicators for the days in ``anchors`` (``dt, _anchor``)."""
    rows = conformed.where(F.col("ticker").isNotNull())
    lower = anchors.select("dt", F.date_sub("_anchor", lookback_days).alias("_lower"))
    # One row per calendar day.
    history = rows.join(F.broadcast(lower), "dt", "left")
    return with_indicators(history, lookback_days, bucket_days, rows_per_bucket)


def refine_range(
    conformed: DataFrame,
    start: str | None = None,
    end: str | None = None,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    bucket_days: int = BUCKET_DAYS,
    days: DataFrame | None = None,
    batches: DataFrame | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """What one refinement run per ``dt`` in ``[start, end]`` gives, in one pass.

    Without bounds every day is refined; ``days`` (a frame with a ``dt``
    column) further limits the days refined.  With bounds only the history
    the days can reach is scanned: trade dates from the least day anchor
    minus the lookback to the greatest anchor.  ``batches`` may hold the
    conformed rows of the target days read with pruning (any superset of
    them); the day anchors are then computed from it instead of from the
    whole history.
    """
    check_lookback(lookback_days)
    anchors = day_anchors(batches if batches is not None else conformed, start, end)
    if days is not None:
        anchors = anchors.join(F.broadcast(days.select("dt").distinct()), "dt", "left_semi")
    history = conformed
    if start is not None or end is not None or days is not None:
        lo, hi = anchors.agg(F.min("_anchor"), F.max("_anchor")).first()
        if lo is None:
            return to_refined(conformed.limit(0), "quotes")
        history = conformed.where(
            F.col("trade_date").between(F.date_sub(F.lit(lo), lookback_days), F.lit(hi))
        )
    quotes = refine_quotes(history, anchors, lookback_days, bucket_days, rows_per_bucket)
    return union_refined(quotes, daily_aggregate(quotes))


def default_day(conformed: DataFrame) -> str:
    """The greatest calendar date of the bars, as ``yyyy-MM-dd``."""
    found = conformed.agg(F.max("trade_date")).first()[0]
    if found is None:
        raise RefineError("the raw layer has no rows")
    return found.isoformat()


def refine_day(
    conformed: DataFrame,
    day: str,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    bucket_days: int = BUCKET_DAYS,
    batches: DataFrame | None = None,
) -> DataFrame:
    """Refined rows for one arrived day; fails if the day yields no quote rows.

    ``batches`` is as in ``refine_range``.
    """
    check_lookback(lookback_days)
    batch = day_batch(batches if batches is not None else conformed, day)
    max_trade_date = batch.agg(F.max("trade_date")).first()[0]
    if max_trade_date is None:
        raise RefineError(f"no raw rows filed under dt={day}")
    lower = F.date_sub(F.lit(max_trade_date), lookback_days)
    if batch.where(F.col("ticker").isNotNull() & (F.col("trade_date") >= lower)).isEmpty():
        raise RefineError(f"dt={day} has no rows inside its lookback")
    return refine_range(conformed, day, day, lookback_days, bucket_days, batches=batches)


def rows_in_lookbacks(conformed: DataFrame, lookback_days: int) -> DataFrame:
    """Each row once per day whose lookback holds its trade date.

    Adds ``_run``, that day's ``dt``, and ``_seen``, the greatest
    ``ingest_seq`` filed under it: what had arrived when the day was complete.
    Null tickers drop out.
    """
    runs = conformed.groupBy("dt").agg(F.max("trade_date").alias("_anchor"), F.max("ingest_seq").alias("_seen"))
    # A lookback's length of rows per calendar day.
    dates = runs.select(F.col("dt").alias("_run"), "_seen", F.explode(F.sequence(
        F.date_sub("_anchor", lookback_days), F.col("_anchor"))).alias("trade_date"))
    return conformed.where(F.col("ticker").isNotNull()).join(F.broadcast(dates), "trade_date")


def rows_seen_by_runs(conformed: DataFrame, lookback_days: int) -> DataFrame:
    """Each row once per run (``_run``) that sees it; whole only in the run of its own day.

    In other runs it only lends its close, so its other columns are null there and cost little to shuffle.
    """
    seen = rows_in_lookbacks(conformed, lookback_days).where(F.col("ingest_seq") <= F.col("_seen"))
    lent = ["ticker", "trade_date", "ingest_seq", "closing_price"]
    own = F.col("dt") == F.col("_run")
    return seen.select("_run", *lent, *[
        F.when(own, F.col(name)).alias(name) for name in CONFORMED_NAMES if name not in lent])


def refine_as_arrived(conformed: DataFrame, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """The refined table as one run per day leaves it when no day is ever refreshed.

    The run for day ``D`` sees only rows that had arrived by then: those
    with ``ingest_seq`` at most the greatest ``ingest_seq`` filed under
    ``D``.  Each row goes to the few runs that can see it, so a symbol's rows
    are spread over as many windows as there are days.
    """
    check_lookback(lookback_days)
    seen = rows_seen_by_runs(conformed, lookback_days)
    run = Window.partitionBy("ticker", "_run").orderBy("trade_date", "ingest_seq")
    closes = [F.lag("closing_price", k).over(run).alias(f"_c{k}") for k in range(1, MA_ROWS)]
    own = seen.select("*", *closes).where(F.col("dt").isNotNull())
    quotes = own.select(*CONFORMED_NAMES, *indicator_columns([F.col(f"_c{k}") for k in range(1, MA_ROWS)]))
    return union_refined(quotes, daily_aggregate(quotes))


def stale_days(conformed: DataFrame, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Days whose refinement is out of date: rows of their work set landed after them.

    Per such ``dt``: how many late rows, for how many symbols, their earliest
    trade date and the last one's ``ingest_seq``.
    """
    check_lookback(lookback_days)
    late = rows_in_lookbacks(conformed, lookback_days).where(F.col("ingest_seq") > F.col("_seen"))
    batches = conformed.select(F.col("dt").alias("_run"), "ticker").distinct()
    return late.join(batches, ["_run", "ticker"], "left_semi").groupBy(F.col("_run").alias("dt")).agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.count_distinct("ticker").alias("late_tickers"),
        F.min("trade_date").alias("first_late_date"),
        F.max("ingest_seq").alias("last_late_seq"),
    )
