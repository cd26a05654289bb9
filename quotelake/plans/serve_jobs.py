"""Serving queries answered from the raw layer.

The refined table is what a full refinement of the history gives.  A query
about one day needs only that day's refinement, which reads a lookback-sized
slice of history, so these jobs refine just the day asked for; the rows are
the same as the full table's rows for that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import serve
from quotelake.operators.refine import refine_range
from quotelake.operators.conform import conform_raw_quotes
from quotelake.plans.common import batches_of, conformed_quotes, days_of, raw_layer, refine_batches
from quotelake.schema import DEFAULT_LOOKBACK_DAYS
from quotelake.sources.history import RawLayer, day_spans


def latest_refined_day(conformed: DataFrame, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> str | None:
    """Greatest trade date the full refined table would hold, without refining it.

    Quote rows carry their bar's date and aggregate rows the date of their
    ``dt``; only rows inside their day's lookback are refined.
    """
    # One row per calendar day.
    anchors = conformed.groupBy("dt").agg(F.max("trade_date").alias("_anchor"))
    rows = (
        conformed.where(F.col("ticker").isNotNull())
        .join(F.broadcast(anchors), "dt")
        .where(F.col("trade_date") >= F.date_sub("_anchor", lookback_days))
    )
    found = rows.agg(F.max(F.greatest("trade_date", F.try_to_date("dt")))).first()[0]
    return None if found is None else found.isoformat()


def latest_served_day(layer: RawLayer, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> str | None:
    """``latest_refined_day`` of a layer, from its newest folders where its writes noted their sessions.

    No day can give a later date than its last session or its own name, so days
    are tried from the latest of these on until no other can be later.
    """
    spans = day_spans(layer.spark, layer.seed)
    if spans is None:
        return latest_refined_day(conform_raw_quotes(layer.rows()), lookback_days)
    # Days without a stored key, then one row per calendar day.
    limits = {day: day for day in days_of(conform_raw_quotes(layer.filed([])))}
    limit = F.greatest("last_date", F.try_to_date("dt")).cast("string").alias("limit")
    for row in spans.where(F.col("dt").isNotNull()).select("dt", limit).collect():
        limits[row["dt"]] = max(row["limit"], limits.get(row["dt"], ""))
    best = None
    for day, last in sorted(limits.items(), key=lambda item: item[1], reverse=True):
        if best is not None and best >= last:
            break
        found = latest_refined_day(batches_of(layer, [day]), lookback_days)
        best = max(filter(None, (best, found)), default=None)
    return best


def _day_refined(spark: SparkSession, tables_dir: str, dt: str | None):
    layer = raw_layer(spark, tables_dir)
    dt = dt or latest_served_day(layer)
    return refine_batches(layer, batches_of(layer, [dt] if dt else [])), dt or ""


def top_returns_job(spark: SparkSession, tables_dir: str, dt: str | None = None, k: int = 10) -> DataFrame:
    """The ``k`` largest signed daily returns of a day (default: the latest)."""
    refined, dt = _day_refined(spark, tables_dir, dt)
    return serve.top_returns(refined, dt, k)


def quotes_for_day_job(spark: SparkSession, tables_dir: str, dt: str | None = None) -> DataFrame:
    refined, dt = _day_refined(spark, tables_dir, dt)
    return serve.quotes_for_day(refined, dt)


def aggregates_for_day_job(spark: SparkSession, tables_dir: str, dt: str | None = None) -> DataFrame:
    refined, dt = _day_refined(spark, tables_dir, dt)
    return serve.aggregates_for_day(refined, dt)


def top_returns_every_day_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest signed returns of every day of the history."""
    return serve.top_returns_every_day(refine_range(conformed_quotes(spark, tables_dir)), k)


def preview_refined_job(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Any ``n`` refined rows (fewer only if the table is smaller).

    The latest day usually has enough rows, so only its lookback slice is
    refined; the whole history is refined only when it does not.
    """
    refined, _ = _day_refined(spark, tables_dir, None)
    first = serve.preview(refined, n).cache()
    if first.count() == n:
        return first
    first.unpersist()
    return serve.preview(refine_range(conformed_quotes(spark, tables_dir)), n)
