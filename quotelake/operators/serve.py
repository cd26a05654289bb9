"""Serving queries over the refined table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

QUOTE_VIEW = ["trade_date", "ticker", "opening_price", "high", "low", "closing_price",
              "volume", "prev_close", "daily_return_pct", "ma7_close"]
AGGREGATE_VIEW = ["dt", "ticker", "avg_close", "sum_volume", "max_close", "min_close", "row_count"]
RETURN_VIEW = ["dt", "ticker", "closing_price", "prev_close", "daily_return_pct"]


def _day_rows(refined: DataFrame, dt: str, dataset: str) -> DataFrame:
    # Both predicates are partition columns of the published table, so the
    # scan reads one day's folders only.
    return refined.where((F.col("dt") == F.lit(dt)) & (F.col("dataset") == F.lit(dataset)))


def preview(refined: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows with all columns, for an access check."""
    return refined.limit(n)


def quotes_for_day(refined: DataFrame, dt: str) -> DataFrame:
    """One day's quote rows with prices, volume and indicators, by ticker."""
    return _day_rows(refined, dt, "quotes").select(*QUOTE_VIEW).orderBy("ticker")


def aggregates_for_day(refined: DataFrame, dt: str) -> DataFrame:
    """One day's daily aggregate rows, by ticker."""
    return _day_rows(refined, dt, "daily_agg").select(*AGGREGATE_VIEW).orderBy("ticker")


def top_returns(refined: DataFrame, dt: str, k: int = 10) -> DataFrame:
    """The ``k`` largest signed daily returns of one day; ties go to the lower ticker.

    Signed, not absolute: the largest gains come first.  Spark plans this as
    a top-k (``TakeOrderedAndProject``), never a full sort.
    """
    return (
        _day_rows(refined, dt, "quotes")
        .where(F.col("daily_return_pct").isNotNull())
        .orderBy(F.desc("daily_return_pct"), F.asc("ticker"))
        .limit(k)
        .select(*RETURN_VIEW)
    )


def top_returns_every_day(refined: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest signed returns of every day, ranked 1 to ``k``.

    The rank filter lets Spark keep only ``k`` rows per day on each task
    before the shuffle (window group limit), so a day never moves more than
    ``k`` rows per task.
    """
    w = Window.partitionBy("dt").orderBy(F.desc("daily_return_pct"), F.asc("ticker"))
    return (
        refined.where((F.col("dataset") == "quotes") & F.col("daily_return_pct").isNotNull())
        .select("dt", F.row_number().over(w).cast("int").alias("rank"),
                "ticker", "closing_price", "prev_close", "daily_return_pct")
        .where(F.col("rank") <= k)
    )
