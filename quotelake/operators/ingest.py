"""Daily ingest: the latest session bar of each listed symbol, landed as raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.dates import calendar_parts, day_key
from quotelake.operators.extracts import dedupe_keep_last, extract_bars, latest_per_ticker
from quotelake.schema import RAW_COLUMNS

EXPECTED_UNIVERSE = 30


class NoBars(RuntimeError):
    """An ingest run produced no bar at all."""


def bars_to_raw(bars: DataFrame, keep=("ingest_seq",)) -> DataFrame:
    """Long bars in the raw-layer schema: vendor names, ``dt`` and calendar parts."""
    date = F.to_date("Date")
    year, month, day = calendar_parts(date)
    cols = {
        "Date": F.col("Date"), "ticker": F.col("ticker"),
        "Open": F.col("open"), "High": F.col("high"), "Low": F.col("low"),
        "Close": F.col("close"), "adj_close": F.col("adj_close"),
        "Volume": F.col("volume").cast("double"), "dt": day_key(date),
        "year": year, "month": month, "day": day,
        "Dividends": F.col("dividends"), "stock_splits": F.col("stock_splits"),
    }
    out = [cols[name].alias(name) for name in RAW_COLUMNS]
    return bars.select(*out, *[c for c in keep if c in bars.columns])


def run_batches(batches: DataFrame) -> DataFrame:
    """Each batch with its run date: the calendar date it was requested on."""
    return batches.withColumn("run_date", F.to_date("requested_at"))


def latest_bars_by_run(cells: DataFrame, batches: DataFrame, universe: DataFrame) -> DataFrame:
    """Per run date and listed symbol: the latest session bar of that run's batches.

    Per ``(run_date, ticker, Date)`` the last-arrived bar wins, then per
    ``(run_date, ticker)`` the latest ``Date``.  Both steps aggregate with
    map-side combining.
    """
    runs = run_batches(batches).select("ingest_seq", "run_date")
    listed = universe.select("ticker")
    bars = (
        extract_bars(cells, batches)
        .join(listed, "ticker", "left_semi")
        .join(runs, "ingest_seq")
    )
    deduped = dedupe_keep_last(bars, keys=("run_date", "ticker", "Date"))
    return latest_per_ticker(deduped, keys=("run_date", "ticker"))


def latest_bars_for_run(cells: DataFrame, batches: DataFrame, universe: DataFrame, run_date) -> DataFrame:
    """The latest bar of each listed symbol from batches requested on ``run_date``."""
    day = run_batches(batches).where(F.col("run_date") == F.lit(run_date)).drop("run_date")
    day_cells = cells.join(day.select("ingest_seq"), "ingest_seq", "left_semi")
    return latest_bars_by_run(day_cells, day, universe).drop("run_date")


def merge_into_raw_day(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Touched ``dt`` partitions after upserting ``landed`` raw rows.

    A touched day keeps every stored row whose ``(ticker, session date)``
    no landed row has; null tickers never match and stay.  Only touched days
    are returned, with ``Volume`` as a double.
    """
    # One row per calendar day.
    touched = F.broadcast(landed.select("dt").distinct())
    keys = landed.select("ticker", F.to_date("Date").alias("_day")).distinct()
    kept = (
        stored.join(touched, "dt", "left_semi")
        .withColumn("_day", F.to_date("Date"))
        .join(keys, ["ticker", "_day"], "left_anti")
        .drop("_day")
    )
    columns = [*RAW_COLUMNS, "ingest_seq"]
    as_raw = [F.col(c).cast("double").alias(c) if c == "Volume" else F.col(c) for c in columns]
    return kept.select(*as_raw).unionByName(landed.select(*as_raw))


def batch_summary(bars: DataFrame, keys=()) -> DataFrame:
    """Row count, exact distinct symbols and the sorted distinct days written."""
    aggs = [
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("ticker").alias("distinct_tickers"),
        F.sort_array(F.collect_set("dt")).alias("days"),
    ]
    return bars.groupBy(*keys).agg(*aggs)
