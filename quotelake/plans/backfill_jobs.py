"""Backfill jobs: requested date ranges landed into the raw layer and refined."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.operators import backfill, extracts, ingest
from quotelake.operators.symbols import clean_symbols
from quotelake.plans.common import days_of, raw_layer, report_failures, table
from quotelake.plans.ingest_jobs import refine_replaced_days
from quotelake.schema import RAW_COLUMNS
from quotelake.session import new_location
from quotelake.sources.history import RawLayer

log = logging.getLogger("quotelake.backfill")


def date_spine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backfill.date_spine(table(spark, tables_dir, "backfill_runs"))


def listed_bars(spark: SparkSession, tables_dir: str, ranges: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """One raw bar per listed ``(ticker, Date)`` within ``ranges``: the last to arrive, with its batch."""
    universe = clean_symbols(table(spark, tables_dir, "symbols")).select("ticker")
    bars = extracts.read_vendor_bars(
        table(spark, tables_dir, "extract_cells"), table(spark, tables_dir, "extract_batches"), universe, ranges)
    return ingest.bars_to_raw(extracts.dedupe_keep_last(bars))


def requested_ranges(spine: DataFrame) -> list[tuple[dt.date, dt.date]]:
    """The days of all runs as ranges that neither overlap nor touch; at most one per calendar day."""
    days = spine.where("day is not null").select("day").distinct()
    island = F.date_sub("day", F.row_number().over(Window.orderBy("day")))
    merged = days.withColumn("_island", island).groupBy("_island").agg(
        F.min("day").alias("first"), F.max("day").alias("last"))
    return sorted((row["first"], row["last"]) for row in merged.collect())


def backfill_rows(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The date spine and every run's backfilled raw rows (with ``ingest_seq``)."""
    runs = table(spark, tables_dir, "backfill_runs")
    spine = backfill.date_spine(runs)
    failed = spine.where(F.col("failed")).select("run_id")
    report_failures(log, failed, "backfill runs have their start after their end; skipped")
    return spine, backfill.backfill_bars(
        spine, listed_bars(spark, tables_dir, requested_ranges(spine)))


def land_backfill(layer: RawLayer, rows: DataFrame) -> list[str]:
    """Replace each processed day's raw partition with its bars, each bar once; returns those days.

    Days without bars are not touched; rows are sorted by ``dt, ticker,
    Date`` within the files.
    """
    bars = rows.drop("run_id").dropDuplicates(["ticker", "Date"]).cache()
    layer.write(bars)
    days = days_of(bars)
    bars.unpersist()
    return days


def backfill_range_job(spark: SparkSession, tables_dir: str, raw_root: str | None = None) -> DataFrame:
    """Every run's bars, one row per ``(run_id, ticker, Date)``, landed by day."""
    spine, rows = backfill_rows(spark, tables_dir)
    rows = rows.cache()
    land_backfill(raw_layer(spark, tables_dir, raw_root or new_location(spark, "raw")), rows)
    coverage = backfill.backfill_coverage(spine, rows)
    report_failures(log, coverage.where(F.col("status") == "no_data"), "requested days had no data")
    return rows.select("run_id", *RAW_COLUMNS)


def backfill_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    spine, rows = backfill_rows(spark, tables_dir)
    return backfill.backfill_coverage(spine, rows)


def backfill_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    spine, rows = backfill_rows(spark, tables_dir)
    coverage = backfill.backfill_coverage(spine, rows)
    return backfill.backfill_summary(table(spark, tables_dir, "backfill_runs"), coverage)


def backfill_and_refine_job(spark: SparkSession, tables_dir: str, raw_root: str | None = None) -> DataFrame:
    """Land the backfilled days, then refine every day the backfill replaced."""
    _, rows = backfill_rows(spark, tables_dir)
    layer = raw_layer(spark, tables_dir, raw_root or new_location(spark, "raw"))
    return refine_replaced_days(layer, land_backfill(layer, rows))
