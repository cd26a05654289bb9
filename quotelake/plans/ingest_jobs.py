"""Ingest jobs: vendor extracts to long bars, the daily landing and its checks."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.operators import extracts, ingest
from quotelake.operators.symbols import clean_symbols
from quotelake.plans.common import (
    batches_of,
    days_of,
    land_refined,
    raw_layer,
    read_refined,
    refine_batches,
    report_failures,
    staged,
    stored_refined_schema,
    table,
)
from quotelake.schema import DEFAULT_LOOKBACK_DAYS, RAW_COLUMNS, REFINED_NAMES
from quotelake.session import new_location
from quotelake.sources.history import RawLayer
from quotelake.sources.sinks import path_exists

log = logging.getLogger("quotelake.ingest")


def _extract_inputs(spark: SparkSession, tables_dir: str):
    return table(spark, tables_dir, "extract_cells"), table(spark, tables_dir, "extract_batches")


def extract_bars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells, batches = _extract_inputs(spark, tables_dir)
    return extracts.extract_bars(cells, batches)


def clean_symbols_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_symbols(table(spark, tables_dir, "symbols"))


def dedupe_bars_keep_last_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extracts.dedupe_bars_keep_last(extract_bars_job(spark, tables_dir))


def latest_bar_per_ticker_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    deduped = dedupe_bars_keep_last_job(spark, tables_dir)
    return extracts.latest_per_ticker(deduped).select(*extracts.DEDUPED_COLUMNS)


def absent_requested_tickers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells, batches = _extract_inputs(spark, tables_dir)
    return extracts.absent_requested_tickers(cells, batches)


def report_absent(cells: DataFrame, batches: DataFrame) -> str | None:
    """Report requested symbols that their batch has no data for; the others land all the same."""
    return report_failures(log, extracts.absent_requested_tickers(cells, batches), "requested symbols have no data")


def default_run_date(batches: DataFrame):
    return batches.agg(F.max(F.to_date("requested_at"))).first()[0]


def check_universe(universe: DataFrame) -> int:
    """Warn, without failing, when the cleaned universe is not the expected size."""
    size = universe.count()
    if size != ingest.EXPECTED_UNIVERSE:
        log.warning("cleaned symbol universe has %d symbols, expected %d", size, ingest.EXPECTED_UNIVERSE)
    return size


def run_extracts(spark: SparkSession, tables_dir: str, run_date) -> tuple[DataFrame, DataFrame]:
    """Cells and batches of one run; the batches' numbers bound the scan of the cells."""
    cells, batches = _extract_inputs(spark, tables_dir)
    own = batches.where(F.to_date("requested_at") == F.lit(run_date))
    first, last = own.agg(F.min("ingest_seq"), F.max("ingest_seq")).first()
    inside = F.col("ingest_seq").between(F.lit(first), F.lit(last)) if first is not None else F.lit(False)
    return cells.where(inside), own


def latest_landing(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """The run's raw rows, one per listed symbol, with their batch's ``ingest_seq``."""
    run_date = run_date or default_run_date(table(spark, tables_dir, "extract_batches"))
    cells, batches = run_extracts(spark, tables_dir, run_date)
    universe = clean_symbols(table(spark, tables_dir, "symbols"))
    check_universe(universe)
    landed = staged(ingest.bars_to_raw(ingest.latest_bars_for_run(cells, batches, universe, run_date)), "landed")
    if landed.isEmpty():
        raise ingest.NoBars(f"the ingest run of {run_date} produced no bar")
    report_absent(cells, batches)
    return landed


def land_merged(layer: RawLayer, landed: DataFrame) -> DataFrame:
    """Upsert landed raw rows into the days of ``layer`` that they touch; returns those days.

    The merged days are staged under the shared folder first, because the
    merge reads the partitions it replaces.  Rerunning changes nothing.
    """
    merged = staged(ingest.merge_into_raw_day(layer.filed(days_of(landed)), landed), "raw-staging")
    layer.write(merged)
    return merged


def ingest_latest_bars_job(
    spark: SparkSession, tables_dir: str, run_date=None, raw_root: str | None = None,
) -> DataFrame:
    """Daily ingest: land each listed symbol's latest bar, merged into its raw day."""
    landed = latest_landing(spark, tables_dir, run_date)
    land_merged(raw_layer(spark, tables_dir, raw_root or new_location(spark, "raw")), landed)
    summary = ingest.batch_summary(landed).first()
    log.info("landed %d rows, %d symbols, days %s", summary["row_count"],
             summary["distinct_tickers"], summary["days"])
    return landed.select(*RAW_COLUMNS)


def merge_into_raw_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored raw days touched by the latest ingest run, after the upsert."""
    landed = latest_landing(spark, tables_dir)
    return land_merged(raw_layer(spark, tables_dir, new_location(spark, "raw")), landed) \
        .select(*RAW_COLUMNS, "ingest_seq")


def ingest_runs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Run dates, every run's landed bars, and the cleaned universe."""
    cells, batches = _extract_inputs(spark, tables_dir)
    universe = clean_symbols(table(spark, tables_dir, "symbols"))
    runs = ingest.run_batches(batches).select("run_date").distinct()
    bars = ingest.bars_to_raw(ingest.latest_bars_by_run(cells, batches, universe), keep=("run_date",))
    return runs, bars, universe


def ingest_batch_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date: rows landed, distinct symbols and sorted days written."""
    runs, bars, _ = ingest_runs(spark, tables_dir)
    summary = ingest.batch_summary(bars, keys=("run_date",))
    empty = F.array().cast(T.ArrayType(T.StringType()))
    return runs.join(summary, "run_date", "left").select(
        "run_date",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce("distinct_tickers", F.lit(0)).cast("bigint").alias("distinct_tickers"),
        F.coalesce("days", empty).alias("days"),
    )


def check_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date: fail when nothing landed, warn when the universe is not 30."""
    runs, bars, universe = ingest_runs(spark, tables_dir)
    size = universe.count()
    counts = bars.groupBy("run_date").agg(F.count(F.lit(1)).alias("bar_rows"))
    rows = F.coalesce("bar_rows", F.lit(0)).cast("bigint")
    return runs.join(counts, "run_date", "left").select(
        "run_date", rows.alias("bar_rows"), F.lit(size).cast("bigint").alias("universe_size"),
        F.when(rows == 0, "fail").when(F.lit(size) != ingest.EXPECTED_UNIVERSE, "warn")
        .otherwise("ok").alias("status"),
    )


def refine_replaced_days(
    layer: RawLayer, days: Sequence[str], lookback_days: int = DEFAULT_LOOKBACK_DAYS, location: str | None = None,
) -> DataFrame:
    """Refine the days that were just written to the layer; returns them as stored and published."""
    location = land_refined(refine_batches(layer, batches_of(layer, days), lookback_days), location)
    return read_refined(layer.spark, location, days)


def daily_ingest_and_refine_job(
    spark: SparkSession, tables_dir: str, run_date=None, raw_root: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Land the latest bars into their raw days, then refine every touched day."""
    layer = raw_layer(spark, tables_dir, raw_root or new_location(spark, "raw"))
    return ingest_and_refine(layer, tables_dir, run_date, location)


def ingest_and_refine(layer: RawLayer, tables_dir: str, run_date=None, location: str | None = None) -> DataFrame:
    """One daily run over ``layer``: see ``daily_ingest_and_refine_job``."""
    landed = latest_landing(layer.spark, tables_dir, run_date)
    land_merged(layer, landed)
    return refine_replaced_days(layer, days_of(landed), location=location)


def replay_daily_runs_job(
    spark: SparkSession, tables_dir: str, raw_root: str | None = None, location: str | None = None,
    run_dates: Sequence | None = None,
) -> DataFrame:
    """Run each day's ingest and refinement in order, every run on the layers that the last one left.

    Takes the dates on which extracts were requested, or ``run_dates``.  A run
    without bars fails: it is reported, changes nothing, and the next one goes
    on.  Returns the whole refined table; run again over the same locations,
    the last run leaves it as it is.
    """
    raw_root = raw_root or new_location(spark, "raw")
    location = location or new_location(spark, "refined")
    if run_dates is None:
        requested = table(spark, tables_dir, "extract_batches").select(F.to_date("requested_at").alias("run_date"))
        run_dates = [row["run_date"] for row in requested.distinct().orderBy("run_date").collect()]
    sessions = table(spark, tables_dir, "extract_cells").select(F.to_date("Date").alias("day")).distinct()
    # Runs land bars of these sessions only: one row per calendar day.
    days = [row["day"] for row in sessions.where(F.col("day").isNotNull()).collect()]
    layer = raw_layer(spark, tables_dir, raw_root).copied_around(
        days, DEFAULT_LOOKBACK_DAYS, new_location(spark, "replayed"))
    failed = []
    for run_date in run_dates:
        try:
            ingest_and_refine(layer, tables_dir, run_date, location)
        except ingest.NoBars as error:
            failed.append((run_date, str(error)))
    report_failures(log, spark.createDataFrame(failed, "run_date date, error string"), "daily runs failed")
    if not path_exists(spark, location):
        return spark.createDataFrame([], stored_refined_schema()).select(*REFINED_NAMES)
    return read_refined(spark, location)
