"""Refinement jobs: one arrived day, a range of days, refreshes and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.functions.dates import day_key
from quotelake.functions.names import snake_case_mapping
from quotelake.operators import quality
from quotelake.operators.conform import conform_raw_quotes, rows_filed_between
from quotelake.operators.joins import restrict_to_tickers
from quotelake.operators.refine import (
    CONFORMED_NAMES,
    RefineError,
    check_lookback,
    daily_aggregate,
    day_batch,
    default_day,
    lookback_slice,
    processing_date,
    refine_as_arrived,
    refine_range,
)
from quotelake.operators.compact import compact_raw_quotes
from quotelake.session import new_location
from quotelake.sources.sinks import path_exists, write_raw
from quotelake.sources.tables import read_raw_quotes
from quotelake.plans.common import (
    batches_of,
    conformed_quotes,
    days_of,
    land_refined,
    raw_layer,
    raw_quotes,
    read_refined,
    refine_batches,
)
from quotelake.schema import DEFAULT_LOOKBACK_DAYS, REFINED_PARTITIONING


def conform_raw_quotes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows of any vintage in the standard bar schema."""
    return conformed_quotes(spark, tables_dir)


def snake_case_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw column with its snake-case name; fails on a collision."""
    pairs = snake_case_mapping(raw_quotes(spark, tables_dir).columns)
    return spark.createDataFrame(pairs, "source_name string, snake_name string")


def _day_or_default(conformed: DataFrame, day: str | None) -> str:
    return day if day is not None else default_day(conformed)


def processing_date_job(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Latest trade date, partition key and symbol count of an arrived day."""
    raw = raw_quotes(spark, tables_dir)
    day = _day_or_default(conform_raw_quotes(raw), day)
    batch = day_batch(conform_raw_quotes(rows_filed_between(raw, day, day)), day)
    if batch.isEmpty():
        raise RefineError("the arrived day has no rows")
    return processing_date(batch)


def lookback_work_set(conformed: DataFrame, day: str, lookback_days: int) -> DataFrame:
    """History of the day's symbols within the lookback ending on its latest trade date."""
    check_lookback(lookback_days)
    batch = day_batch(conformed, day)
    as_of = batch.agg(F.max("trade_date")).first()[0]
    if as_of is None:
        raise RefineError(f"no raw rows filed under dt={day}")
    work = lookback_slice(restrict_to_tickers(conformed, batch), F.lit(as_of), lookback_days)
    work = work.select(*CONFORMED_NAMES)
    if work.isEmpty():
        raise RefineError(f"the work set of dt={day} is empty")
    return work


def lookback_work_set_job(
    spark: SparkSession, tables_dir: str, day: str | None = None,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    conformed = conformed_quotes(spark, tables_dir)
    return lookback_work_set(conformed, _day_or_default(conformed, day), lookback_days)


def check_refine_contract_job(
    spark: SparkSession, tables_dir: str, day: str | None = None,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Outcome of each refinement input check for one arrived day."""
    raw = raw_quotes(spark, tables_dir)
    if day is None:
        day = default_day(conform_raw_quotes(raw))
    return quality.checks_frame(spark, quality.refine_checks(raw, day, lookback_days))


def refine_day_job(
    spark: SparkSession, tables_dir: str, day: str | None = None,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS, location: str | None = None,
) -> DataFrame:
    """Refine one arrived day: check, compute, replace its partitions, publish.

    Returns the day's refined rows as stored.
    """
    layer = raw_layer(spark, tables_dir)
    day = _day_or_default(conform_raw_quotes(layer.rows()), day)
    quality.enforce_checks(quality.refine_checks(layer.rows(), day, lookback_days, layer.dated))
    location = land_refined(refine_batches(layer, batches_of(layer, [day]), lookback_days), location)
    return read_refined(spark, location, [day])


def refine_range_job(
    spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS, location: str | None = None,
    partition_by=REFINED_PARTITIONING,
) -> DataFrame:
    """Refine every day of ``[start, end]`` in one pass and one write job.

    Defaults to the whole history.  Written by ``(dt, dataset)``, the layout
    whose folder count does not grow with the symbol universe.
    """
    check_lookback(lookback_days)
    refined = refine_range(conformed_quotes(spark, tables_dir), start, end, lookback_days)
    location = land_refined(refined, location, partition_by, publish_as=None)
    return read_refined(spark, location, partition_by=partition_by)


def daily_aggregate_all_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily aggregates of every symbol's raw rows over the whole history."""
    conformed = conformed_quotes(spark, tables_dir).where(F.col("ticker").isNotNull())
    return daily_aggregate(conformed)


def late_days(raw: DataFrame) -> DataFrame:
    """Stored ``dt`` values later than the calendar date of their row."""
    return raw.where(F.col("dt") > day_key(F.to_date("Date"))).select("dt").distinct()


def refresh_after_late_day_job(
    spark: SparkSession, tables_dir: str, day: str | None = None,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS, location: str | None = None,
) -> DataFrame:
    """Recompute a late-landed day and every later day whose lookback reaches it."""
    raw = raw_quotes(spark, tables_dir)
    if day is None:
        day = late_days(raw).agg(F.min("dt")).first()[0]
        if day is None:
            raise RefineError("no day landed late")
    end = spark.range(1).select(
        day_key(F.date_add(F.to_date(F.lit(day)), lookback_days))
    ).first()[0]
    layer = raw_layer(spark, tables_dir)
    batches = conform_raw_quotes(layer.filed_between(day, end)).where(F.col("dt").between(day, end))
    refined = refine_batches(layer, batches, lookback_days)
    location = land_refined(refined, location, REFINED_PARTITIONING, publish_as=None)
    return read_refined(spark, location, partition_by=REFINED_PARTITIONING)


def refine_counts_per_day(conformed: DataFrame, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Per ``dt``: batch, work-set and output row counts of its refinement run.

    The work set of every day is counted at once: per-(ticker, date) counts
    are joined to each (day, ticker) pair's lookback dates, an equi-join whose
    keys are unique on one side, so no symbol concentrates in one task.
    """
    check_lookback(lookback_days)
    anchors = conformed.groupBy("dt").agg(
        F.count(F.lit(1)).alias("batch_rows"),
        F.count_distinct("ticker").alias("batch_tickers"),
        F.max("trade_date").alias("_anchor"),
    )
    # One row per calendar day.
    small = F.broadcast(anchors.select("dt", "_anchor"))
    pairs = (
        conformed.where(F.col("ticker").isNotNull()).select("dt", "ticker").distinct()
        .join(small, "dt")
        .select("dt", "ticker", F.explode(F.sequence(
            F.date_sub("_anchor", lookback_days), F.col("_anchor"))).alias("trade_date"))
    )
    per_bar = conformed.where(F.col("ticker").isNotNull()).groupBy("ticker", "trade_date").count()
    work = pairs.join(per_bar, ["ticker", "trade_date"]).groupBy("dt").agg(
        F.sum("count").alias("work_rows"))
    outputs = (
        conformed.where(F.col("ticker").isNotNull()).join(small, "dt")
        .where(F.col("trade_date") >= F.date_sub("_anchor", lookback_days))
        .groupBy("dt").agg(
            F.count(F.lit(1)).alias("quotes_rows"),
            F.count_distinct("year", "month", "day", "ticker").alias("daily_agg_rows"),
        )
    )
    joined = anchors.join(work, "dt", "left").join(outputs, "dt", "left")
    failed = F.coalesce(F.col("quotes_rows"), F.lit(0)) == 0
    zero = F.lit(0).cast(T.LongType())
    return joined.select(
        "dt", "batch_rows", "batch_tickers",
        F.when(failed, zero).otherwise(F.col("work_rows")).alias("work_rows"),
        F.when(failed, zero).otherwise(F.col("quotes_rows")).alias("quotes_rows"),
        F.when(failed, zero).otherwise(F.col("daily_agg_rows")).alias("daily_agg_rows"),
        failed.alias("failed"),
    )


def refine_counts_per_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refine_counts_per_day(conformed_quotes(spark, tables_dir))


def partition_date_mismatches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.partition_date_mismatches(raw_quotes(spark, tables_dir))


def repeated_raw_bars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_raw_bars(raw_quotes(spark, tables_dir))


def profile_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.profile(raw_quotes(spark, tables_dir))


def approx_distinct_tickers_per_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_distinct_tickers_per_day(conformed_quotes(spark, tables_dir))


def refine_as_arrived_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refined rows as per-arrival runs leave them, never refreshed afterwards."""
    return refine_as_arrived(conformed_quotes(spark, tables_dir))


def compact_raw_quotes_job(
    spark: SparkSession, tables_dir: str, raw_root: str | None = None,
) -> DataFrame:
    """One row per symbol and session date, the last delivered; rewritten by day.

    A day of ``raw_root`` whose rows all lost to later copies is left empty.
    """
    raw = raw_quotes(spark, tables_dir)
    compacted = compact_raw_quotes(raw).cache()
    root = raw_root or new_location(spark, "raw-compacted")
    write_raw(compacted.drop("trade_date"), root)
    for day in sorted(set(days_of(raw)) - set(days_of(compacted))) if raw_root else ():
        folder = f"{root.rstrip('/')}/dt={day}"
        if path_exists(spark, folder):
            nothing = read_raw_quotes(spark, root).drop("dt").limit(0)
            spark.createDataFrame([], nothing.schema).write.mode("overwrite").parquet(folder)
    return compacted


def missing_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions each symbol skipped between its first and last bar."""
    return quality.missing_sessions(conformed_quotes(spark, tables_dir))
