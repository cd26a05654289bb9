"""Backfill: every bar of each requested calendar range, with day coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.dates import day_key, week_monday


def run_bounds(runs: DataFrame) -> DataFrame:
    """Inclusive bounds per run: defaults are this week's Monday and today.

    ``failed`` marks runs whose start is after their end.
    """
    start = F.coalesce(F.col("start_date"), week_monday(F.col("today")))
    end = F.coalesce(F.col("end_date"), F.col("today"))
    return runs.select("run_id", start.alias("start"), end.alias("end"),
                       (start > end).alias("failed"))


def date_spine(runs: DataFrame) -> DataFrame:
    """One row per run and calendar day; a failed run gives one row with no day.

    ``sequence`` would silently count down for reversed bounds, so those runs
    are marked failed instead of expanded.
    """
    bounds = run_bounds(runs)
    days = F.when(~F.col("failed"), F.sequence("start", "end")).otherwise(F.array(F.lit(None).cast("date")))
    return bounds.select("run_id", F.explode(days).alias("day"), "failed")


def backfill_bars(spine: DataFrame, bars: DataFrame) -> DataFrame:
    """Every run's bars: one row per ``(run_id, ticker, Date)`` for its days.

    ``bars`` holds one deduplicated raw bar per ``(ticker, Date)``.  The join
    is on the calendar day; overlapping runs each get their own rows.
    """
    days = spine.where(~F.col("failed")).select("run_id", F.col("day").alias("_day"))
    return bars.withColumn("_day", F.to_date("Date")).join(days, "_day").drop("_day")


def backfill_coverage(spine: DataFrame, landed: DataFrame) -> DataFrame:
    """Each day of each successful run, labelled ``processed`` or ``no_data``."""
    counts = landed.groupBy("run_id", F.to_date("Date").alias("day")).agg(
        F.count(F.lit(1)).alias("bar_rows"))
    days = spine.where(~F.col("failed")).select("run_id", "day")
    joined = days.join(counts, ["run_id", "day"], "left")
    rows = F.coalesce(F.col("bar_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        "run_id", "day",
        F.when(rows > 0, "processed").otherwise("no_data").alias("status"),
        rows.alias("bar_rows"),
    )


def backfill_summary(runs: DataFrame, coverage: DataFrame) -> DataFrame:
    """Per run: failed or not, and its processed and empty days in order.

    Lists hold at most one entry per calendar day of the run's range.
    """
    text = day_key(F.col("day"))
    per_run = coverage.groupBy("run_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("status") == "processed", text))).alias("processed_days"),
        F.sort_array(F.collect_list(F.when(F.col("status") == "no_data", text))).alias("no_data_days"),
    )
    empty = F.array().cast("array<string>")
    return run_bounds(runs).join(per_run, "run_id", "left").select(
        "run_id", "failed",
        F.coalesce("processed_days", empty).alias("processed_days"),
        F.coalesce("no_data_days", empty).alias("no_data_days"),
    )
