"""Jobs over every write of the stored raw-day files, rewrites in place included."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import rewrites
from quotelake.plans.common import report_failures, staged, table
from quotelake.session import new_location
from quotelake.sources.sinks import write_raw

log = logging.getLogger("quotelake.rewrites")


def read_and_report(versions: DataFrame) -> DataFrame:
    """All writes and their bars, each file read once; unreadable writes are reported."""
    stored = staged(rewrites.read_writes(versions), "writes")
    report_failures(log, rewrites.unreadable_writes(stored), "writes of raw-day files are unreadable")
    return stored


def file_rewrite_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars that each rewrite of a raw-day file removed, added or revised."""
    return rewrites.rewrite_changes(read_and_report(table(spark, tables_dir, "raw_file_versions")))


def restore_overwritten_days_job(spark: SparkSession, tables_dir: str, raw_root: str | None = None) -> DataFrame:
    """Rebuild raw days from all their writes, so that symbols lost in a rewrite come back.

    The rebuilt days are written to ``raw_root`` by the day that their path
    names; buckets that hold the same day share it.
    """
    stored = read_and_report(table(spark, tables_dir, "raw_file_versions"))
    bars = staged(rewrites.restored_bars(stored), "restored")
    day = F.regexp_extract("path", rewrites.RAW_DAY_PATH, 1)
    date = F.to_date(day)
    parts = {"dt": day, "year": F.year(date), "month": F.month(date), "day": F.dayofmonth(date)}
    write_raw(bars.withColumns(parts).drop("path", "version_id", "restored"),
              raw_root or new_location(spark, "raw-restored"))
    return bars
