"""Jobs that report on the state of the raw and refined layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import history, refine, reports
from quotelake.operators.maintenance import list_partition_files, without_impossible_days
from quotelake.plans.arrival_jobs import distinct_refine_requests_job
from quotelake.plans.common import conformed_quotes, raw_quotes, table
from quotelake.plans.ingest_jobs import clean_symbols_job, dedupe_bars_keep_last_job
from quotelake.plans.maintenance_jobs import audit_listed


def late_arrival_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that landed after their session day was over, by day."""
    return reports.late_arrivals(raw_quotes(spark, tables_dir), table(spark, tables_dir, "raw_landings"))


def weekly_monthly_bars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily history as weekly and monthly bars."""
    return reports.weekly_monthly_bars(raw_quotes(spark, tables_dir))


def stale_refined_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days to refresh, because rows in their lookback landed after they were refined."""
    return refine.stale_days(conformed_quotes(spark, tables_dir))


def reconcile_raw_with_vendor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions to backfill, and sessions that the vendor no longer has."""
    return reports.reconcile_with_vendor(
        raw_quotes(spark, tables_dir), dedupe_bars_keep_last_job(spark, tables_dir),
        clean_symbols_job(spark, tables_dir))


def daily_operations_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, notifications and files of every raw day; files of impossible days don't count."""
    objects = without_impossible_days(table(spark, tables_dir, "raw_objects"))
    return reports.daily_operations(
        conformed_quotes(spark, tables_dir), distinct_refine_requests_job(spark, tables_dir),
        audit_listed(objects, list_partition_files(objects)))


def adjusted_price_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole price history, adjusted for splits and dividends."""
    return history.adjusted_prices(raw_quotes(spark, tables_dir))


def bar_revision_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each bar with the span in which it was current."""
    return history.bar_revisions(raw_quotes(spark, tables_dir), table(spark, tables_dir, "raw_landings"))


def symbol_risk_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return, volatility, deepest loss and beta of each symbol."""
    return history.symbol_risk(adjusted_price_history_job(spark, tables_dir))
