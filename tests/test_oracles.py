"""Queries compared with independent SQL formulations over the same tables."""

import os

import pytest

from quotelake.operators import arrivals_sql, extracts_sql, history_sql, maintenance_sql, refine_sql, reports_sql
from quotelake.operators.refine import refine_range
from quotelake.plans import (
    arrival_jobs,
    backfill_jobs,
    ingest_jobs,
    maintenance_jobs,
    refine_jobs,
    report_jobs,
    serve_jobs,
)

from tests.oracle import assert_same_rows, duck

CASES = [
    ("conform", refine_jobs.conform_raw_quotes_job, refine_sql.CONFORM_RAW_QUOTES_SQL),
    ("snake_case_columns", refine_jobs.snake_case_columns_job, refine_sql.SNAKE_CASE_COLUMNS_SQL),
    ("check_refine_contract", refine_jobs.check_refine_contract_job, refine_sql.CHECK_REFINE_CONTRACT_SQL),
    ("refine_range", lambda s, d: refine_range(refine_jobs.conform_raw_quotes_job(s, d)),
     refine_sql.REFINE_RANGE_SQL),
    ("refine_as_arrived", refine_jobs.refine_as_arrived_job, refine_sql.REFINE_AS_ARRIVED_SQL),
    ("top_returns", serve_jobs.top_returns_job, refine_sql.TOP_RETURNS_SQL),
    ("quotes_for_day", serve_jobs.quotes_for_day_job, refine_sql.QUOTES_FOR_DAY_SQL),
    ("aggregates_for_day", serve_jobs.aggregates_for_day_job, refine_sql.AGGREGATES_FOR_DAY_SQL),
    ("top_returns_every_day", serve_jobs.top_returns_every_day_job, refine_sql.TOP_RETURNS_EVERY_DAY_SQL),
    ("daily_aggregate_all_days", refine_jobs.daily_aggregate_all_days_job, refine_sql.DAILY_AGGREGATE_ALL_DAYS_SQL),
    ("refine_counts_per_day", refine_jobs.refine_counts_per_day_job, refine_sql.REFINE_COUNTS_PER_DAY_SQL),
    ("repeated_raw_bars", refine_jobs.repeated_raw_bars_job, refine_sql.REPEATED_RAW_BARS_SQL),
    ("partition_date_mismatches", refine_jobs.partition_date_mismatches_job,
     refine_sql.PARTITION_DATE_MISMATCHES_SQL),
    ("extract_bars", ingest_jobs.extract_bars_job, extracts_sql.EXTRACT_BARS_SQL),
    ("dedupe", ingest_jobs.dedupe_bars_keep_last_job, extracts_sql.DEDUPE_BARS_KEEP_LAST_SQL),
    ("latest", ingest_jobs.latest_bar_per_ticker_job, extracts_sql.LATEST_BAR_PER_TICKER_SQL),
    ("absent", ingest_jobs.absent_requested_tickers_job, extracts_sql.ABSENT_REQUESTED_TICKERS_SQL),
    ("batch_summary", ingest_jobs.ingest_batch_summary_job, extracts_sql.INGEST_BATCH_SUMMARY_SQL),
    ("check_ingest", ingest_jobs.check_ingest_job, extracts_sql.CHECK_INGEST_SQL),
    ("date_spine", backfill_jobs.date_spine_job, extracts_sql.DATE_SPINE_SQL),
    ("backfill_coverage", backfill_jobs.backfill_coverage_job, extracts_sql.BACKFILL_COVERAGE_SQL),
    ("backfill_summary", backfill_jobs.backfill_summary_job, extracts_sql.BACKFILL_SUMMARY_SQL),
    ("classify", arrival_jobs.classify_arrivals_job, arrivals_sql.CLASSIFY_ARRIVALS_SQL),
    ("outcomes", arrival_jobs.arrival_outcome_summary_job, arrivals_sql.ARRIVAL_OUTCOME_SUMMARY_SQL),
    ("requests", arrival_jobs.distinct_refine_requests_job, arrivals_sql.DISTINCT_REFINE_REQUESTS_SQL),
    ("daily_ingest_and_refine", ingest_jobs.daily_ingest_and_refine_job, extracts_sql.DAILY_INGEST_AND_REFINE_SQL),
    ("backfill_and_refine", backfill_jobs.backfill_and_refine_job, extracts_sql.BACKFILL_AND_REFINE_SQL),
    ("arrival_triggered_refine", arrival_jobs.arrival_triggered_refine_job, arrivals_sql.ARRIVAL_TRIGGERED_REFINE_SQL),
    ("list_files", maintenance_jobs.list_partition_files_job, maintenance_sql.LIST_PARTITION_FILES_SQL),
    ("late_arrivals", report_jobs.late_arrival_report_job, reports_sql.LATE_ARRIVALS_SQL),
    ("longer_bars", report_jobs.weekly_monthly_bars_job, reports_sql.WEEKLY_MONTHLY_BARS_SQL),
    ("stale_days", report_jobs.stale_refined_days_job, reports_sql.STALE_DAYS_SQL),
    ("reconcile", report_jobs.reconcile_raw_with_vendor_job, reports_sql.RECONCILE_WITH_VENDOR_SQL),
    ("adjusted_prices", report_jobs.adjusted_price_history_job, history_sql.ADJUSTED_PRICE_HISTORY_SQL),
    ("bar_revisions", report_jobs.bar_revision_history_job, history_sql.BAR_REVISION_HISTORY_SQL),
    ("symbol_risk", report_jobs.symbol_risk_report_job, history_sql.SYMBOL_RISK_REPORT_SQL),
    ("select_files", maintenance_jobs.select_partitions_job, maintenance_sql.SELECT_PARTITIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name, job, sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, job, sql):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, tables), duck(tables, sql))
