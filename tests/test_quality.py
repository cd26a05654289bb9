import os

import pytest
from pyspark.sql import functions as F

from quotelake.operators import quality
from quotelake.operators.refine_sql import MISSING_SESSIONS_SQL
from quotelake.plans import refine_jobs
from quotelake.plans.common import conformed_quotes, raw_quotes

from tests.oracle import assert_same_rows, duck


def test_approx_distinct_is_close(spark, sf001):
    conformed = conformed_quotes(spark, sf001)
    approx = quality.approx_distinct_tickers_per_day(conformed)
    exact = conformed.groupBy("dt").agg(F.count_distinct("ticker").alias("exact"), F.count(F.lit(1)).alias("n"))
    for r in approx.join(exact, "dt").collect():
        assert r.row_count == r.n
        allowed = 1 if r.exact < 20 else 0.05 * r.exact
        assert abs(r.distinct_tickers - r.exact) <= allowed


def test_profile(spark, sf0001):
    row = refine_jobs.profile_table_job(spark, sf0001).first()
    raw = raw_quotes(spark, sf0001)
    assert row.column_count == len(raw.columns)
    assert row.columns[0] == "Date:timestamp_ntz" and "dt:string" in row.columns
    assert row.row_count == raw.count()
    assert 0 < len(row.sample) <= 5


def test_checks_pass_on_latest_day_and_block_short_lookback(spark, sf0001):
    ok = dict(refine_jobs.check_refine_contract_job(spark, sf0001).collect())
    assert ok["required_columns"] and ok["close_column"] and ok["work_set_not_empty"] and ok["day_rows_present"]
    raw = raw_quotes(spark, sf0001)
    day = conformed_quotes(spark, sf0001).agg(F.max("dt")).first()[0]
    outcome = quality.refine_checks(raw, day, 6)
    assert dict(outcome)["lookback_at_least_7"] is False
    with pytest.raises(quality.CheckFailed):
        quality.enforce_checks(outcome)


def test_checks_report_missing_close(spark, sf0001):
    raw = raw_quotes(spark, sf0001).drop("Close")
    outcome = dict(quality.refine_checks(raw, "2025-12-31", 7))
    assert outcome["close_column"] is False and outcome["required_columns"] is True


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_missing_sessions(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(refine_jobs.missing_sessions_job(spark, tables), duck(tables, MISSING_SESSIONS_SQL))
