import datetime as dt

import pytest
from pyspark.sql import functions as F

from quotelake.operators.conform import MissingColumn, conform_raw_quotes
from quotelake.operators.refine import (
    RefineError,
    bucket_of,
    bucket_widths,
    refine_day,
    refine_range,
    rows_seen_by_runs,
)
from quotelake.plans.common import conformed_quotes

DAYS = ["2026-03-02", "2026-03-03", "2026-03-04", "2026-03-05", "2026-03-06",
        "2026-03-09", "2026-03-10", "2026-03-11"]
CLOSES = {
    "AAAA3.SA": [10, 11, 12, 13, 14, 15, 16, 20],
    "BBBB4.SA": [50, "-", "-", "-", "-", "-", "-", 55],
    "CCCC3.SA": ["-"] * 6 + [0, 5],
    "DDDD3.SA": ["-"] * 5 + [8, None, 10],
    "EEEE3.SA": ["-"] * 6 + [4, None],
    "FFFF3.SA": ["-"] * 6 + [7, "-"],
    "GGGG3.SA": ["-"] * 6 + [10, 5],
}


@pytest.fixture(scope="module")
def golden(spark):
    """Invented daily closes around Wednesday 2026-03-11 ('-' means no row)."""
    rows, seq = [], 0
    for ticker, closes in CLOSES.items():
        for day, close in zip(DAYS, closes):
            if close == "-":
                continue
            seq += 1
            d = dt.date.fromisoformat(day)
            rows.append((dt.datetime(d.year, d.month, d.day), ticker,
                         None if close is None else float(close), 1000, day, seq))
    raw = spark.createDataFrame(rows, "Date timestamp_ntz, ticker string, Close double, Volume bigint, "
                                      "dt string, ingest_seq bigint")
    return conform_raw_quotes(raw)


def _quotes(df):
    out = {}
    for r in df.where("dataset = 'quotes'").collect():
        out[r.ticker] = (r.prev_close, None if r.daily_return_pct is None else round(r.daily_return_pct, 6),
                         None if r.ma7_close is None else round(r.ma7_close, 6))
    return out


def test_golden_lookback_7(golden):
    refined = refine_day(golden, "2026-03-11", 7)
    assert refined.count() == 12
    assert _quotes(refined) == {
        "AAAA3.SA": (16.0, 25.0, 15.0),
        "BBBB4.SA": (None, None, 55.0),
        "CCCC3.SA": (0.0, None, 2.5),
        "DDDD3.SA": (None, None, 9.0),
        "EEEE3.SA": (4.0, None, 4.0),
        "GGGG3.SA": (10.0, -50.0, 7.5),
    }
    aggs = refined.where("dataset = 'daily_agg'").collect()
    assert all(r.row_count == 1 for r in aggs)
    eeee = [r for r in aggs if r.ticker == "EEEE3.SA"][0]
    assert eeee.avg_close is None and eeee.max_close is None


def test_golden_lookback_10(golden):
    got = _quotes(refine_day(golden, "2026-03-11", 10))
    assert got["AAAA3.SA"] == (16.0, 25.0, 14.428571)
    assert got["BBBB4.SA"] == (50.0, 10.0, 52.5)


def test_short_lookback_fails(golden):
    with pytest.raises(RefineError):
        refine_range(golden, lookback_days=6)


def test_missing_close_fails(spark):
    raw = spark.createDataFrame([(dt.datetime(2026, 3, 2), "A.SA")], "Date timestamp_ntz, ticker string")
    with pytest.raises(MissingColumn):
        conform_raw_quotes(raw)


def test_range_equals_each_day(spark, sf0001):
    conformed = conformed_quotes(spark, sf0001).cache()
    whole = refine_range(conformed)
    days = [r.dt for r in conformed.select("dt").distinct().orderBy(F.desc("dt")).limit(4).collect()]
    for day in days:
        one = refine_range(conformed, day, day)
        assert sorted(map(tuple, one.collect()), key=str) == \
            sorted(map(tuple, whole.where(F.col("dt") == day).collect()), key=str)


def test_bucket_width_does_not_change_results(spark, sf0001):
    conformed = conformed_quotes(spark, sf0001).cache()
    a = refine_range(conformed, bucket_days=32)
    b = refine_range(conformed, bucket_days=3)
    c = refine_range(conformed, rows_per_bucket=1)
    for other in (b, c):
        assert a.exceptAll(other).count() == 0 and other.exceptAll(a).count() == 0


def test_one_day_buckets_match_sql(spark, odd):
    from quotelake.operators.refine_sql import REFINE_RANGE_SQL

    from tests.oracle import assert_same_rows, duck

    refined = refine_range(conformed_quotes(spark, odd), rows_per_bucket=1)
    assert_same_rows(refined, duck(odd, REFINE_RANGE_SQL))


def test_preview_rows_come_from_the_refined_table(spark, sf0001):
    from quotelake.plans.serve_jobs import preview_refined_job

    preview = preview_refined_job(spark, sf0001)
    whole = refine_range(conformed_quotes(spark, sf0001))
    assert preview.count() == min(20, whole.count())
    assert preview.exceptAll(whole).count() == 0


def test_one_large_symbol_day_is_spread(spark):
    """A made-up symbol with 3,000 bars on one of its days: many window buckets, the same rows."""
    rows = [(dt.datetime(2026, 3, day), "A.SA", float(n % 97) if n % 5 else None, f"2026-03-{day:02d}", 5000 * day + n)
            for day in range(2, 12) for n in range(3000 if day == 6 else 3)]
    conformed = conform_raw_quotes(spark.createDataFrame(
        rows, "Date timestamp_ntz, ticker string, Close double, dt string, ingest_seq bigint"))
    widths = bucket_widths(conformed, 32, 100)
    sizes = conformed.join(widths, "ticker").groupBy(bucket_of().alias("b")).count().collect()
    assert len(sizes) == 9 + 30 and max(row["count"] for row in sizes) == 100
    cut, whole = (refine_range(conformed, rows_per_bucket=n) for n in (100, 10_000))
    assert cut.count() == whole.count() and cut.exceptAll(whole).isEmpty()


def test_symbols_are_never_dealt_out_whole(golden):
    """Rows reach the windows by ticker and bucket, so that one large symbol is spread over many tasks."""
    plan = refine_range(golden)._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in plan.splitlines() if "Exchange hashpartitioning(ticker" in line and "_bucket" in line]
    assert windows and "SortMergeJoin" not in plan


def test_rows_lend_only_their_close_to_other_days(golden):
    rows = rows_seen_by_runs(golden, 7)
    own = rows.where("dt = _run")
    assert own.count() == golden.count() and own.where("volume IS NULL").isEmpty()
    lent = rows.where("dt IS NULL")
    assert lent.where("closing_price IS NOT NULL").count() > 0
    assert lent.where("volume IS NOT NULL OR year IS NOT NULL").isEmpty()
