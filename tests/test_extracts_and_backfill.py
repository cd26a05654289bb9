import datetime as dt


from quotelake.operators import backfill, extracts

D1 = dt.datetime(2026, 3, 9)
D2 = dt.datetime(2026, 3, 10)


def _batches(spark):
    # Made-up vendor requests and symbols for the test.
    rows = [
        (1, dt.datetime(2026, 3, 10, 19), "5d", ["AAA3.SA", "BBB4.SA"]),
        (2, dt.datetime(2026, 3, 11, 19), "5d", ["CCC3.SA"]),
        (3, dt.datetime(2026, 3, 11, 19, 5), "5d", ["AAA3.SA"]),
        (4, dt.datetime(2026, 3, 11, 19, 6), "5d", ["DDD3.SA"]),
    ]
    return spark.createDataFrame(rows, "ingest_seq bigint, requested_at timestamp_ntz, period string, "
                                       "tickers array<string>")


def _cells(spark):
    # Made-up wide-extract cells in all three column shapes, with NaN bars.
    nan = float("nan")
    rows = [
        (1, D1, "Close__AAA3.SA", 10.0), (1, D1, "AAA3.SA__Open", 9.0), (1, D2, "Close__AAA3.SA", 11.0),
        (1, D1, "BBB4.SA__Close", nan), (1, D1, "BBB4.SA__Volume", nan),
        (2, D2, "Close", 30.0), (2, D2, "Adj Close", 29.0), (2, D2, "Volume", 100.0),
        (3, D2, "Close__AAA3.SA", 12.0), (3, D2, "Junk__AAA3.SA", 1.0),
    ]
    return spark.createDataFrame(rows, "ingest_seq bigint, Date timestamp_ntz, field string, value double")


def test_extract_shapes_and_nan(spark):
    bars = {(r.ingest_seq, r.ticker, r.Date): r for r in
            extracts.extract_bars(_cells(spark), _batches(spark)).collect()}
    assert set(bars) == {(1, "AAA3.SA", D1), (1, "AAA3.SA", D2), (1, "BBB4.SA", D1),
                         (2, "CCC3.SA", D2), (3, "AAA3.SA", D2)}
    assert bars[(1, "AAA3.SA", D1)].open == 9.0 and bars[(1, "AAA3.SA", D1)].close == 10.0
    nulls = bars[(1, "BBB4.SA", D1)]
    assert nulls.close is None and nulls.volume is None
    flat = bars[(2, "CCC3.SA", D2)]
    assert (flat.close, flat.adj_close, flat.volume, flat.high) == (30.0, 29.0, 100.0, None)


def test_last_batch_wins_and_latest_bar(spark):
    bars = extracts.extract_bars(_cells(spark), _batches(spark))
    deduped = {(r.ticker, r.Date): r for r in extracts.dedupe_bars_keep_last(bars).collect()}
    assert deduped[("AAA3.SA", D2)].ingest_seq == 3 and deduped[("AAA3.SA", D2)].close == 12.0
    latest = {r.ticker: r.Date for r in extracts.latest_per_ticker(extracts.dedupe_bars_keep_last(bars)).collect()}
    assert latest == {"AAA3.SA": D2, "BBB4.SA": D1, "CCC3.SA": D2}


def test_absent_requested_tickers(spark):
    absent = {(r.ingest_seq, r.ticker) for r in
              extracts.absent_requested_tickers(_cells(spark), _batches(spark)).collect()}
    assert absent == {(4, "DDD3.SA")}


def _runs(spark, rows):
    return spark.createDataFrame(rows, "run_id bigint, start_date date, end_date date, today date")


def test_date_spine_defaults_and_reversed(spark):
    runs = _runs(spark, [
        (1, None, None, dt.date(2026, 3, 11)),
        (2, dt.date(2026, 3, 6), dt.date(2026, 3, 9), dt.date(2026, 3, 11)),
        (3, dt.date(2026, 3, 9), dt.date(2026, 3, 6), dt.date(2026, 3, 11)),
    ])
    spine = backfill.date_spine(runs)
    days = {r.run_id: [] for r in spine.collect()}
    for r in spine.orderBy("run_id", "day").collect():
        days[r.run_id].append((r.day, r.failed))
    assert days[1] == [(dt.date(2026, 3, d), False) for d in (9, 10, 11)]
    assert [d for d, _ in days[2]] == [dt.date(2026, 3, d) for d in (6, 7, 8, 9)]
    assert days[3] == [(None, True)]


def test_coverage_labels_days_without_bars(spark):
    runs = _runs(spark, [(1, dt.date(2026, 3, 6), dt.date(2026, 3, 9), dt.date(2026, 3, 11))])
    spine = backfill.date_spine(runs)
    landed = spark.createDataFrame(
        [(1, dt.datetime(2026, 3, 6)), (1, dt.datetime(2026, 3, 9)), (1, dt.datetime(2026, 3, 9))],
        "run_id bigint, Date timestamp_ntz")
    got = {r.day.day: (r.status, r.bar_rows) for r in backfill.backfill_coverage(spine, landed).collect()}
    assert got == {6: ("processed", 1), 7: ("no_data", 0), 8: ("no_data", 0), 9: ("processed", 2)}
    summary = backfill.backfill_summary(runs, backfill.backfill_coverage(spine, landed)).first()
    assert summary.processed_days == ["2026-03-06", "2026-03-09"]
    assert summary.no_data_days == ["2026-03-07", "2026-03-08"]
    assert summary.failed is False


def test_merge_keeps_other_symbols_of_the_day(spark):
    from quotelake.operators.ingest import merge_into_raw_day

    cols = ("Date timestamp_ntz, ticker string, Open double, High double, Low double, Close double, "
            "adj_close double, Volume bigint, dt string, year int, month int, day int, Dividends double, "
            "stock_splits double, ingest_seq bigint")
    day = dt.datetime(2026, 3, 10)
    stored = spark.createDataFrame([
        (day, "AAAA3.SA", None, None, None, 16.0, None, 5, "2026-03-10", 2026, 3, 10, 0.0, 0.0, 1),
        (day, "BBBB4.SA", None, None, None, 50.0, None, 5, "2026-03-10", 2026, 3, 10, 0.0, 0.0, 2),
        (day, None, None, None, None, 1.0, None, 5, "2026-03-10", 2026, 3, 10, 0.0, 0.0, 3),
        (dt.datetime(2026, 3, 9), "AAAA3.SA", None, None, None, 15.0, None, 5, "2026-03-09", 2026, 3, 9, 0.0, 0.0, 4),
    ], cols)
    landed = spark.createDataFrame([
        (day, "FFFF3.SA", None, None, None, 7.0, None, 9, "2026-03-10", 2026, 3, 10, 0.0, 0.0, 10),
        (day, "AAAA3.SA", None, None, None, 16.5, None, 9, "2026-03-10", 2026, 3, 10, 0.0, 0.0, 11),
    ], cols)
    merged = {(r.ticker, r.Close) for r in merge_into_raw_day(stored, landed).collect()}
    assert merged == {("AAAA3.SA", 16.5), ("BBBB4.SA", 50.0), (None, 1.0), ("FFFF3.SA", 7.0)}


def test_symbols_may_hold_the_separator(spark):
    """Made-up symbols with two underscores keep them, whichever end the field is at."""
    cells = spark.createDataFrame(
        [(1, D1, field, 1.0) for field in ("A__B3.SA__Close", "Open__A__B3.SA", "C___Close", "A__B3.SA")],
        "ingest_seq bigint, Date timestamp_ntz, field string, value double")
    bars = {r.ticker: (r.open, r.close) for r in extracts.extract_bars(cells, _batches(spark)).collect()}
    assert bars == {"A__B3.SA": (1.0, 1.0), "C_": (None, 1.0)}
