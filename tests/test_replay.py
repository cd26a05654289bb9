"""Daily runs in order on lasting layers, and reads of them that skip old days."""

import datetime as dt

import pytest

from quotelake.operators import extracts_sql
from quotelake.operators.conform import conform_raw_quotes
from quotelake.operators.refine import refine_range
from quotelake.plans import ingest_jobs
from quotelake.plans.common import batches_of, raw_layer, read_refined, refine_batches
from quotelake.plans.refine_jobs import compact_raw_quotes_job
from quotelake.plans.serve_jobs import latest_refined_day, latest_served_day
from quotelake.sources.history import RawLayer
from quotelake.sources.sinks import write_raw
from tests.oracle import assert_same_rows, duck_many

RAW = ("Date timestamp_ntz, ticker string, Open double, High double, Low double, Close double, adj_close double, "
       "Volume bigint, dt string, year int, month int, day int, Dividends double, stock_splits double, "
       "ingest_seq bigint")


def bar(day: int, ticker: str, close: float, seq: int, filed: int | None = None):
    """A made-up bar of March 2026."""
    folder = f"2026-03-{filed or day:02d}"
    return (dt.datetime(2026, 3, day), ticker, None, None, None, close, None, 5, folder, 2026, 3, day, 0.0, 0.0, seq)


def test_replay_matches_sql(spark, sf0001):
    runs = {row["day"] for row in spark.read.parquet(f"{sf0001}/extract_batches.parquet").selectExpr(
        "to_date(requested_at) AS day").collect()}
    want = duck_many(sf0001, extracts_sql.REFINED_BY_RUN_SQL, [{"run": run} for run in sorted(runs)])
    assert len(want) > 10
    assert_same_rows(ingest_jobs.replay_daily_runs_job(spark, sf0001), want)


@pytest.fixture
def three_runs(spark, tmp_path):
    """Made-up tables: both symbols on the 9th, no bars on the 10th, only a lagging one on the 11th."""
    tables = str(tmp_path / "tables")
    spark.createDataFrame([(1, "AAAA3.SA"), (2, "BBBB4.SA")], "position bigint, ticker string") \
        .write.parquet(f"{tables}/symbols.parquet")
    spark.createDataFrame(
        [(100 + day, dt.datetime(2026, 3, day, 18), "5d", ["AAAA3.SA", "BBBB4.SA"]) for day in (9, 10, 11)],
        "ingest_seq bigint, requested_at timestamp_ntz, period string, tickers array<string>") \
        .write.parquet(f"{tables}/extract_batches.parquet")
    spark.createDataFrame(
        [(109, dt.datetime(2026, 3, 9), "Close__AAAA3.SA", 10.0), (109, dt.datetime(2026, 3, 9), "Close__BBBB4.SA", 20.0),
         (111, dt.datetime(2026, 3, 9), "Close__BBBB4.SA", 21.0)],
        "ingest_seq bigint, Date timestamp_ntz, field string, value double") \
        .write.parquet(f"{tables}/extract_cells.parquet")
    spark.createDataFrame([bar(6, "AAAA3.SA", 8.0, 1), bar(6, "BBBB4.SA", 16.0, 2), bar(9, "CCCC3.SA", 5.0, 3)], RAW) \
        .write.parquet(f"{tables}/raw_quotes.parquet")
    return tables, str(tmp_path / "raw"), str(tmp_path / "refined")


def test_runs_build_on_each_other(spark, three_runs, caplog):
    tables, raw, refined = three_runs
    rows = ingest_jobs.replay_daily_runs_job(spark, tables, raw, refined).where("dataset = 'quotes'").collect()
    assert {(row.ticker, row.closing_price, row.prev_close) for row in rows} == {
        ("AAAA3.SA", 10.0, 8.0), ("BBBB4.SA", 21.0, 16.0), ("CCCC3.SA", 5.0, None)}
    assert "1 daily runs failed" in caplog.text
    before = read_refined(spark, refined).collect()
    again = ingest_jobs.replay_daily_runs_job(spark, tables, raw, refined, [dt.date(2026, 3, 11)]).collect()
    assert sorted(map(str, again)) == sorted(map(str, before))


def test_bounded_refinement_reads_few_folders(spark, tmp_path):
    """A row of the 5th, filed on the 12th, is in the lookback of the 10th and must be found there."""
    rows = [bar(day, "AAAA3.SA", float(day), day) for day in range(2, 21)]
    rows = [row for row in rows if row[-1] != 5] + [bar(5, "AAAA3.SA", 5.0, 30, filed=12)]
    root = str(tmp_path / "raw")
    write_raw(spark.createDataFrame(rows, RAW), root)
    layer = RawLayer(spark, root)
    plan = layer.dated(dt.date(2026, 3, 3), dt.date(2026, 3, 10))._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]
    assert "2026-03-12" in filters and "2026-03-10" in filters
    assert "2026-03-11" not in filters and "2026-03-02" not in filters
    days = ["2026-03-10", "2026-03-12"]
    found = refine_batches(layer, batches_of(layer, days))
    want = refine_range(conform_raw_quotes(layer.rows())).where("dt IN ('2026-03-10', '2026-03-12')")
    assert found.count() == want.count() and found.exceptAll(want).count() == 0


def test_default_day_comes_from_the_newest_folders(spark, tmp_path):
    """The newest made-up folders hold nothing that is refined, and one row has no stored day."""
    rows = [bar(day, "AAAA3.SA", 1.0, day) for day in range(2, 16)]
    rows += [bar(16, None, 1.0, 20), bar(1, "AAAA3.SA", 1.0, 21, filed=17), bar(17, None, 1.0, 22)]
    write_raw(spark.createDataFrame(rows, RAW), str(tmp_path / "raw_quotes.parquet"))
    layer = raw_layer(spark, str(tmp_path))
    assert latest_served_day(layer) == latest_refined_day(conform_raw_quotes(layer.rows())) == "2026-03-15"
    unfiled = bar(19, "BBBB4.SA", 1.0, 30)
    write_raw(spark.createDataFrame([(*unfiled[:8], None, *unfiled[9:])], RAW), layer.seed)
    assert latest_served_day(layer) == latest_refined_day(conform_raw_quotes(layer.rows())) == "2026-03-19"


def test_compaction_empties_days_that_lost_all_rows(spark, tmp_path):
    """A made-up bar of the 9th, filed on the 12th, loses to a later copy."""
    root = str(tmp_path / "raw")
    rows = [bar(9, "AAAA3.SA", 1.0, 1, filed=12), bar(9, "AAAA3.SA", 2.0, 2), bar(10, "AAAA3.SA", 3.0, 3)]
    spark.createDataFrame(rows, RAW).write.parquet(str(tmp_path / "raw_quotes.parquet"))
    write_raw(spark.createDataFrame(rows, RAW), root)
    assert compact_raw_quotes_job(spark, str(tmp_path), root).count() == 2
    assert {(row.dt, row.Close) for row in RawLayer(spark, root).rows().collect()} == {
        ("2026-03-09", 2.0), ("2026-03-10", 3.0)}


def test_replaced_days_hide_the_seed(spark, tmp_path):
    seed, root = str(tmp_path / "raw_quotes.parquet"), str(tmp_path / "raw")
    spark.createDataFrame([bar(9, "AAAA3.SA", 1.0, 1), bar(10, "AAAA3.SA", 2.0, 2)], RAW).write.parquet(seed)
    layer = raw_layer(spark, str(tmp_path), root)
    assert layer.rows().count() == 2
    layer.write(spark.createDataFrame([bar(10, "BBBB4.SA", 3.0, 3)], RAW))
    assert {(row.ticker, row.dt) for row in layer.rows().collect()} == {
        ("AAAA3.SA", "2026-03-09"), ("BBBB4.SA", "2026-03-10")}


def test_copied_layer_refines_days_alike(spark, tmp_path):
    """Made-up rows: sessions filed early, late and without a day; most of the history is not copied."""
    rows = [bar(day, "AAAA3.SA", float(day), day) for day in range(1, 29)]
    rows += [bar(13, "BBBB4.SA", 3.0, 40, filed=10), bar(5, "BBBB4.SA", 4.0, 41, filed=11), bar(9, "BBBB4.SA", 5.0, 42)]
    rows[-1] = (*rows[-1][:8], None, *rows[-1][9:])
    seed, days = str(tmp_path / "seed"), [dt.date(2026, 3, day) for day in (9, 10, 11)]
    spark.createDataFrame(rows, RAW).write.parquet(seed)
    layer = RawLayer(spark, seed)
    copied = layer.copied_around(days, 7, str(tmp_path / "copy"))
    # Sessions 2 to 13: the 13th is filed under the 10th.
    assert copied.rows().count() == 15
    keys = [day.isoformat() for day in days]
    want, got = (refine_batches(one, batches_of(one, keys)) for one in (layer, copied))
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_replay_scans_the_whole_history_once(spark, three_runs, monkeypatch):
    tables, raw, refined = three_runs
    seeds = []
    merge = ingest_jobs.land_merged
    monkeypatch.setattr(ingest_jobs, "land_merged", lambda layer, rows: seeds.append(layer.seed) or merge(layer, rows))
    ingest_jobs.replay_daily_runs_job(spark, tables, raw, refined)
    assert len(seeds) == 2 and len(set(seeds)) == 1
    assert f"{tables}/raw_quotes.parquet" not in seeds
