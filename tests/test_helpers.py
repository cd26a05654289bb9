import datetime as dt

from pyspark.sql import functions as F

from quotelake.functions.dates import nanos_to_micros
from quotelake.operators.conform import cast_measures, order_columns, rows_filed_between
from quotelake.operators.extracts import read_vendor_bars
from quotelake.sources.sinks import write_raw
from quotelake.sources.tables import read_raw_quotes


def test_nanos_to_micros_truncates_toward_zero(spark):
    df = spark.createDataFrame([(1773187200123456789,), (-1500,), (None,)], "n long")
    rows = df.select(F.unix_micros(nanos_to_micros(F.col("n"), True)).alias("z"),
                     nanos_to_micros(F.col("n"), False).alias("naive")).collect()
    assert [r.z for r in rows] == [1773187200123456, -1, None]
    assert rows[1].naive == dt.datetime(1969, 12, 31, 23, 59, 59, 999999)


def test_order_and_cast(spark):
    df = spark.createDataFrame([("x", "1.5", "oops")], "extra string, closing_price string, volume string")
    out = cast_measures(order_columns(df, ["volume", "missing", "closing_price"]))
    assert out.columns == ["volume", "closing_price", "extra"]
    row = out.first()
    assert row.closing_price == 1.5 and row.volume is None


def test_read_vendor_bars_limits_symbols_and_dates(spark):
    batches = spark.createDataFrame([(1, dt.datetime(2026, 3, 11), "5d", ["A.SA", "B.SA"])],
                                    "ingest_seq bigint, requested_at timestamp_ntz, period string, tickers array<string>")
    cells = spark.createDataFrame(
        [(1, dt.datetime(2026, 3, 9), "Close__A.SA", 1.0), (1, dt.datetime(2026, 3, 10), "Close__A.SA", 2.0),
         (1, dt.datetime(2026, 3, 9), "Close__B.SA", 3.0)],
        "ingest_seq bigint, Date timestamp_ntz, field string, value double")
    symbols = spark.createDataFrame([("A.SA",)], "ticker string")
    got = read_vendor_bars(cells, batches, symbols, [(dt.date(2026, 3, 9), dt.date(2026, 3, 9))]).collect()
    assert [(r.ticker, r.close) for r in got] == [("A.SA", 1.0)]


def test_raw_round_trip(spark, tmp_path):
    rows = [(dt.datetime(2026, 3, d), "A.SA", 1.0 * d, 10, f"2026-03-{d:02d}", 2026, 3, d, d) for d in (9, 10, 11)]
    raw = spark.createDataFrame(rows, "Date timestamp_ntz, ticker string, Close double, Volume bigint, "
                                      "dt string, year int, month int, day int, ingest_seq bigint")
    root = str(tmp_path / "raw")
    write_raw(raw, root)
    write_raw(raw.where("day = 10"), root)
    stored = read_raw_quotes(spark, root)
    assert stored.count() == 3 and dict(stored.dtypes)["Volume"] == "double"
    assert dict(stored.dtypes)["dt"] == "string"
    assert rows_filed_between(stored, "2026-03-10", "2026-03-10").count() == 1
