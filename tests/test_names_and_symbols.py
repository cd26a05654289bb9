import pytest

from quotelake.functions.names import ColumnNameCollision, snake_case, snake_case_mapping
from quotelake.operators.symbols import clean_symbols


@pytest.mark.parametrize(
    "source, expected",
    [
        ("Adj Close", "adj_close"), ("tradeDate", "trade_date"), ("Stock-Splits", "stock_splits"),
        ("HTTPServer", "http_server"), ("closeUSD", "close_usd"), ("price.high", "price_high"),
        ("  Date ", "date"), ("ingest_seq", "ingest_seq"),
    ],
)
def test_snake_case(source, expected):
    assert snake_case(source) == expected


def test_collision_is_rejected():
    with pytest.raises(ColumnNameCollision):
        snake_case_mapping(["Adj Close", "adj_close"])


def test_clean_symbols_keeps_first_position(spark):
    rows = [(0, " petr4.sa "), (1, "PETR4.SA"), (2, "VALE3"), (3, "AB.SA"), (4, "ABC.SA"),
            (5, "IT?B4.SA"), (6, "\tvale3.sa\n"), (7, None), (8, ""), (9, "x" * 300)]
    df = spark.createDataFrame(rows, "position bigint, ticker string")
    got = {r.ticker: r.position for r in clean_symbols(df).collect()}
    assert got == {"PETR4.SA": 0, "ABC.SA": 4, "VALE3.SA": 6}


def test_clean_symbols_ignores_later_entries(spark):
    base = spark.createDataFrame([(1, "abcd3.sa")], "position bigint, ticker string")
    more = base.unionByName(spark.createDataFrame([(9, " ABCD3.SA")], "position bigint, ticker string"))
    assert clean_symbols(base).collect() == clean_symbols(more).collect()
