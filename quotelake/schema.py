"""Column lists and schemas shared by the raw and refined layers."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw-layer columns in stored order, as ingest and backfill land them.
RAW_COLUMNS = [
    "Date", "ticker", "Open", "High", "Low", "Close", "adj_close", "Volume",
    "dt", "year", "month", "day", "Dividends", "stock_splits",
]

# Types the raw layer is written with: Volume as a double so that days never
# disagree on its type.
RAW_TYPES = {
    "Date": T.TimestampNTZType(), "ticker": T.StringType(),
    "Open": T.DoubleType(), "High": T.DoubleType(), "Low": T.DoubleType(),
    "Close": T.DoubleType(), "adj_close": T.DoubleType(), "Volume": T.DoubleType(),
    "dt": T.StringType(), "year": T.IntegerType(), "month": T.IntegerType(),
    "day": T.IntegerType(), "Dividends": T.DoubleType(), "stock_splits": T.DoubleType(),
    "ingest_seq": T.LongType(),
}

# Conformed bar columns, the input of refinement.
CONFORMED_COLUMNS = [
    ("trade_date", T.DateType()), ("dt", T.StringType()),
    ("year", T.IntegerType()), ("month", T.IntegerType()), ("day", T.IntegerType()),
    ("ticker", T.StringType()),
    ("opening_price", T.DoubleType()), ("high", T.DoubleType()), ("low", T.DoubleType()),
    ("closing_price", T.DoubleType()), ("volume", T.DoubleType()),
    ("adj_close", T.DoubleType()), ("dividends", T.DoubleType()),
    ("stock_splits", T.DoubleType()), ("ingest_seq", T.LongType()),
]

# The refined table: a tagged union of 'quotes' and 'daily_agg' rows.
REFINED_COLUMNS = [
    ("dataset", T.StringType()), ("trade_date", T.DateType()), ("dt", T.StringType()),
    ("year", T.IntegerType()), ("month", T.IntegerType()), ("day", T.IntegerType()),
    ("ticker", T.StringType()),
    ("opening_price", T.DoubleType()), ("high", T.DoubleType()), ("low", T.DoubleType()),
    ("closing_price", T.DoubleType()), ("volume", T.DoubleType()),
    ("prev_close", T.DoubleType()), ("daily_return_pct", T.DoubleType()),
    ("ma7_close", T.DoubleType()),
    ("avg_close", T.DoubleType()), ("sum_volume", T.DoubleType()),
    ("max_close", T.DoubleType()), ("min_close", T.DoubleType()),
    ("row_count", T.LongType()),
]

REFINED_NAMES = [name for name, _ in REFINED_COLUMNS]

# Default partition layout of the refined table, and the coarser layout that
# rewrites whole days but keeps the file count independent of the symbol count.
REFINED_PARTITIONING = ("dt", "dataset")
REFINED_PARTITIONING_BY_SYMBOL = ("dt", "ticker", "dataset")

# Columns of one long bar reshaped from a wide vendor extract.
BAR_MEASURES = [
    ("open", "Open"), ("high", "High"), ("low", "Low"), ("close", "Close"),
    ("adj_close", "Adj Close"), ("volume", "Volume"), ("dividends", "Dividends"),
    ("stock_splits", "Stock Splits"),
]

MIN_LOOKBACK_DAYS = 7
DEFAULT_LOOKBACK_DAYS = 7
