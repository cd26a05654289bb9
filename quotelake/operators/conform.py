"""Conforming raw rows of any vintage to the standard bar schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.functions.dates import calendar_parts, day_key
from quotelake.functions.names import snake_case_mapping
from quotelake.schema import CONFORMED_COLUMNS

# Snake-case raw names renamed to the refined vocabulary.
PRICE_RENAMES = {"open": "opening_price", "close": "closing_price"}

MEASURES = ["opening_price", "high", "low", "closing_price", "volume",
            "adj_close", "dividends", "stock_splits"]


class MissingColumn(ValueError):
    """A column the refinement cannot do without is absent."""


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to snake case in one projection; fails on collisions."""
    pairs = snake_case_mapping(df.columns)
    return df.toDF(*[snake for _, snake in pairs])


def rename_prices(df: DataFrame) -> DataFrame:
    """``open`` -> ``opening_price`` and ``close`` -> ``closing_price`` where present."""
    present = {k: v for k, v in PRICE_RENAMES.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def _number(df: DataFrame, name: str) -> Column:
    """A measure as a double; invalid numbers become null instead of failing."""
    if name not in df.columns:
        return F.lit(None).cast(T.DoubleType())
    return F.col(name).try_cast(T.DoubleType())


def cast_measures(df: DataFrame) -> DataFrame:
    """The four prices and ``volume`` as doubles, where present; bad numbers become null."""
    present = [c for c in ("opening_price", "high", "low", "closing_price", "volume") if c in df.columns]
    return df.withColumns({c: _number(df, c) for c in present}) if present else df


def order_columns(df: DataFrame, preferred: list[str]) -> DataFrame:
    """The preferred columns that exist first, in that order, then the rest."""
    first = [c for c in preferred if c in df.columns]
    rest = [c for c in df.columns if c not in first]
    return df.select(*[F.col(f"`{c}`") for c in first + rest])


def trade_date_expr(df: DataFrame) -> Column:
    """The bar's calendar date: ``trade_date`` if present, else ``date``."""
    for name in ("trade_date", "date"):
        if name in df.columns:
            dtype = df.schema[name].dataType
            if isinstance(dtype, T.StringType):
                return F.try_to_date(F.col(name))
            return F.to_date(F.col(name))
    raise MissingColumn("raw rows need a date or trade_date column")


def partition_key_expr(df: DataFrame, trade_date: Column) -> Column:
    """Keep the stored ``dt``; fill a null or absent one from the trade date."""
    derived = day_key(trade_date)
    if "dt" in df.columns:
        return F.coalesce(F.col("dt").cast(T.StringType()), derived)
    return derived


def conform_raw_quotes(raw: DataFrame) -> DataFrame:
    """One conformed bar per raw row; copies stay.

    Snake-cases names, renames prices, casts measures to double, takes the
    trade date, keeps or derives ``dt`` and recomputes the calendar parts.
    A missing date, ticker or close column is an error; other missing
    measures become nulls.
    """
    df = rename_prices(normalize_column_names(raw))
    if "ticker" not in df.columns:
        raise MissingColumn("raw rows need a ticker column")
    if "closing_price" not in df.columns:
        raise MissingColumn("raw rows need a close column")
    trade_date = trade_date_expr(df)
    staged = df.select(
        trade_date.alias("trade_date"),
        *[F.col(c) for c in df.columns if c in ("dt", "ticker", "ingest_seq")],
        *[_number(df, m).alias(m) for m in MEASURES],
    )
    seq = (F.col("ingest_seq").cast(T.LongType()) if "ingest_seq" in staged.columns
           else F.lit(None).cast(T.LongType()))
    out = staged.select(
        "trade_date",
        partition_key_expr(staged, F.col("trade_date")).alias("dt"),
        *calendar_parts(F.col("trade_date")),
        F.col("ticker").cast(T.StringType()).alias("ticker"),
        *MEASURES,
        seq.alias("ingest_seq"),
    )
    return out.select(*[F.col(n).cast(t).alias(n) for n, t in CONFORMED_COLUMNS])


def rows_filed_between(raw: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Raw rows whose partition key can fall in ``[start, end]``.

    A row's key is its stored ``dt``, or its trade date when that is null,
    so the filter keeps stored keys inside the bounds and null keys.  It is
    phrased on the stored column, so a ``dt``-partitioned layer reads only
    those folders (plus the null-key folder).  Conform and filter on the
    conformed ``dt`` afterwards for the exact set.
    """
    if "dt" not in raw.columns or (start is None and end is None):
        return raw
    inside = F.lit(True)
    if start is not None:
        inside = inside & (F.col("dt") >= F.lit(start))
    if end is not None:
        inside = inside & (F.col("dt") <= F.lit(end))
    return raw.where(inside | F.col("dt").isNull())
