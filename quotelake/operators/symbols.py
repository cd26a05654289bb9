"""Cleaning the operator-typed symbol universe."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUFFIX = ".SA"
MIN_LENGTH = 6


def clean_symbol(col):
    """Strip surrounding white space (tabs and line breaks too) and upper-case.

    ``trim`` removes blanks only, hence the regular expression.
    """
    return F.upper(F.regexp_replace(col, r"^\s+|\s+$", ""))


def clean_symbols(symbols: DataFrame, suffix: str = SUFFIX, min_len: int = MIN_LENGTH) -> DataFrame:
    """One row per valid cleaned symbol with its first listing position.

    Valid: ends with ``suffix``, has no ``?``, is at least ``min_len`` long.
    """
    cleaned = symbols.select(clean_symbol(F.col("ticker")).alias("ticker"), "position")
    valid = (
        F.col("ticker").endswith(suffix)
        & ~F.col("ticker").contains("?")
        & (F.length("ticker") >= min_len)
    )
    return (
        cleaned.where(F.col("ticker").isNotNull() & valid)
        .groupBy("ticker")
        .agg(F.min("position").cast("bigint").alias("position"))
    )
