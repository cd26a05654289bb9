"""Joins that limit a table to the symbols of another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def restrict_to_tickers(history: DataFrame, batch: DataFrame) -> DataFrame:
    """History rows whose ticker occurs in the batch; null tickers never match."""
    keys = batch.where(F.col("ticker").isNotNull()).select("ticker").distinct()
    return history.join(keys, "ticker", "left_semi")
