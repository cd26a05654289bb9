"""Compaction of the raw layer to one row per symbol and session date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.extracts import dedupe_keep_last


def compact_raw_quotes(raw: DataFrame) -> DataFrame:
    """The last-delivered row per ``(ticker, trade_date)``, stored columns as stored.

    Rows with a null ticker are dropped; exact copies count once.  The
    winner is chosen by a struct maximum with map-side combining, so a
    symbol refreshed many times a day is reduced before the shuffle.
    """
    keyed = raw.where(F.col("ticker").isNotNull()).withColumn("trade_date", F.to_date("Date"))
    best = dedupe_keep_last(keyed, keys=("ticker", "trade_date"), order_by="ingest_seq")
    stored = [c for c in raw.columns]
    return best.select(*stored, "trade_date")
