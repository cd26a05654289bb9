"""The raw layer as jobs read it: only the folders that can hold the wanted sessions.

A row may be filed under a later day than its session, so a bound on session
dates doesn't name the folders to read.  Each write therefore notes the first
and last session of every day it writes in a small table beside the layer.
Notes are only ever added, before the data, and a day counts with all of its
notes; so a write that fails, or replaces a day, never hides a row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.operators.conform import rows_filed_between
from quotelake.schema import RAW_COLUMNS
from quotelake.sources.sinks import path_exists, spans_location, write_raw
from quotelake.sources.tables import read_raw_quotes

STORED_COLUMNS = [*RAW_COLUMNS, "ingest_seq"]


def day_spans(spark: SparkSession, root: str) -> DataFrame | None:
    """First and last session date of each ``dt`` of the layer, if its writes noted them."""
    location = spans_location(root)
    if not path_exists(spark, location):
        return None
    return spark.read.parquet(location).groupBy("dt").agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))


def _filed_under(days: Sequence[str]):
    """Stored keys among ``days``, and null ones, whose day is their session's."""
    return F.col("dt").isin(list(days)) | F.col("dt").isNull()


def rows_dated_between(raw: DataFrame, root: str, first: dt.date, last: dt.date) -> DataFrame:
    """Rows of the layer at ``root`` whose session is in ``[first, last]``, both ends included.

    The bound on ``Date`` reaches the Parquet scan, and folders that hold no
    such session are not read.
    """
    if "Date" not in raw.columns or isinstance(raw.schema["Date"].dataType, T.StringType):
        return raw
    rows = raw.where((F.col("Date") >= F.lit(first)) & (F.col("Date") < F.lit(last + dt.timedelta(days=1))))
    spans = day_spans(raw.sparkSession, root)
    if spans is None:
        return rows
    # One string per calendar day of the range.
    held = spans.where((F.col("last_date") >= F.lit(first)) & (F.col("first_date") <= F.lit(last)))
    return rows.where(_filed_under([row["dt"] for row in held.collect() if row["dt"] is not None]))


@dataclass(frozen=True)
class RawLayer:
    """Stored raw rows: those of ``root``, and those of ``seed`` for days that ``root`` lacks.

    ``seed`` may be one file, a folder or a layer of its own; jobs write to ``root`` only.
    """

    spark: SparkSession
    seed: str
    root: str | None = None

    def _read(self, bounded: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
        seed = bounded(read_raw_quotes(self.spark, self.seed), self.seed)
        if self.root is None or not path_exists(self.spark, self.root):
            return seed
        own = bounded(read_raw_quotes(self.spark, self.root), self.root)
        replaced = [row["dt"] for row in day_spans(self.spark, self.root).select("dt").collect()]
        older = seed.where(F.col("dt").isNull() | ~F.col("dt").isin(replaced))
        return own.select(*STORED_COLUMNS).unionByName(older.select(*STORED_COLUMNS))

    def rows(self) -> DataFrame:
        return self._read(lambda raw, _: raw)

    def dated(self, first: dt.date, last: dt.date) -> DataFrame:
        """Rows whose session is in ``[first, last]``."""
        return self._read(lambda raw, root: rows_dated_between(raw, root, first, last))

    def filed(self, days: Sequence[str]) -> DataFrame:
        """Rows that can belong to the batches of ``days``: see ``rows_filed_between``."""
        return self._read(lambda raw, _: raw.where(_filed_under(days)) if "dt" in raw.columns else raw)

    def filed_between(self, start: str | None, end: str | None) -> DataFrame:
        return self._read(lambda raw, _: rows_filed_between(raw, start, end))

    def copied_around(self, days: Sequence[dt.date], lookback_days: int, location: str) -> RawLayer:
        """This layer with its seed reduced to what merging into ``days`` and refining them can read.

        These are the rows filed under the days, and those with a session from the first
        lookback to the days' last session.  They are copied to ``location``, so that many
        runs over the same days scan the whole seed only once.
        """
        stored = read_raw_quotes(self.spark, self.seed)
        if not days or "Date" not in stored.columns or isinstance(stored.schema["Date"].dataType, T.StringType):
            return self
        own = F.col("dt").isin([day.isoformat() for day in days])
        # Rows may be filed under a day before their session.
        latest = self._read(lambda raw, _: raw.where(own)).agg(F.max(F.to_date("Date"))).first()[0]
        first = min(days) - dt.timedelta(days=lookback_days)
        last = max(filter(None, (*days, latest)))
        near = (F.col("Date") >= F.lit(first)) & (F.col("Date") < F.lit(last + dt.timedelta(days=1)))
        stored.where(own | near).write.parquet(location)
        return RawLayer(self.spark, location, self.root)

    def write(self, rows: DataFrame) -> None:
        """Replace in ``root`` the days that ``rows`` hold."""
        if self.root is None:
            raise ValueError("the layer has no root to write to")
        write_raw(rows, self.root)
