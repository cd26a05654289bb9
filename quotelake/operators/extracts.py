"""Vendor extracts: wide frames reshaped into long bars, deduplicated and summarised.

An extract batch is stored one cell per row: ``(ingest_seq, Date, field,
value)``, where ``field`` is a wide column name in one of three shapes:
``Close__PETR4.SA`` (field, then symbol), ``PETR4.SA__Close`` (symbol, then
field) or a bare ``Close``, which belongs to the first symbol requested.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.schema import BAR_MEASURES

FIELDS = [vendor for _, vendor in BAR_MEASURES]
MEASURE_NAMES = [name for name, _ in BAR_MEASURES]
BAR_COLUMNS = ["ingest_seq", "Date", "ticker", *MEASURE_NAMES]
DEDUPED_COLUMNS = ["ticker", "Date", "ingest_seq", *MEASURE_NAMES]

SEPARATOR = "__"


def _field_list() -> Column:
    return F.array(*[F.lit(f) for f in FIELDS])


def parse_cells(cells: DataFrame, batches: DataFrame) -> DataFrame:
    """Each cell with its ``field`` and owning ``ticker``; unparseable cells drop out.

    NaN values become null.  Bare fields take the first requested symbol of
    their batch, found by a join on ``ingest_seq`` with the batch list.
    """
    # A symbol may hold the separator itself, so only a field's name at either end is cut off.
    field = F.col("field")
    first, last = F.substring_index(field, SEPARATOR, 1), F.substring_index(field, SEPARATOR, -1)
    fields = _field_list()
    leads, ends = F.array_contains(fields, first), F.array_contains(fields, last)
    named = field.contains(SEPARATOR)
    measure = F.when(leads, first).when(ends, last)
    rest = F.char_length(field) - len(SEPARATOR)
    owner = (
        F.when(named & leads, F.substring(field, F.char_length(first) + len(SEPARATOR) + 1, F.char_length(field)))
        .when(named & ends, F.substring(field, F.lit(1), rest - F.char_length(last)))
    )
    parsed = cells.select(
        "ingest_seq", "Date",
        measure.alias("measure"),
        owner.alias("owner"),
        F.when(~F.isnan("value"), F.col("value")).alias("value"),
    ).where(F.col("measure").isNotNull())
    heads = batches.select("ingest_seq", F.get(F.col("tickers"), 0).alias("_first"))
    return (
        parsed.join(heads, "ingest_seq", "left")
        .select("ingest_seq", "Date", "measure", "value",
                F.coalesce("owner", "_first").alias("ticker"))
        .where(F.col("ticker").isNotNull())
    )


def extract_bars(cells: DataFrame, batches: DataFrame) -> DataFrame:
    """One long bar per ``(ingest_seq, ticker, Date)`` that has at least one cell.

    Fields a batch lacks are null; bars whose cells are all NaN are kept with
    null measures.  A conditional aggregate pivots the fields in one shuffle.
    """
    parsed = parse_cells(cells, batches)
    measures = [
        F.max(F.when(F.col("measure") == vendor, F.col("value"))).alias(name)
        for name, vendor in BAR_MEASURES
    ]
    return parsed.groupBy("ingest_seq", "Date", "ticker").agg(*measures).select(*BAR_COLUMNS)


def dedupe_keep_last(bars: DataFrame, keys=("ticker", "Date"), order_by: str = "ingest_seq") -> DataFrame:
    """One bar per key: the whole bar with the greatest ``order_by``.

    ``max`` over a struct led by the ordering column picks the winner with
    map-side partial aggregation, so a key repeated in many batches is
    reduced before the shuffle; fields are never mixed across bars.
    """
    others = [c for c in bars.columns if c not in keys and c != order_by]
    best = F.max(F.struct(F.col(order_by), *[F.col(c) for c in others])).alias("_best")
    return bars.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in [order_by, *others]]
    )


def dedupe_bars_keep_last(bars: DataFrame) -> DataFrame:
    """The last-arrived bar per ``(ticker, Date)``."""
    return dedupe_keep_last(bars).select(*DEDUPED_COLUMNS)


def latest_per_ticker(bars: DataFrame, keys=("ticker",)) -> DataFrame:
    """Each key's bar with the greatest ``Date``: the last session before a holiday."""
    return dedupe_keep_last(bars, keys=keys, order_by="Date")


def absent_requested_tickers(cells: DataFrame, batches: DataFrame) -> DataFrame:
    """Requested symbols for which a batch returned no cell at all."""
    requested = batches.select(
        "ingest_seq", "requested_at", F.explode_outer("tickers").alias("ticker")
    ).where(F.col("ticker").isNotNull()).distinct()
    owned = parse_cells(cells, batches).select("ingest_seq", "ticker").distinct()
    return requested.join(owned, ["ingest_seq", "ticker"], "left_anti").select(
        "ingest_seq", "ticker", "requested_at"
    )


def read_vendor_bars(
    cells: DataFrame, batches: DataFrame, symbols: DataFrame, ranges: Sequence[tuple[dt.date, dt.date]],
) -> DataFrame:
    """Long bars of a symbol set over ``ranges`` of session dates, both ends included.

    The ranges must not overlap; they reach the scan of the cells.  Batches
    without cells contribute nothing.
    """
    wanted = F.lit(False)
    for first, last in ranges:
        wanted = wanted | ((F.col("Date") >= F.lit(first)) & (F.col("Date") < F.lit(last + dt.timedelta(days=1))))
    return extract_bars(cells.where(wanted), batches).join(symbols.select("ticker"), "ticker", "left_semi")
