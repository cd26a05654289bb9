"""Writes of stored raw-day files: what each rewrite changed, and bars that a rewrite lost.

A storage bucket keeps one file per raw day, and a later run replaces it in
place.  Writes are rows of ``(version_id, path, modificationTime, length,
content)``; a larger ``version_id`` is a later write.
"""

from __future__ import annotations

import io
import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators.extracts import dedupe_keep_last

# The reader below runs in Python workers, also on executors without this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RAW_DAY_PATH = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/]+/raw/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/quotes\.parquet\z"

PRICES = ["Open", "High", "Low", "Close"]
BAR = ["Date", *PRICES, "Volume", "dt", "ingest_seq"]

_STORED = pa.schema([
    ("version_id", pa.int64()), ("path", pa.string()), ("readable", pa.bool_()), ("ticker", pa.string()),
    ("Date", pa.timestamp("us")), *[(name, pa.float64()) for name in PRICES], ("Volume", pa.int64()),
    ("dt", pa.string()), ("ingest_seq", pa.int64()),
])
STORED = ("version_id bigint, path string, readable boolean, ticker string, Date timestamp_ntz, Open double, "
          "High double, Low double, Close double, Volume bigint, dt string, ingest_seq bigint")


def _stored_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for version, path, content in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
            try:
                table = pq.read_table(io.BytesIO(content))
                own = [table.column(name).combine_chunks().cast(_STORED.field(name).type, safe=False)
                       if name in table.schema.names else pa.nulls(len(table), _STORED.field(name).type)
                       for name in _STORED.names[3:]]
            except (pa.ArrowException, OSError):
                own = None
            yield pa.RecordBatch.from_pylist(
                [{"version_id": version, "path": path, "readable": own is not None}], _STORED)
            if own:
                n = len(table)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([version] * n, pa.int64()), pa.array([path] * n, pa.string()),
                     pa.nulls(n, pa.bool_()), *own], schema=_STORED)


def read_writes(versions: DataFrame) -> DataFrame:
    """Each write of a raw-day file as one row that says whether it is ``readable``, and its bars.

    Bars have a null ``readable``.  Other paths, and days that are no dates, drop out.
    """
    day = F.try_to_date(F.regexp_extract("path", RAW_DAY_PATH, 1), "yyyy-MM-dd")
    wanted = versions.where(F.col("path").rlike(RAW_DAY_PATH) & day.isNotNull())
    return wanted.select("version_id", "path", "content").mapInArrow(_stored_rows, STORED)


def unreadable_writes(stored: DataFrame) -> DataFrame:
    return stored.where("NOT readable").select("version_id", "path")


def _bars(stored: DataFrame) -> DataFrame:
    return stored.where("readable IS NULL AND ticker IS NOT NULL").drop("readable")


def rewrite_changes(stored: DataFrame) -> DataFrame:
    """From ``read_writes``: the bars that each rewrite removed, added or revised.

    A write is compared with the readable one before it.  Each bar meets its
    counterparts in one aggregation: as the new bar of its own write, and as the
    old one of the next.
    """
    order = Window.partitionBy("path").orderBy("version_id")
    writes = stored.where("readable").select(
        "version_id", "path", F.lag("version_id").over(order).isNotNull().alias("_rewrite"),
        F.lead("version_id").over(order).alias("_next"))
    bars = dedupe_keep_last(_bars(stored).select("version_id", "ticker", "ingest_seq", *PRICES, "Volume"),
                            keys=("version_id", "ticker"))
    values = F.struct(*PRICES, "Volume")
    nothing = F.lit(None)
    sides = bars.join(writes, "version_id").select("path", "ticker", F.inline(F.array(
        F.struct(F.when(F.col("_rewrite"), F.col("version_id")).alias("version_id"),
                 nothing.alias("old"), values.alias("new")),
        F.struct(F.col("_next").alias("version_id"), values.alias("old"), nothing.alias("new")))))
    pairs = sides.where("version_id IS NOT NULL").groupBy("version_id", "path", "ticker").agg(
        F.first("old", ignorenulls=True).alias("old"), F.first("new", ignorenulls=True).alias("new"))
    change = F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "added").otherwise("revised")
    return pairs.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "version_id", "path", "ticker", change.alias("change"),
        F.col("old.Close").alias("old_close"), F.col("new.Close").alias("new_close"),
        F.col("old.Volume").alias("old_volume"), F.col("new.Volume").alias("new_volume"))


def restored_bars(stored: DataFrame) -> DataFrame:
    """From ``read_writes``: each path's bars from the last readable write that has their ticker.

    ``restored`` marks bars that the path's last readable write lacks.
    """
    last = stored.where("readable").groupBy("path").agg(F.max("version_id").alias("_last"))
    newest = F.max(F.struct("version_id", "ingest_seq", *[name for name in BAR if name != "ingest_seq"]))
    bars = _bars(stored).groupBy("path", "ticker").agg(newest.alias("_bar"))
    return bars.join(last, "path").select(
        "path", "ticker", *[F.col(f"_bar.{name}") for name in BAR], "_bar.version_id",
        (F.col("_bar.version_id") < F.col("_last")).alias("restored"))


def latest_days(stored: DataFrame) -> DataFrame:
    """From ``read_writes``: the rows of each path's last readable write, filed under the path's day."""
    last = stored.where("readable").groupBy("path").agg(F.max("version_id").alias("version_id"))
    return stored.where("readable IS NULL").join(last, ["path", "version_id"], "left_semi").withColumn(
        "dt", F.regexp_extract("path", RAW_DAY_PATH, 1)).drop("readable", "path", "version_id")


def changed_days(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """``dt`` of each day in ``incoming`` whose rows aren't those that the layer has."""
    def totals(rows: DataFrame, sign: int) -> DataFrame:
        values = [F.col(name).cast("double") if name == "Volume" else F.col(name) for name in ("ticker", *BAR)]
        return rows.select("dt", F.xxhash64(*values).cast("decimal(38,0)").alias("_hash"), F.lit(sign).alias("_n"))

    both = totals(incoming, 1).unionByName(totals(stored, -1))
    sums = both.groupBy("dt").agg(
        F.sum(F.col("_hash") * F.col("_n")).alias("_sum"), F.sum("_n").alias("_rows"), F.max("_n").alias("_new"))
    return sums.where("_new > 0 AND (_sum <> 0 OR _rows <> 0)").select("dt")
