"""Maintenance of stored raw-day files: listing, selection, timestamp audit and repair.

Stored objects are rows of ``(path, modificationTime, length, content)``, the
shape of Spark's ``binaryFile`` source.  Footers and values are read on the
executors with PyArrow, one file per row, so files are never gathered on the
driver.
"""

from __future__ import annotations

import io
import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.ordering import number_rows

# The per-file readers below run in Python workers; shipping this module by
# value lets them run on executors that do not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAILY_LAYOUT = r"^.*/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/quotes\.parquet\z"
KEY_OF_PATH = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/]+/(.*)$"
BUCKET_OF_PATH = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/]+/"


def key_of(path):
    """The object key: the path after scheme and bucket."""
    return F.regexp_extract(path, KEY_OF_PATH, 1)


def backup_path(path, prefix: str):
    """Where a file's copy goes: under ``prefix`` in the file's own bucket."""
    return F.concat(F.regexp_extract(path, BUCKET_OF_PATH, 0), F.lit(prefix.strip("/") + "/"), key_of(path))


def list_partition_files(objects: DataFrame, prefix: str = "raw", pattern: str = DAILY_LAYOUT) -> DataFrame:
    """Manifest of stored files matching the daily layout under ``prefix``.

    A matching key whose date is not a real date fails the job.
    """
    key = key_of(F.col("path"))
    listed = objects.select("path", key.alias("key"), "length", "modificationTime").where(
        F.col("key").startswith(prefix.rstrip("/") + "/") & F.col("key").rlike(pattern)
    )
    text = F.regexp_extract("key", pattern, 1)
    day = F.try_to_date(text, "yyyy-MM-dd")
    checked = F.when(day.isNull(), F.raise_error(F.concat(F.lit("not a real date in "), F.col("key")))) \
        .otherwise(day)
    return listed.select("path", "key", checked.alias("dt"), "length", "modificationTime")


def without_impossible_days(objects: DataFrame, pattern: str = DAILY_LAYOUT) -> DataFrame:
    """Stored files but those in the daily layout whose day is no real date."""
    impossible = F.try_to_date(F.regexp_extract("path", pattern, 1), "yyyy-MM-dd").isNull()
    return objects.where(~(F.col("path").rlike(pattern) & impossible))


class BadBounds(ValueError):
    """The lower date bound is after the upper one."""


def select_partitions(manifest: DataFrame, dt_from=None, dt_to=None, max_files: int = 0) -> DataFrame:
    """Files within the inclusive date bounds, then the first ``max_files`` by path.

    ``seq`` numbers the kept files in path order; 0 means no cap.
    """
    if dt_from is not None and dt_to is not None and dt_from > dt_to:
        raise BadBounds(f"dt_from {dt_from} is after dt_to {dt_to}")
    kept = manifest
    if dt_from is not None:
        kept = kept.where(F.col("dt") >= F.lit(dt_from))
    if dt_to is not None:
        kept = kept.where(F.col("dt") <= F.lit(dt_to))
    if max_files > 0:
        kept = kept.orderBy("path").limit(max_files)
    return number_rows(kept, "path")


def scanned_count(manifest: DataFrame, dt_from=None, dt_to=None, max_files: int = 0) -> int:
    """Files a capped run visits in path order, counting the one that trips the cap.

    The cap is checked before the date bounds, on every listed file.
    """
    total = manifest.count()
    if max_files <= 0:
        return total
    inside = F.lit(True)
    if dt_from is not None:
        inside = inside & (F.col("dt") >= F.lit(dt_from))
    if dt_to is not None:
        inside = inside & (F.col("dt") <= F.lit(dt_to))
    numbered = number_rows(manifest.select("path", inside.alias("_in")), "path", "_pos")
    hits = numbered.where("_in").orderBy("_pos").limit(max_files)
    if hits.count() < max_files:
        return total
    last = hits.agg(F.max("_pos")).first()[0]
    return int(min(last + 1, total))


def _unit_of(t: pa.DataType) -> str | None:
    return t.unit if pa.types.is_timestamp(t) else None


def _read(content: bytes) -> pa.Table:
    return pq.read_table(io.BytesIO(content))


AUDIT_SCHEMA = ("path string, status string, ns_columns int, date_unit string, date_zoned boolean, "
                "volume_type string, has_ingested_at boolean, rows bigint")


def _audit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                table = _read(bytes(content))
            except Exception:
                out.append((path, "failed", None, None, None, None, None, None))
                continue
            schema = table.schema
            ns = sum(1 for f in schema if _unit_of(f.type) == "ns")
            date = schema.field("Date").type if "Date" in schema.names else None
            volume = schema.field("Volume").type if "Volume" in schema.names else None
            out.append((
                path, "converted" if ns else "skipped", ns,
                _unit_of(date) if date is not None else None,
                bool(date is not None and pa.types.is_timestamp(date) and date.tz is not None),
                None if volume is None else ("double" if pa.types.is_floating(volume) else "bigint"),
                "ingested_at" in schema.names, table.num_rows,
            ))
        yield pd.DataFrame(out, columns=["path", "status", "ns_columns", "date_unit", "date_zoned",
                                         "volume_type", "has_ingested_at", "rows"])


def audit_files(files: DataFrame) -> DataFrame:
    """Per file: readable or not, nanosecond column count and physical schema."""
    return files.select("path", "content").mapInPandas(_audit_batches, AUDIT_SCHEMA)


def micros_of(values: pa.Array, unit: str) -> pa.Array:
    """Integer microseconds of a timestamp array; finer units truncate toward zero."""
    longs = values.cast(pa.int64())
    if unit == "ns":
        return pc.divide(longs, 1000)
    if unit == "ms":
        return pc.multiply(longs, 1000)
    if unit == "s":
        return pc.multiply(longs, 1_000_000)
    return longs


REPAIR_SCHEMA = "path string, column string, row_index bigint, value_us bigint, zoned boolean, status string"

_REPAIR = pa.schema([
    ("path", pa.string()), ("column", pa.string()), ("row_index", pa.int64()),
    ("value_us", pa.int64()), ("zoned", pa.bool_()), ("status", pa.string()),
])


def _repair_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            try:
                table = _read(content)
            except Exception:
                yield pa.RecordBatch.from_pylist([{"path": path, "status": "failed"}], _REPAIR)
                continue
            fields = [f for f in table.schema if _unit_of(f.type) == "ns"]
            status = "converted" if fields else "skipped"
            yield pa.RecordBatch.from_pylist([{"path": path, "status": status}], _REPAIR)
            for field in fields:
                column = table.column(field.name).combine_chunks()
                n = len(column)
                yield pa.RecordBatch.from_arrays([
                    pa.array([path] * n, pa.string()),
                    pa.array([field.name] * n, pa.string()),
                    pa.array(range(n), pa.int64()),
                    micros_of(column, "ns"),
                    pa.array([field.type.tz is not None] * n, pa.bool_()),
                    pa.nulls(n, pa.string()),
                ], schema=_REPAIR)


def repair_rows(files: DataFrame) -> DataFrame:
    """One row per file with its ``status``, and one per nanosecond value, from one read of each file."""
    return files.select("path", "content").mapInArrow(_repair_rows, REPAIR_SCHEMA)


def nanosecond_values(found: DataFrame) -> DataFrame:
    """From ``repair_rows``: every value of every nanosecond column, as truncated microseconds."""
    return found.where(F.col("status").isNull()).drop("status")


def _repaired_table(table: pa.Table) -> pa.Table:
    """The same table with nanosecond timestamp columns in microseconds, zone kept."""
    schema = table.schema
    for place, field in enumerate(schema):
        if _unit_of(field.type) == "ns":
            schema = schema.set(place, field.with_type(pa.timestamp("us", tz=field.type.tz)))
    return table.cast(schema, safe=False)


def _repair_contents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        contents = []
        for content in pdf["content"]:
            fixed = _repaired_table(_read(bytes(content)))
            sink = io.BytesIO()
            pq.write_table(fixed, sink, compression="snappy")
            contents.append(sink.getvalue())
        out = pdf.copy()
        out["content"] = contents
        out["length"] = [len(c) for c in contents]
        yield out


def repaired_objects(files: DataFrame) -> DataFrame:
    """Rewritten contents of the given files, nanosecond columns in microseconds."""
    return files.mapInPandas(_repair_contents, files.schema)


MIXED_SCHEMA = ("path string, Date timestamp_ntz, ticker string, Open double, High double, Low double, "
                "Close double, Volume double, dt string, ingested_at timestamp_ntz")

_MIXED = pa.schema([
    ("path", pa.string()), ("Date", pa.timestamp("us")), ("ticker", pa.string()),
    ("Open", pa.float64()), ("High", pa.float64()), ("Low", pa.float64()), ("Close", pa.float64()),
    ("Volume", pa.float64()), ("dt", pa.string()), ("ingested_at", pa.timestamp("us")),
])


def _wall_micros(column: pa.ChunkedArray, n: int) -> pa.Array:
    """Naive microsecond timestamps: zoned values as UTC wall time, finer units truncated."""
    if column is None:
        return pa.nulls(n, pa.timestamp("us"))
    array = column.combine_chunks()
    unit = _unit_of(array.type)
    if unit is None:
        return array.cast(pa.timestamp("us"))
    return micros_of(array, unit).cast(pa.timestamp("us"))


def _mixed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            try:
                table = _read(content)
            except Exception:
                continue
            n = table.num_rows

            def col(name, kind):
                if name not in table.schema.names:
                    return pa.nulls(n, kind)
                return table.column(name).combine_chunks().cast(kind)

            yield pa.RecordBatch.from_arrays([
                pa.array([path] * n, pa.string()),
                _wall_micros(table.column("Date") if "Date" in table.schema.names else None, n),
                col("ticker", pa.string()), col("Open", pa.float64()), col("High", pa.float64()),
                col("Low", pa.float64()), col("Close", pa.float64()), col("Volume", pa.float64()),
                col("dt", pa.string()),
                _wall_micros(table.column("ingested_at") if "ingested_at" in table.schema.names else None, n),
            ], schema=_MIXED)


def read_mixed(files: DataFrame) -> DataFrame:
    """All rows of all readable files, whatever their timestamp unit, zone or volume type."""
    return files.select("path", "content").mapInArrow(_mixed_rows, MIXED_SCHEMA)
