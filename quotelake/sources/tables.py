"""Readers for tables stored as ``<dir>/<name>.parquet`` and for the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table of the project, e.g. ``symbols`` or ``extract_cells``."""
    return spark.read.parquet(table_path(tables_dir, name))


def raw_read_schema(spark: SparkSession, path: str) -> T.StructType:
    """The raw layer's own schema with ``dt`` pinned to a string.

    ``dt`` is both a stored column and the partition folder; left to
    inference it reads as a string from a file but as a date from a
    partitioned root, so the read always declares it.  Other columns keep
    their stored types, so unknown columns pass through.
    """
    footer = spark.read.parquet(path).schema
    fields = [
        T.StructField(f.name, T.StringType() if f.name == "dt" else f.dataType, True)
        for f in footer.fields
    ]
    if "dt" not in footer.fieldNames():
        fields.append(T.StructField("dt", T.StringType(), True))
    return T.StructType(fields)


def read_raw_quotes(spark: SparkSession, path: str) -> DataFrame:
    """Scan the raw layer (one file, a folder or a ``dt=`` partitioned root)."""
    return spark.read.schema(raw_read_schema(spark, path)).parquet(path)

