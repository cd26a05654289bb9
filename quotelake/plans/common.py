"""Shared steps of the jobs: reading the raw layer and writing results."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.operators.conform import conform_raw_quotes
from quotelake.operators.refine import (
    check_lookback,
    daily_aggregate,
    day_anchors,
    refine_quotes,
    to_refined,
    union_refined,
)
from quotelake.schema import DEFAULT_LOOKBACK_DAYS, REFINED_COLUMNS, REFINED_NAMES, REFINED_PARTITIONING
from quotelake.session import new_location
from quotelake.sources.catalog import DEFAULT_TABLE, publish_table, published_layout
from quotelake.sources.history import RawLayer
from quotelake.sources.sinks import path_exists, write_refined
from quotelake.sources.tables import read_raw_quotes, read_table, table_path

FEW_DAYS = 31


def raw_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw_quotes(spark, table_path(tables_dir, "raw_quotes"))


def conformed_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform_raw_quotes(raw_quotes(spark, tables_dir))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def raw_layer(spark: SparkSession, tables_dir: str, root: str | None = None) -> RawLayer:
    """The stored raw layer: the landed table, and over it the days written to ``root``."""
    return RawLayer(spark, table_path(tables_dir, "raw_quotes"), root)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once: written to the shared folder and read back."""
    location = new_location(df.sparkSession, name)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def refine_batches(layer: RawLayer, batches: DataFrame, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Refine the days whose conformed rows are ``batches``, reading only their lookbacks from the layer."""
    check_lookback(lookback_days)
    anchors = day_anchors(batches, None, None)
    first, last = anchors.agg(F.min("_anchor"), F.max("_anchor")).first()
    if first is None:
        return to_refined(batches.limit(0), "quotes")
    history = conform_raw_quotes(layer.dated(first - dt.timedelta(days=lookback_days), last))
    quotes = refine_quotes(history, anchors, lookback_days)
    return union_refined(quotes, daily_aggregate(quotes))


def days_of(rows: DataFrame) -> list[str]:
    """The calendar days that rows are filed under, in order."""
    return sorted(row["dt"] for row in rows.where(F.col("dt").isNotNull()).select("dt").distinct().collect())


def batches_of(layer: RawLayer, days: Sequence[str]) -> DataFrame:
    """Conformed rows filed under ``days``."""
    return conform_raw_quotes(layer.filed(days)).where(F.col("dt").isin(list(days)))


def land_refined(
    refined: DataFrame,
    location: str | None = None,
    partition_by: Sequence[str] = REFINED_PARTITIONING,
    publish_as: str | None = DEFAULT_TABLE,
) -> str:
    """Write refined rows (replacing only their partitions) and publish them.

    Without a ``location``, rows go to where the published table is, in its
    layout, so that it keeps all other days; the first run starts a new folder.
    """
    spark = refined.sparkSession
    if location is None and publish_as and (stored := published_layout(spark, publish_as)):
        location, partition_by = stored
    location = location or new_location(spark, "refined")
    write_refined(refined, location, partition_by)
    if publish_as:
        publish_table(spark, location, publish_as, partition_by, stored_refined_schema(partition_by))
    return location


def stored_refined_schema(partition_by: Sequence[str] = REFINED_PARTITIONING) -> T.StructType:
    """Schema of the refined table as stored: partition columns last, as strings.

    Declared on read so that ``dt`` is never inferred as a date and symbols
    that look like numbers stay strings.
    """
    rest = [T.StructField(n, t, True) for n, t in REFINED_COLUMNS if n not in partition_by]
    parts = [T.StructField(n, T.StringType(), True) for n in partition_by]
    return T.StructType(rest + parts)


def read_stored_refined(
    spark: SparkSession, location: str, partition_by: Sequence[str] = REFINED_PARTITIONING
) -> DataFrame:
    """The refined table as stored, partition columns last."""
    return spark.read.schema(stored_refined_schema(partition_by)).parquet(location)


def read_refined(
    spark: SparkSession, location: str, days: Sequence[str] | None = None,
    partition_by: Sequence[str] = REFINED_PARTITIONING,
) -> DataFrame:
    """Refined rows read back from storage, in the refined column order.

    With a few ``days`` and a layout led by ``dt``, only those days' folders are
    listed, so reading a day back costs the same however long the history.
    """
    folders = []
    if days is not None and len(days) <= FEW_DAYS and partition_by and partition_by[0] == "dt":
        folders = [f"{location.rstrip('/')}/dt={d}" for d in days]
        folders = [folder for folder in folders if path_exists(spark, folder)]
    if folders:
        df = (spark.read.schema(stored_refined_schema(partition_by))
              .option("basePath", location).parquet(*folders))
    else:
        df = read_stored_refined(spark, location, partition_by)
    if days is not None:
        df = df.where(F.col("dt").isin(list(days)))
    return df.select(*REFINED_NAMES)


def report_failures(logger, rows: DataFrame, what: str) -> str | None:
    """Write all failure rows to a table in the shared folder; log how many and where.

    Returns the table's location, or None if nothing failed.
    """
    spark = rows.sparkSession
    location = new_location(spark, "failures")
    rows.write.parquet(location)
    total = spark.read.schema(rows.schema).parquet(location).count()
    if not total:
        return None
    logger.error("%d %s; see %s", total, what, location)
    return location
