"""Writing and publishing the refined table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators.conform import conform_raw_quotes
from quotelake.operators.refine import default_day, refine_day, refine_range
from quotelake.plans.common import land_refined, raw_quotes, read_stored_refined, stored_refined_schema
from quotelake.schema import (
    DEFAULT_LOOKBACK_DAYS,
    REFINED_NAMES,
    REFINED_PARTITIONING,
    REFINED_PARTITIONING_BY_SYMBOL,
)
from quotelake.session import new_location
from quotelake.sources.catalog import DEFAULT_TABLE, publish_table


def keys_last(stored: DataFrame) -> DataFrame:
    """Refined rows with day, symbol and dataset as the last columns, whatever the layout."""
    keys = REFINED_PARTITIONING_BY_SYMBOL
    return stored.select(*[name for name in REFINED_NAMES if name not in keys], *keys)


def write_refined_history(
    spark: SparkSession, tables_dir: str, location: str,
    partition_by=REFINED_PARTITIONING, lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> None:
    """Write the whole refined history, then rerun the latest day over it.

    The rerun replaces only its own partitions, so the location ends up
    holding each refined row once.
    """
    conformed = conform_raw_quotes(raw_quotes(spark, tables_dir))
    land_refined(refine_range(conformed, lookback_days=lookback_days), location, partition_by, publish_as=None)
    day = default_day(conformed)
    land_refined(refine_day(conformed, day, lookback_days), location, partition_by, publish_as=None)


def write_refined_partitions_job(
    spark: SparkSession, tables_dir: str, location: str | None = None,
    partition_by=REFINED_PARTITIONING,
) -> DataFrame:
    """The refined table read back after a full write and a rerun of one day."""
    location = location or new_location(spark, "refined")
    write_refined_history(spark, tables_dir, location, partition_by)
    return keys_last(read_stored_refined(spark, location, partition_by))


def publish_refined_table_job(
    spark: SparkSession, tables_dir: str, location: str | None = None,
    table: str = DEFAULT_TABLE, partition_by=REFINED_PARTITIONING,
) -> DataFrame:
    """All rows of the catalog table published over the written location."""
    location = location or new_location(spark, "refined")
    write_refined_history(spark, tables_dir, location, partition_by)
    publish_table(spark, location, table, partition_by, stored_refined_schema(partition_by))
    return keys_last(spark.table(table))
