"""Consecutive row numbers in a global order without funnelling rows into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def number_rows(df: DataFrame, order_by: str, name: str = "seq") -> DataFrame:
    """``df`` with a 1-based ``name`` column in ascending ``order_by`` order.

    Rows are range-partitioned and sorted, numbered within their partition,
    and shifted by the row counts of the partitions before them.  Only the
    per-partition counts (one row per partition) are ordered globally.  The
    partitioned frame is checkpointed so that both uses see the same split.
    """
    parts = (
        df.repartitionByRange(order_by)
        .sortWithinPartitions(order_by)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    local = parts.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(order_by)))
    counts = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.coalesce("_off", F.lit(0)) + F.col("_local")).cast("bigint"))
        .drop("_part", "_local", "_off")
    )
