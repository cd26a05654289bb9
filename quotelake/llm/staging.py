"""Written tables in the cluster's shared folder, which cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotelake.session import new_location


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df``, computed once, written as Parquet under ``spark.checkpoint.dir`` and read back."""
    spark = df.sparkSession
    location = new_location(spark, name)
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)
