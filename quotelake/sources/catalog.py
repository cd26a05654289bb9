"""Publishing a written Parquet location as a catalog table."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from quotelake.schema import REFINED_PARTITIONING

DEFAULT_TABLE = "default.b3_refined"
PARTITIONS_AT_ONCE = 1000


def _location(spark: SparkSession, table: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    for row in rows:
        if row.col_name == "Location":
            return row.data_type
    return None


def _same_place(a: str | None, b: str) -> bool:
    if a is None:
        return False
    return _plain(a) == _plain(b)


def _plain(path: str) -> str:
    return path.replace("file://", "").replace("file:", "").rstrip("/")


def published_layout(spark: SparkSession, table: str) -> tuple[str, tuple[str, ...]] | None:
    """Location and partition columns of ``table``, or None if it doesn't exist."""
    if not spark.catalog.tableExists(table):
        return None
    location = _location(spark, table)
    parts = tuple(c.name for c in spark.catalog.listColumns(table) if c.isPartition)
    return (location, parts) if location else None


def _move(spark: SparkSession, table: str, location: str) -> None:
    """Point the table at ``location`` and forget the partitions it knew elsewhere; files stay as they are."""
    known = [row["partition"] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    for at in range(0, len(known), PARTITIONS_AT_ONCE):
        specs = []
        for folder in known[at: at + PARTITIONS_AT_ONCE]:
            pairs = (part.split("=", 1) for part in folder.split("/"))
            specs.append("PARTITION (" + ", ".join(f"`{key}`='{unquote(value)}'" for key, value in pairs) + ")")
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(specs)}")


def publish_table(
    spark: SparkSession,
    location: str,
    table: str = DEFAULT_TABLE,
    partition_by: Sequence[str] = REFINED_PARTITIONING,
    schema: T.StructType | None = None,
) -> str:
    """Create or update the external table ``table`` over ``location``.

    Creates it if absent; moves it if it is asked for over another location;
    adds columns that appeared in the files since; registers new partition
    folders.  Neither table nor data is ever dropped: the table is external.  Passing the stored
    ``schema`` saves listing every file to infer it.
    """
    fields = schema.fields if schema is not None else spark.read.parquet(location).schema.fields
    published = published_layout(spark, table)
    if published and published[1] != tuple(partition_by):
        raise ValueError(f"{table} is partitioned by {', '.join(published[1])}; publish under another name")
    if published and not _same_place(published[0], location):
        _move(spark, table, location)
    if not spark.catalog.tableExists(table):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        parts = ", ".join(f"`{c}`" for c in partition_by)
        spark.sql(
            f"CREATE TABLE {table} ({columns}) USING parquet "
            f"PARTITIONED BY ({parts}) LOCATION '{location}'"
        )
    else:
        known = set(spark.table(table).columns)
        added = [f for f in fields if f.name not in known]
        if added:
            spec = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
            spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({spec})")
    spark.catalog.recoverPartitions(table)
    return table
