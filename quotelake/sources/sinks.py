"""Writers for the raw and refined layers.

Both layers are plain Parquet partitioned by folder.  Writes replace only the
partitions present in the written frame (dynamic partition overwrite), so a
rerun of the same day is idempotent and other days are never touched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.schema import RAW_COLUMNS, RAW_TYPES, REFINED_PARTITIONING


def path_exists(spark, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that holds it."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def is_folder(spark, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the file system that holds it."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system.exists(jvm_path) and file_system.getFileStatus(jvm_path).isDirectory()


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    sort_by: Sequence[str] = (),
) -> None:
    """Write ``df`` under ``path``, replacing only the partitions it holds.

    An existing location keeps every partition the frame does not hold.

    ``rebalance`` lets adaptive execution split a hot partition value over
    several tasks and merge small ones, so one skewed day or symbol never
    lands in a single task while most folders still get a single file.
    """
    out = df.hint("rebalance", *partition_by)
    if sort_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    writer = out.write.partitionBy(*partition_by)
    if not path_exists(df.sparkSession, path):
        # A first write has nothing to replace: commit without the per-folder
        # staging that dynamic overwrite needs.
        writer.mode("errorifexists").parquet(path)
        return
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def write_refined(
    df: DataFrame, path: str, partition_by: Sequence[str] = REFINED_PARTITIONING
) -> None:
    """Write refined rows, partitioned by ``dt, dataset`` by default.

    The number of folders then doesn't grow with the symbols, and a day is
    always replaced as a whole.  ``(dt, ticker, dataset)`` suits a few symbols.
    """
    replace_partitions(df, path, partition_by)


def conform_raw_for_write(df: DataFrame) -> DataFrame:
    """Raw columns in stored order with fixed types; extra columns follow."""
    if "dt" not in df.columns:
        raise ValueError("the raw layer is partitioned by dt; the frame has no dt column")
    known = [
        (F.col(name) if name in df.columns else F.lit(None)).cast(RAW_TYPES[name]).alias(name)
        for name in RAW_COLUMNS
    ]
    rest = [F.col(f"`{c}`") for c in df.columns if c not in RAW_COLUMNS]
    return df.select(*known, *rest)


def spans_location(root: str) -> str:
    """Where the layer at ``root`` notes which sessions each ``dt`` holds."""
    return f"{root.rstrip('/')}_spans"


def note_spans(rows: DataFrame, root: str) -> None:
    """Add the first and last session date of each ``dt`` in ``rows`` to the layer's notes."""
    date = F.to_date("Date")
    rows.groupBy("dt").agg(F.min(date).alias("first_date"), F.max(date).alias("last_date")) \
        .coalesce(1).write.mode("append").parquet(spans_location(root))


def write_raw(df: DataFrame, path: str) -> None:
    """Land raw rows: one partition per ``dt``, replacing only those days.

    Rows are sorted by ``dt, ticker, Date`` within each file and timestamps
    are stored in microseconds.  The sessions of each day are noted first, so
    ``df`` is computed twice: pass stored or cached rows.
    """
    out = conform_raw_for_write(df)
    spark = df.sparkSession
    if path_exists(spark, path) and not path_exists(spark, spans_location(path)):
        note_spans(spark.read.parquet(path), path)
    note_spans(out, path)
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    replace_partitions(out, path, ["dt"], sort_by=["ticker", "Date"])
