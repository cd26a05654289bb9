"""Maintenance jobs over the stored raw-day objects."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import maintenance as m
from quotelake.plans.common import report_failures, table
from quotelake.session import new_location

log = logging.getLogger("quotelake.maintenance")


def _objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "raw_objects")


def list_partition_files_job(spark: SparkSession, tables_dir: str, prefix: str = "raw") -> DataFrame:
    return m.list_partition_files(_objects(spark, tables_dir), prefix)


def select_partitions_job(
    spark: SparkSession, tables_dir: str, dt_from=None, dt_to=None, max_files: int = 0,
) -> DataFrame:
    manifest = m.list_partition_files(_objects(spark, tables_dir))
    return m.select_partitions(manifest, dt_from, dt_to, max_files)


def _audited(
    spark: SparkSession, tables_dir: str, dt_from=None, dt_to=None, max_files: int = 0,
) -> DataFrame:
    objects = _objects(spark, tables_dir)
    return audit_listed(objects, m.select_partitions(m.list_partition_files(objects), dt_from, dt_to, max_files))


def audit_listed(objects: DataFrame, selected: DataFrame) -> DataFrame:
    """The audit of the ``selected`` files of a manifest, with their days."""
    files = objects.select("path", "content").join(selected.select("path"), "path", "left_semi")
    return m.audit_files(files).join(selected.select("path", "dt"), "path")


def audit_timestamps_job(
    spark: SparkSession, tables_dir: str, dt_from=None, dt_to=None, max_files: int = 0,
) -> DataFrame:
    """Dry-run audit of the selected files; writes nothing."""
    audit = _audited(spark, tables_dir, dt_from, dt_to, max_files)
    return audit.select("path", "dt", "status", "ns_columns")


def repair_timestamps_job(
    spark: SparkSession, tables_dir: str, dt_from=None, dt_to=None, max_files: int = 0,
    apply: bool = False, backup_prefix: str | None = None, output: str | None = None,
    backup_output: str | None = None,
) -> DataFrame:
    """Nanosecond values of the files to convert, as microseconds; optionally rewrite them.

    With ``apply`` the repaired objects (same paths, new contents) are
    written as an object table to ``output``, after the originals are copied
    to ``backup_output`` under ``backup_prefix`` when one is given.  A failed
    file never stops the run.  The counts of the run are logged.
    """
    objects = _objects(spark, tables_dir)
    manifest = m.list_partition_files(objects)
    selected = m.select_partitions(manifest, dt_from, dt_to, max_files).select("path")
    location = new_location(spark, "timestamp-repair")
    m.repair_rows(objects.join(selected, "path", "left_semi")).write.parquet(location)
    found = spark.read.schema(m.REPAIR_SCHEMA).parquet(location)
    counts = dict(found.where(F.col("status").isNotNull()).groupBy("status").count().collect())
    log.info(
        "timestamp repair: scanned %d, matched %d, converted %d, skipped %d, failed %d",
        m.scanned_count(manifest, dt_from, dt_to, max_files), sum(counts.values()),
        *(counts.get(status, 0) for status in ("converted", "skipped", "failed")))
    if apply:
        chosen = objects.join(found.where(F.col("status") == "converted").select("path"), "path", "left_semi")
        if backup_prefix:
            copies = chosen.withColumn("path", m.backup_path(F.col("path"), backup_prefix))
            copies.write.parquet(backup_output or new_location(spark, "objects-backup"))
        m.repaired_objects(chosen).write.parquet(output or new_location(spark, "objects"))
    return m.nanosecond_values(found)


def repair_outcome_summary_job(
    spark: SparkSession, tables_dir: str, dt_from=None, dt_to=None, max_files: int = 0,
) -> DataFrame:
    """Files scanned, matched, converted, skipped and failed by an audit or repair."""
    manifest = m.list_partition_files(_objects(spark, tables_dir))
    scanned = m.scanned_count(manifest, dt_from, dt_to, max_files)
    audit = _audited(spark, tables_dir, dt_from, dt_to, max_files)
    return audit.agg(
        F.lit(scanned).cast("bigint").alias("scanned"),
        F.count(F.lit(1)).alias("matched"),
        F.count_if(F.col("status") == "converted").alias("converted"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
        F.count_if(F.col("status") == "failed").alias("failed"),
    )


def _listed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    objects = _objects(spark, tables_dir)
    listed = m.list_partition_files(objects).select("path")
    return objects.join(listed, "path", "left_semi")


def raw_schema_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable raw-day files grouped by the physical schema in their footers."""
    audit = m.audit_files(_listed_files(spark, tables_dir)).where(F.col("status") != "failed")
    return audit.groupBy("date_unit", "date_zoned", "volume_type", "has_ingested_at").agg(
        F.count(F.lit(1)).alias("file_count"), F.sum("rows").cast("bigint").alias("row_count"))


def read_mixed_raw_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every readable raw-day file in one table; unreadable files are reported."""
    files = _listed_files(spark, tables_dir)
    failed = m.audit_files(files).where(F.col("status") == "failed").select("path")
    report_failures(log, failed, "unreadable raw files skipped")
    return m.read_mixed(files)
