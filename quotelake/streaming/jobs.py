"""Streaming jobs.

Each stream writes through ``foreachBatch`` into folders keyed by the
micro-batch id, replacing that folder on a rerun.  A restart from the
checkpoint therefore neither loses a batch (the offset log is only advanced
after the batch completes) nor repeats one (a replayed batch overwrites its
own output).  No watermark is set: late rows are processed like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.dates import day_key
from quotelake.operators import arrivals
from quotelake.operators.rewrites import changed_days, latest_days
from quotelake.plans.common import batches_of, days_of, land_refined, read_refined, refine_batches, staged
from quotelake.plans.rewrite_jobs import read_and_report
from quotelake.schema import DEFAULT_LOOKBACK_DAYS, REFINED_PARTITIONING
from quotelake.session import new_location
from quotelake.sources.history import RawLayer, day_spans
from quotelake.sources.sinks import is_folder, note_spans, path_exists, write_raw
from quotelake.sources.tables import raw_read_schema, read_raw_quotes


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def stream_source(spark: SparkSession, folder: str, files: str, schema, max_files_per_trigger=None):
    """A Parquet file stream over ``folder``, restricted to file names matching ``files``.

    ``files`` may also name one table in ``folder`` that is stored as a folder of files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, _static_path(folder, files)):
        return reader.parquet(_static_path(folder, files))
    return reader.option("pathGlobFilter", files).parquet(folder)


def _static_path(folder: str, files: str) -> str:
    return f"{folder.rstrip('/')}/{files}"


def classify_stream(
    spark: SparkSession, folder: str, files: str, output: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
):
    """Start (until the source is drained) a stream classifying notification records."""
    schema = spark.read.parquet(_static_path(folder, files)).schema
    events = stream_source(spark, folder, files, schema, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = arrivals.classify(batch.select("event_id", "body"))
        classified.write.mode("overwrite").parquet(_batch_folder(output, batch_id))

    return (
        events.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_batches(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """Everything the stream appended, one folder per micro-batch."""
    return spark.read.schema(schema).parquet(output).drop("batch")


CLASSIFIED_SCHEMA = ("event_id bigint, record_index int, status string, bucket string, key string, "
                     "input_uri string, root string, batch bigint")


def stream_classify_arrivals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify notifications as a stream, stopped and restarted once; read the result."""
    root = new_location(spark, "classified-stream")
    for _ in range(2):
        classify_stream(spark, tables_dir, "arrival_events.parquet", f"{root}/out",
                        f"{root}/checkpoint").awaitTermination()
    return read_batches(spark, f"{root}/out", CLASSIFIED_SCHEMA)


def affected_days(anchors: DataFrame, arrived: DataFrame, lookback_days: int) -> DataFrame:
    """Days whose refinement the arrived rows (dt, trade_date) can change.

    Their own ``dt`` values, and every day whose lookback window
    ``[M_D - L, M_D]`` holds an arrived row's trade date.  ``anchors`` has each
    day's ``M_D`` as ``_anchor``.
    """
    dates = arrived.select("trade_date").distinct()
    lookbacks = anchors.select("dt", F.explode(F.sequence(
        F.date_sub("_anchor", lookback_days), F.col("_anchor"))).alias("trade_date"))
    reached = lookbacks.join(dates, "trade_date", "left_semi").select("dt")
    return arrived.select("dt").unionByName(reached).distinct()


def refine_stream(
    spark: SparkSession, folder: str, files: str, refined_root: str, state_root: str,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS, max_files_per_trigger: int | None = None,
):
    """Start (until drained) a stream keeping the refined table current as raw rows land.

    Each micro-batch is first kept in the stream's landed history, by batch id
    and day.  Then every affected day is refined and its refined partitions
    replaced, from the folders of these days and their lookbacks alone.
    """
    schema = raw_read_schema(spark, _static_path(folder, files))
    rows = stream_source(spark, folder, files, schema, max_files_per_trigger)
    landed_root = f"{state_root}/landed"
    layer = RawLayer(spark, landed_root)

    def write(batch: DataFrame, batch_id: int) -> None:
        filed = batch.withColumn("dt", F.coalesce("dt", day_key(F.to_date("Date"))))
        own = _batch_folder(landed_root, batch_id)
        filed.hint("rebalance", "dt").write.partitionBy("dt").mode("overwrite").parquet(own)
        arrived = read_raw_quotes(spark, own).select("dt", "Date")
        note_spans(arrived, landed_root)
        anchors = day_spans(spark, landed_root).select("dt", F.col("last_date").alias("_anchor"))
        days = days_of(affected_days(
            anchors, arrived.select("dt", F.to_date("Date").alias("trade_date")), lookback_days))
        refined = refine_batches(layer, batches_of(layer, days), lookback_days)
        land_refined(refined, refined_root, REFINED_PARTITIONING, publish_as=None)

    return (
        rows.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{state_root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def refine_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The refined table a drained raw-row stream maintains (restarted once)."""
    root = new_location(spark, "refine-stream")
    for _ in range(2):
        refine_stream(spark, tables_dir, "raw_quotes.parquet", f"{root}/refined",
                      f"{root}/state").awaitTermination()
    return read_refined(spark, f"{root}/refined", partition_by=REFINED_PARTITIONING)


def refine_on_rewrites(
    spark: SparkSession, folder: str, files: str, refined_root: str, state_root: str,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS, max_files_per_trigger: int | None = None,
):
    """Start (until drained) a stream refining each raw day whose file was written with other rows.

    Reads every write of a raw-day file, rewrites in place included, which a
    stream over new file names never sees.  The last readable write of a day
    replaces it in the stream's raw layer; days whose rows stay the same are
    not refined again.  Which days a micro-batch changed is noted before they
    are replaced, so a batch that is run again refines them too.
    """
    schema = spark.read.parquet(_static_path(folder, files)).schema
    writes = stream_source(spark, folder, files, schema, max_files_per_trigger)
    layer = RawLayer(spark, f"{state_root}/raw")

    def write(batch: DataFrame, batch_id: int) -> None:
        incoming = staged(latest_days(read_and_report(batch)), "rewritten")
        noted = f"{state_root}/changed/{batch_id}"
        if not path_exists(spark, f"{noted}/_SUCCESS"):
            found = incoming.select("dt").distinct()
            if path_exists(spark, layer.seed):
                found = changed_days(incoming, read_raw_quotes(spark, layer.seed).where(
                    F.col("dt").isin(days_of(incoming))))
            found.write.mode("overwrite").parquet(noted)
        days = days_of(spark.read.schema("dt string").parquet(noted))
        if not days:
            return
        write_raw(incoming.where(F.col("dt").isin(days)), layer.seed)
        refined = refine_batches(layer, batches_of(layer, days), lookback_days)
        land_refined(refined, refined_root, REFINED_PARTITIONING, publish_as=None)

    return (
        writes.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{state_root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def refine_on_file_rewrites_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refined days as the writes of their raw files leave them."""
    root = new_location(spark, "rewrite-stream")
    refine_on_rewrites(
        spark, tables_dir, "raw_file_versions.parquet", f"{root}/refined", f"{root}/state").awaitTermination()
    return read_refined(spark, f"{root}/refined", partition_by=REFINED_PARTITIONING)
