import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotelake.operators import arrivals
from quotelake.operators.refine import day_anchors, refine_range
from quotelake.plans.arrival_jobs import classify_arrivals_job
from quotelake.plans.common import conformed_quotes, read_refined
from quotelake.plans.refine_jobs import refine_range_job
from quotelake.schema import REFINED_PARTITIONING
from quotelake.streaming import jobs


def _split(df, folder, pieces, order, first=1, last=None):
    """Append pieces ``first..last`` of ``df`` cut into ``pieces`` in ``order``, one file each."""
    ranked = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(order)))
    for i in range(first, (last or pieces) + 1):
        ranked.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.mode("append").parquet(folder)


def test_refine_stream_restarts_to_the_batch_result(spark, sf0001):
    raw = spark.read.parquet(os.path.join(sf0001, "raw_quotes.parquet"))
    root = tempfile.mkdtemp(prefix="stream-")
    source = f"{root}/source"
    _split(raw, source, 6, "ingest_seq", 1, 3)
    jobs.refine_stream(spark, source, "*.parquet", f"{root}/refined", f"{root}/state",
                       max_files_per_trigger=1).awaitTermination()
    _split(raw, source, 6, "ingest_seq", 4, 6)
    jobs.refine_stream(spark, source, "*.parquet", f"{root}/refined", f"{root}/state",
                       max_files_per_trigger=1).awaitTermination()
    got = read_refined(spark, f"{root}/refined", partition_by=REFINED_PARTITIONING)
    expected = refine_range(conformed_quotes(spark, sf0001))
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_classify_stream_restart_neither_loses_nor_repeats(spark, sf0001):
    events = spark.read.parquet(os.path.join(sf0001, "arrival_events.parquet"))
    root = tempfile.mkdtemp(prefix="events-")
    _split(events, f"{root}/source", 2, "event_id")
    for _ in range(2):
        jobs.classify_stream(spark, f"{root}/source", "*.parquet", f"{root}/out", f"{root}/ck",
                             max_files_per_trigger=1).awaitTermination()
    got = jobs.read_batches(spark, f"{root}/out", jobs.CLASSIFIED_SCHEMA)
    expected = arrivals.classify(events.select("event_id", "body"))
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_late_row_refreshes_days_whose_lookback_reaches_it(spark):
    import datetime as dt

    from quotelake.operators.conform import conform_raw_quotes

    def bars(rows):
        return conform_raw_quotes(spark.createDataFrame(
            rows, "Date timestamp_ntz, ticker string, Close double, dt string, ingest_seq bigint"))

    # Made-up history: one symbol on three sessions, then a bar for 03-02 filed late under 03-12.
    history = bars([
        (dt.datetime(2026, 3, 2), "A.SA", 10.0, "2026-03-02", 1),
        (dt.datetime(2026, 3, 6), "A.SA", 11.0, "2026-03-06", 2),
        (dt.datetime(2026, 3, 20), "A.SA", 12.0, "2026-03-20", 3),
        (dt.datetime(2026, 3, 3), "A.SA", 10.5, "2026-03-12", 4),
    ])
    arrived = history.where("ingest_seq = 4")
    days = {r.dt for r in jobs.affected_days(day_anchors(history, None, None), arrived, 7).collect()}
    assert days == {"2026-03-12", "2026-03-06"}


@pytest.mark.parametrize("table, job, batch_job", [
    ("arrival_events", jobs.stream_classify_arrivals_job, classify_arrivals_job),
    ("raw_quotes", jobs.refine_stream_job, refine_range_job),
])
def test_streams_read_a_table_stored_as_a_folder(spark, sf0001, table, job, batch_job):
    tables = tempfile.mkdtemp(prefix="tables-")
    spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(3).write.parquet(f"{tables}/{table}.parquet")
    got, expected = job(spark, tables), batch_job(spark, tables)
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).isEmpty()


def test_rewrites_are_read_from_a_table_stored_as_a_folder(spark, sf0001):
    tables = tempfile.mkdtemp(prefix="tables-")
    spark.read.parquet(f"{sf0001}/raw_file_versions.parquet").repartition(3).write.parquet(
        f"{tables}/raw_file_versions.parquet")
    got, expected = (jobs.refine_on_file_rewrites_job(spark, folder) for folder in (tables, sf0001))
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).isEmpty()
