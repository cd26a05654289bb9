from collections import Counter

from pyspark.sql import functions as F

from quotelake.plans import arrival_jobs, maintenance_jobs, report_jobs
from quotelake.plans.common import conformed_quotes


def test_daily_operations_count_each_source(spark, sf0001):
    rows = Counter(r.dt for r in conformed_quotes(spark, sf0001).select("dt").collect())
    notified, stored, unreadable = Counter(), Counter(), Counter()
    for r in arrival_jobs.distinct_refine_requests_job(spark, sf0001).where("dt_valid").collect():
        notified[r.dt] += r.deliveries
    for r in maintenance_jobs.audit_timestamps_job(spark, sf0001).where("dt is not null").collect():
        stored[r.dt.isoformat()] += 1
        unreadable[r.dt.isoformat()] += r.status == "failed"
    got = {r.dt: r for r in report_jobs.daily_operations_report_job(spark, sf0001).collect()}
    assert set(got) == set(rows) | set(notified) | set(stored)
    for day, r in got.items():
        assert (r.raw_rows, r.notifications, r.stored_files, r.unreadable_files) == (
            rows[day], notified[day], stored[day], unreadable[day])
        expected = {(True, False): "never_triggered", (False, True): "nothing_to_refine", (False, False): "file_only"}
        assert r.status == expected.get((r.raw_rows > 0, r.notifications > 0), "ok")


def test_files_of_impossible_days_do_not_stop_the_report(spark, sf0001, tmp_path):
    """The same tables with a made-up file of 30 February."""
    for name in ("raw_quotes", "arrival_events"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf0001}/{name}.parquet")
    objects = spark.read.parquet(f"{sf0001}/raw_objects.parquet")
    bad = objects.limit(1).withColumn("path", F.lit("s3a://bucket/raw/dt=2025-02-30/quotes.parquet"))
    objects.unionByName(bad).write.parquet(str(tmp_path / "raw_objects.parquet"))
    got, want = (report_jobs.daily_operations_report_job(spark, str(folder)) for folder in (tmp_path, sf0001))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
