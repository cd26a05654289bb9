"""Jobs driven by storage notifications."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import arrivals
from quotelake.plans.common import (
    batches_of,
    days_of,
    land_refined,
    raw_layer,
    read_refined,
    refine_batches,
    report_failures,
    table,
)

log = logging.getLogger("quotelake.arrivals")


def classify_arrivals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = table(spark, tables_dir, "arrival_events")
    return arrivals.classify(events.select("event_id", "body"))


def arrival_outcome_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = table(spark, tables_dir, "arrival_events")
    return arrivals.outcome_summary(events, arrivals.classify(events.select("event_id", "body")))


def distinct_refine_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = table(spark, tables_dir, "arrival_events")
    return arrivals.distinct_requests(arrivals.classify(events))


def arrival_triggered_refine_job(
    spark: SparkSession, tables_dir: str, location: str | None = None,
) -> DataFrame:
    """Refine each announced raw day once, whatever the number of notifications.

    Announced days that are not real dates, or that hold no raw rows, are
    failed runs: logged, never stopping the other days.
    """
    events = table(spark, tables_dir, "arrival_events")
    requests = arrivals.distinct_requests(arrivals.classify(events))
    announced = days_of(requests.where(F.col("dt_valid")))
    layer = raw_layer(spark, tables_dir)
    batches = batches_of(layer, announced)
    there = days_of(batches)
    missing = spark.createDataFrame([(day,) for day in sorted(set(announced) - set(there))], "dt string")
    report_failures(log, missing, "announced days have no raw rows; their runs failed")
    report_failures(log, requests.where(~F.col("dt_valid")), "arrivals name no real date; their runs failed")
    return read_refined(spark, land_refined(refine_batches(layer, batches), location), there)
