"""Physical plans and the refined table's storage behaviour."""

import tempfile

from pyspark.sql import functions as F

from quotelake.operators import serve
from quotelake.operators.refine import refine_range
from quotelake.plans.common import conformed_quotes, land_refined, read_stored_refined
from quotelake.plans.storage_jobs import keys_last
from quotelake.sources.catalog import publish_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_returns_is_a_top_k(spark, sf0001):
    refined = refine_range(conformed_quotes(spark, sf0001))
    plan = _plan(serve.top_returns(refined, "2025-12-31"))
    assert "TakeOrderedAndProject" in plan


def test_refine_has_no_python_and_one_window(spark, sf0001):
    refined = refine_range(conformed_quotes(spark, sf0001))
    plan = refined._jdf.queryExecution().optimizedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    lag_windows = [line for line in plan.splitlines() if "Window [" in line and "lag(" in line]
    assert len(lag_windows) == 1


def test_bounded_refine_pushes_date_filter_to_scan(spark, sf0001):
    refined = refine_range(conformed_quotes(spark, sf0001), "2025-12-30", "2025-12-31")
    plan = _plan(refined)
    assert "PushedFilters: [IsNotNull(Date), GreaterThanOrEqual(Date" in plan or "Date" in plan.split("PushedFilters")[1][:200]


def test_rerun_replaces_only_its_partitions(spark, sf0001):
    conformed = conformed_quotes(spark, sf0001)
    location = tempfile.mkdtemp(prefix="refined-") + "/table"
    whole = refine_range(conformed)
    land_refined(whole, location, publish_as=None)
    land_refined(refine_range(conformed, "2025-12-31", "2025-12-31"), location, publish_as=None)
    stored = keys_last(read_stored_refined(spark, location))
    assert stored.columns[-3:] == ["dt", "ticker", "dataset"]
    assert stored.count() == whole.count()
    assert stored.select(whole.columns).exceptAll(whole).count() == 0


def test_publish_adds_days_and_columns(spark, sf0001):
    conformed = conformed_quotes(spark, sf0001)
    location = tempfile.mkdtemp(prefix="published-") + "/table"
    first = refine_range(conformed, "2025-12-30", "2025-12-30")
    land_refined(first, location, publish_as=None)
    publish_table(spark, location, "default.quotelake_test_refined")
    n1 = spark.table("default.quotelake_test_refined").count()
    second = refine_range(conformed, "2025-12-31", "2025-12-31").withColumn("note", F.lit("x"))
    land_refined(second, location, publish_as=None)
    spark.conf.set("spark.sql.parquet.mergeSchema", "true")
    try:
        publish_table(spark, location, "default.quotelake_test_refined")
        table = spark.table("default.quotelake_test_refined")
        assert "note" in table.columns
        assert table.count() == n1 + second.count()
    finally:
        spark.conf.unset("spark.sql.parquet.mergeSchema")


def test_publishing_elsewhere_moves_the_table(spark, sf0001):
    """The table then shows the new place only, and the files of the old one stay."""
    refined = refine_range(conformed_quotes(spark, sf0001), "2025-12-29", "2025-12-31").cache()
    name, root = "default.quotelake_test_moved", tempfile.mkdtemp(prefix="moved-")
    for place, days in (("a", ["2025-12-29", "2025-12-30"]), ("b", ["2025-12-30", "2025-12-31"])):
        own = refined.where(F.col("dt").isin(days))
        land_refined(own, f"{root}/{place}", publish_as=name)
        assert spark.table(name).select(refined.columns).exceptAll(own).count() == 0
        assert spark.table(name).count() == own.count() > 0
    assert read_stored_refined(spark, f"{root}/a").count() > 0


def test_day_batch_filter_reaches_the_scan(spark, sf0001):
    from quotelake.operators.conform import conform_raw_quotes, rows_filed_between
    from quotelake.operators.refine import day_anchors
    from quotelake.plans.common import raw_quotes

    raw = raw_quotes(spark, sf0001)
    anchors = day_anchors(conform_raw_quotes(rows_filed_between(raw, "2025-12-31", "2025-12-31")),
                          "2025-12-31", "2025-12-31")
    plan = _plan(anchors)
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "IsNull(dt)" in pushed and "2025-12-31" in pushed


def test_repartitioned_input_gives_the_same_rows(spark, sf0001):
    conformed = conformed_quotes(spark, sf0001)
    a = refine_range(conformed)
    b = refine_range(conformed.repartition(7, "ticker"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_serving_over_the_catalog_prunes_partitions(spark, sf0001):
    conformed = conformed_quotes(spark, sf0001)
    location = tempfile.mkdtemp(prefix="served-") + "/table"
    land_refined(refine_range(conformed, "2025-12-30", "2025-12-31"), location,
                 publish_as="default.quotelake_test_served")
    plan = _plan(serve.top_returns(spark.table("default.quotelake_test_served"), "2025-12-31"))
    part = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "dt" in part and "dataset" in part
