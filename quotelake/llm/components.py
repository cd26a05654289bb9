"""Connected components of an edge table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.staging import staged


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Hang a node's larger (``large``) or smaller neighbours on its smallest one.

    ``edges`` has each edge once, as (a, b) with a > b.
    """
    if large:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges
    least = around.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    hung = around.join(least, "a")
    if large:
        hung = hung.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        own = least.select("a", F.col("low").alias("b"))
        hung = hung.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(own)
    return hung.filter("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b: long) that isn't the smallest of its component.

    Only edge tables move between steps, and none is larger than the first;
    the driver sees a count and a checksum per step.
    """
    edges = staged(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .filter("a > b").distinct(), "edges")
    seen = None
    while True:
        state = edges.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        edges = staged(_stars(_stars(edges, large=True), large=False), "edges")
