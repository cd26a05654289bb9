"""Data-quality checks and profiles of the raw layer and the refinement input."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from pyspark.sql import types as T

from quotelake.functions.dates import day_key
from quotelake.functions.names import snake_case
from quotelake.operators.conform import conform_raw_quotes, rows_filed_between
from quotelake.operators.joins import restrict_to_tickers
from quotelake.operators.refine import day_batch, lookback_slice
from quotelake.schema import MIN_LOOKBACK_DAYS

CHECKS = [
    "lookback_at_least_7", "required_columns", "close_column", "max_trade_date_present",
    "tickers_present", "work_set_not_empty", "day_rows_present", "dt_matches_trade_date",
]

# The last check is reported but never stops a run.
ADVISORY_CHECKS = {"dt_matches_trade_date"}


class CheckFailed(RuntimeError):
    """A refinement input check failed; nothing was written."""


def refine_checks(
    raw: DataFrame, day: str, lookback_days: int, dated: Callable[[dt.date, dt.date], DataFrame] | None = None,
) -> list[tuple[str, bool]]:
    """Outcome of every refinement input check for arrived day ``day``.

    The batch checks run in one aggregate over the day's rows; the work set
    is counted with a semi-join on the batch's tickers inside the lookback.
    Checks that cannot run because an earlier one failed are reported failed.
    ``dated`` may read the raw rows of a range of sessions, to skip others.
    """
    names = {snake_case(c) for c in raw.columns}
    renamed = {"closing_price" if n == "close" else n for n in names}
    outcome = {c: False for c in CHECKS}
    outcome["lookback_at_least_7"] = lookback_days >= MIN_LOOKBACK_DAYS
    outcome["required_columns"] = "ticker" in renamed and bool({"date", "trade_date"} & renamed)
    outcome["close_column"] = "closing_price" in renamed
    if not (outcome["required_columns"] and outcome["close_column"]):
        return [(c, outcome[c]) for c in CHECKS]
    batch = day_batch(conform_raw_quotes(rows_filed_between(raw, day, day)), day)
    stats = batch.agg(
        F.max("trade_date").alias("m"),
        F.count("ticker").alias("tickers"),
        F.count_if(day_key(F.col("trade_date")) != F.col("dt")).alias("mismatched"),
    ).first()
    outcome["max_trade_date_present"] = stats["m"] is not None
    outcome["tickers_present"] = stats["tickers"] > 0
    outcome["dt_matches_trade_date"] = stats["mismatched"] == 0
    if stats["m"] is not None and stats["tickers"] > 0:
        as_of = F.lit(stats["m"])
        history = dated(stats["m"] - dt.timedelta(days=lookback_days), stats["m"]) if dated else raw
        conformed = conform_raw_quotes(history)
        work = lookback_slice(restrict_to_tickers(conformed, batch), as_of, lookback_days)
        counts = work.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("dt") == F.lit(day)).alias("day_rows"),
        ).first()
        outcome["work_set_not_empty"] = counts["rows"] > 0
        outcome["day_rows_present"] = counts["day_rows"] > 0
    return [(c, outcome[c]) for c in CHECKS]


def checks_frame(spark: SparkSession, outcome: list[tuple[str, bool]]) -> DataFrame:
    schema = T.StructType([T.StructField("check", T.StringType()), T.StructField("passed", T.BooleanType())])
    return spark.createDataFrame(outcome, schema)


def enforce_checks(outcome: list[tuple[str, bool]]) -> None:
    """Raise before anything is written if a blocking check failed."""
    failed = [c for c, ok in outcome if not ok and c not in ADVISORY_CHECKS]
    if failed:
        raise CheckFailed("refinement input checks failed: " + ", ".join(failed))


def partition_date_mismatches(raw: DataFrame) -> DataFrame:
    """Raw rows whose stored ``dt`` or calendar parts disagree with ``Date``."""
    expected = day_key(F.to_date("Date"))
    dt_bad = F.col("dt").isNotNull() & (F.col("dt") != expected)
    parts_bad = ~(
        (F.col("year") == F.year("Date")) & (F.col("month") == F.month("Date"))
        & (F.col("day") == F.dayofmonth("Date"))
    )
    return raw.select(
        "ingest_seq", "ticker", "Date", "dt", expected.alias("expected_dt"),
        F.coalesce(dt_bad, F.lit(False)).alias("dt_mismatch"),
        F.coalesce(parts_bad, F.lit(True)).alias("parts_mismatch"),
    ).where(F.col("dt_mismatch") | F.col("parts_mismatch"))


def repeated_raw_bars(raw: DataFrame) -> DataFrame:
    """Symbol-days the raw layer holds more than once, with versions and closes."""
    return (
        raw.where(F.col("ticker").isNotNull())
        .groupBy("ticker", F.to_date("Date").alias("trade_date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("ingest_seq").alias("versions"),
            F.count_distinct("Close").alias("distinct_closes"),
        )
        .where(F.col("rows") > 1)
    )


def profile(df: DataFrame, sample_rows: int = 5) -> DataFrame:
    """Column count, ``name:type`` list, row count and a small JSON sample.

    Only the count and at most ``sample_rows`` rows reach the driver.
    """
    spark = df.sparkSession
    columns = [f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields]
    row_count = df.count()
    as_json = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]))
    sample = [r[0] for r in df.limit(sample_rows).select(as_json).collect()]
    return spark.createDataFrame(
        [(len(columns), columns, row_count, sample)],
        "column_count int, columns array<string>, row_count bigint, sample array<string>",
    )


def approx_distinct_tickers_per_day(conformed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per ``dt``: exact row count and a HyperLogLog++ count of distinct tickers."""
    return conformed.groupBy("dt").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct("ticker", rsd).alias("distinct_tickers"),
    )



def missing_sessions(conformed: DataFrame) -> DataFrame:
    """Per symbol, the sessions between its first and last bar on which it has no bar.

    A session is a trade date on which any symbol has a bar.  Sessions are
    numbered, and only where a symbol's next bar isn't in the next session are
    the numbers between the two expanded.
    """
    bars = conformed.where(F.col("ticker").isNotNull()).select("ticker", "trade_date").distinct()
    sessions = bars.select("trade_date").distinct().withColumn(
        "_number", F.row_number().over(Window.orderBy("trade_date")))
    following = F.lead("_number").over(Window.partitionBy("ticker").orderBy("_number"))
    gaps = bars.join(sessions, "trade_date").select(
        "ticker", "_number", following.alias("_next")).where(F.col("_next") > F.col("_number") + 1)
    missing = gaps.select("ticker", F.explode(F.sequence(F.col("_number") + 1, F.col("_next") - 1)).alias("_number"))
    return missing.join(sessions, "_number").select("ticker", F.col("trade_date").alias("missing_session"))
