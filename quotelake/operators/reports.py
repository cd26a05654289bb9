"""Reports on the raw layer: late rows, agreement with the vendor, longer bars and daily operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotelake.operators.compact import compact_raw_quotes


def number(name: str) -> Column:
    """A measure as a double, with NaN as null."""
    value = F.col(name).cast("double")
    return F.when(~F.isnan(value), value)


def late_arrivals(raw: DataFrame, landings: DataFrame) -> DataFrame:
    """Per session day: how many rows landed after the day was over, and how late the last one came.

    ``landings`` has each row's landing time by ``ingest_seq``; rows that were
    never logged are counted as such and are not late.
    """
    rows = raw.select("ingest_seq", "ticker", F.to_date("Date").alias("trade_date")).join(
        landings.select("ingest_seq", "landed_at"), "ingest_seq", "left")
    delay = F.date_diff(F.to_date("landed_at"), F.col("trade_date"))
    return rows.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("landed_at").isNull()).alias("unlogged_rows"),
        F.count_if(delay > 0).alias("late_rows"),
        F.count_distinct(F.when(delay > 0, F.col("ticker"))).alias("late_tickers"),
        F.max(delay).alias("max_delay_days"),
        F.max("landed_at").alias("last_landed_at"),
    )


def weekly_monthly_bars(raw: DataFrame) -> DataFrame:
    """Weekly and monthly bars per symbol, with the return on the bar before.

    Only the last delivered version of each symbol's session counts.  Weeks
    start on Monday.
    """
    day = F.col("trade_date")
    sessions = compact_raw_quotes(raw).select(
        "ticker", "trade_date", *[number(name).alias(f"_{name}") for name in ("Open", "High", "Low", "Close", "Volume")],
        F.explode(F.create_map(
            F.lit("week"), F.trunc("trade_date", "week"), F.lit("month"), F.trunc("trade_date", "month"),
        )).alias("period", "period_start"))
    bars = sessions.groupBy("period", "period_start", "ticker").agg(
        F.min_by("_Open", F.when(F.col("_Open").isNotNull(), day)).alias("open"),
        F.max("_High").alias("high"),
        F.min("_Low").alias("low"),
        F.max_by("_Close", F.when(F.col("_Close").isNotNull(), day)).alias("close"),
        F.sum("_Volume").alias("volume"),
        F.count(F.lit(1)).alias("sessions"),
    )
    before = F.lag("close").over(Window.partitionBy("period", "ticker").orderBy("period_start"))
    return bars.withColumn("prev_close", before).withColumn(
        "return_pct", (F.try_divide("close", "prev_close") - F.lit(1.0)) * F.lit(100.0))


def reconcile_with_vendor(raw: DataFrame, vendor_bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Each listed symbol's sessions in the raw layer and at the vendor, and which side lacks them.

    ``vendor_bars`` has the last delivered bar of each symbol and ``Date``.
    Bars without a close don't count.  Raw sessions outside the vendor's first
    and last session are left out, as the vendor was not asked for them.
    """
    listed = symbols.select("ticker")
    vendor = (
        vendor_bars.join(listed, "ticker", "left_semi").where(number("close").isNotNull())
        .groupBy("ticker", F.to_date("Date").alias("session"))
        .agg(F.max(F.struct("ingest_seq", "Date", number("close").alias("close"), number("volume").alias("volume")))
             .alias("_vendor"))
    )
    first, last = vendor.agg(F.min("session"), F.max("session")).first()
    inside = F.to_date("Date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    stored = (
        compact_raw_quotes(raw.where(inside)).join(listed, "ticker", "left_semi")
        .where(number("Close").isNotNull())
        .select("ticker", F.col("trade_date").alias("session"),
                number("Close").alias("raw_close"), number("Volume").alias("raw_volume"), F.lit(True).alias("_stored"))
    )
    status = (
        F.when(F.col("_stored").isNull(), "missing_in_raw")
        .when(F.col("_vendor").isNull(), "missing_at_vendor").otherwise("matched"))
    return vendor.join(stored, ["ticker", "session"], "full").select(
        "ticker", "session", status.alias("status"),
        F.col("_vendor.close").alias("vendor_close"), "raw_close",
        F.col("_vendor.volume").alias("vendor_volume"), "raw_volume")


def daily_operations(conformed: DataFrame, requests: DataFrame, files: DataFrame) -> DataFrame:
    """Per raw day: rows landed, notifications received and files stored.

    ``requests`` are refinement requests with their number of deliveries,
    ``files`` audited raw-day files.  The status tells days that were never
    announced from announced days without rows.
    """
    rows = conformed.groupBy("dt").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_distinct("ticker").alias("tickers"))
    notified = requests.where("dt_valid").groupBy("dt").agg(
        F.sum("deliveries").alias("notifications"), F.min("first_received_at").alias("first_notified_at"))
    stored = files.where("dt is not null").groupBy(F.date_format("dt", "yyyy-MM-dd").alias("dt")).agg(
        F.count(F.lit(1)).alias("stored_files"), F.count_if(F.col("status") == "failed").alias("unreadable_files"))
    days = rows.join(notified, "dt", "full").join(stored, "dt", "full")

    def count(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("bigint").alias(name)

    return days.select(
        "dt", count("raw_rows"), count("tickers"), count("notifications"), "first_notified_at",
        count("stored_files"), count("unreadable_files")).withColumn(
        "status",
        F.when((F.col("raw_rows") > 0) & (F.col("notifications") == 0), "never_triggered")
        .when((F.col("raw_rows") == 0) & (F.col("notifications") > 0), "nothing_to_refine")
        .when((F.col("raw_rows") == 0) & (F.col("notifications") == 0), "file_only")
        .otherwise("ok"))
