"""Views of the whole price history: adjusted for splits and dividends, by revision, and as risk figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators.compact import compact_raw_quotes

PRICES = ["Open", "High", "Low", "Close"]


def _number(name: str) -> Column:
    """A stored double, null where it is NaN."""
    return F.when(~F.isnan(name), F.col(name)).alias(name)


def adjusted_prices(raw: DataFrame) -> DataFrame:
    """Each bar with its close and volume adjusted for all later splits and dividends.

    A split divides all earlier prices by its ratio, a dividend scales them by
    what it takes from the last close before it.  ``adjusted_return_pct`` is the
    return on the bar before, as a holder had it.  A dividend that reaches the
    close before it is left out.
    """
    bars = compact_raw_quotes(raw).select(
        "ticker", "trade_date", _number("Close"), "Volume", _number("stock_splits"), _number("Dividends"))
    order = Window.partitionBy("ticker").orderBy("trade_date")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("ticker").orderBy(F.desc("trade_date")).rowsBetween(Window.unboundedPreceding, -1)
    split = F.when(F.col("stock_splits") > 0, F.col("stock_splits")).otherwise(1.0)
    base = F.last(F.when(F.col("Close") > 0, F.col("Close")), ignorenulls=True).over(earlier) / F.col("_split")
    paid = F.when((F.col("Dividends") > 0) & (F.col("Dividends") < F.col("_base")), F.col("Dividends"))
    kept = F.coalesce(1 - paid / F.col("_base"), F.lit(1.0))
    steps = bars.withColumn("_split", split).withColumn("_base", base).withColumn("_kept", kept).withColumn(
        "_before", F.lag("Close").over(order))
    factors = steps.withColumns({
        "split_factor": F.coalesce(F.product(1 / F.col("_split")).over(later), F.lit(1.0)),
        "price_factor": F.coalesce(F.product(F.col("_kept") / F.col("_split")).over(later), F.lit(1.0))})
    gained = F.try_divide(F.col("Close") * F.col("_split"), F.col("_before") * F.col("_kept"))
    return factors.select(
        "ticker", "trade_date", F.col("Close").alias("close"), "split_factor", "price_factor",
        (F.col("Close") * F.col("price_factor")).alias("adjusted_close"),
        (F.col("Volume") / F.col("split_factor")).alias("adjusted_volume"),
        ((gained - 1) * 100).alias("adjusted_return_pct"))


def bar_revisions(raw: DataFrame, landings: DataFrame) -> DataFrame:
    """Every version of each bar, with the deliveries from which and up to which it was current.

    A delivery with the values of the one before it is no revision, and exact
    copies count once.  ``landed_at`` comes from the landing log.
    """
    values = ["Open", "High", "Low", "Close", "Volume"]
    bars = raw.where(F.col("ticker").isNotNull()).select(
        "ticker", F.to_date("Date").alias("trade_date"), "ingest_seq", *map(_number, PRICES), "Volume",
    ).dropDuplicates(["ticker", "trade_date", "ingest_seq"])
    order = Window.partitionBy("ticker", "trade_date").orderBy("ingest_seq")
    before = F.lag(F.struct(*values)).over(order)
    revised = bars.withColumn("_same", before.eqNullSafe(F.struct(*values))).where(~F.col("_same"))
    numbered = revised.select(
        "ticker", "trade_date", F.row_number().over(order).cast("long").alias("revision"),
        F.col("ingest_seq").alias("valid_from_seq"), F.lead("ingest_seq").over(order).alias("valid_to_seq"),
        *[F.col(name).alias(name.lower()) for name in values])
    logged = landings.select(F.col("ingest_seq").alias("valid_from_seq"), "landed_at")
    return numbered.join(logged, "valid_from_seq", "left").select(
        "ticker", "trade_date", "revision", "valid_from_seq", "valid_to_seq", "landed_at", *map(str.lower, values))


def symbol_risk(adjusted: DataFrame) -> DataFrame:
    """Per symbol: return, volatility, deepest loss and beta over its adjusted history.

    Beta compares its returns with the plain mean of all symbols' returns on
    the same dates.  Closes that are missing or not above 0 are passed over.
    """
    order = Window.partitionBy("ticker").orderBy("trade_date")
    close = F.col("adjusted_close")
    peak = F.max("adjusted_close").over(order.rowsBetween(Window.unboundedPreceding, 0))
    rows = adjusted.where(close > 0).select(
        "ticker", "trade_date", "adjusted_close",
        (close / F.lag("adjusted_close").over(order) - 1).alias("r"), (close / peak - 1).alias("_loss"))
    # One row per calendar day.
    market = F.broadcast(rows.groupBy("trade_date").agg(F.avg("r").alias("_m")))
    both = rows.join(market, "trade_date").withColumn("m", F.when(F.col("r").isNotNull(), F.col("_m")))
    enough = F.count("r") >= 2
    spread = F.var_samp("m")
    return both.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("sessions"), F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        ((F.max_by("adjusted_close", "trade_date") / F.min_by("adjusted_close", "trade_date") - 1) * 100)
        .alias("total_return_pct"),
        F.when(enough, F.stddev_samp("r") * 100).alias("volatility_pct"),
        (F.min("_loss") * 100).alias("max_drawdown_pct"),
        F.when(enough & (spread > 0), F.try_divide(F.covar_samp("r", "m"), spread)).alias("beta"))
