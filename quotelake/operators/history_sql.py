"""What the views of the price history compute, as plain SQL."""

from quotelake.operators.refine_sql import COMPACT_RAW_QUOTES_SQL

_ADJUSTED = f"""
compacted AS ({COMPACT_RAW_QUOTES_SQL}),
c AS (SELECT ticker, trade_date, CASE WHEN NOT isnan("Close") THEN "Close" END AS p, "Volume" AS v,
             CASE WHEN stock_splits > 0 AND NOT isnan(stock_splits) THEN stock_splits ELSE 1 END AS s,
             CASE WHEN "Dividends" > 0 AND NOT isnan("Dividends") THEN "Dividends" ELSE 0 END AS d
      FROM compacted),
based AS (SELECT *, lag(p) OVER w AS before,
                 last_value(CASE WHEN p > 0 THEN p END IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING
                                                                        AND 1 PRECEDING) / s AS b
          FROM c WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)),
kept AS (SELECT *, CASE WHEN b IS NULL OR d >= b THEN 1 ELSE 1 - d / b END AS f FROM based),
factors AS (SELECT *, coalesce(product(1 / s) OVER later, 1) AS split_factor,
                   coalesce(product(f / s) OVER later, 1) AS price_factor
            FROM kept WINDOW later AS (PARTITION BY ticker ORDER BY trade_date
                                       ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)),
adjusted AS (
  SELECT ticker, trade_date, p AS close, split_factor, price_factor, p * price_factor AS adjusted_close,
         v / split_factor AS adjusted_volume, (p * s / nullif(before * f, 0) - 1) * 100 AS adjusted_return_pct
  FROM factors)"""

ADJUSTED_PRICE_HISTORY_SQL = f"WITH {_ADJUSTED}\nSELECT * FROM adjusted"

SYMBOL_RISK_REPORT_SQL = f"""WITH {_ADJUSTED},
priced AS (SELECT *, adjusted_close AS a, adjusted_close / lag(adjusted_close) OVER w - 1 AS r,
                  adjusted_close / max(adjusted_close) OVER w - 1 AS loss
           FROM adjusted WHERE adjusted_close > 0 WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)),
market AS (SELECT trade_date, avg(r) AS m FROM priced GROUP BY trade_date)
SELECT ticker, count(*) AS sessions, min(trade_date) AS first_date, max(trade_date) AS last_date,
       (arg_max(a, trade_date) / arg_min(a, trade_date) - 1) * 100 AS total_return_pct,
       CASE WHEN count(r) > 1 THEN stddev_samp(r) * 100 END AS volatility_pct, min(loss) * 100 AS max_drawdown_pct,
       CASE WHEN count(r) > 1 THEN covar_pop(r, m) / nullif(var_pop(m) FILTER (WHERE r IS NOT NULL), 0) END AS beta
FROM priced JOIN market USING (trade_date) GROUP BY ticker"""

BAR_REVISION_HISTORY_SQL = """
WITH bars AS (
  SELECT DISTINCT ticker, CAST("Date" AS DATE) AS trade_date, ingest_seq,
         CASE WHEN NOT isnan("Open") THEN "Open" END AS open, CASE WHEN NOT isnan("High") THEN "High" END AS high,
         CASE WHEN NOT isnan("Low") THEN "Low" END AS low, CASE WHEN NOT isnan("Close") THEN "Close" END AS close,
         "Volume" AS volume
  FROM raw_quotes WHERE ticker IS NOT NULL),
compared AS (
  SELECT *, row_number() OVER w AS k, lag(row(open, high, low, close, volume)) OVER w AS before
  FROM bars WINDOW w AS (PARTITION BY ticker, trade_date ORDER BY ingest_seq)),
revised AS (SELECT * FROM compared WHERE k = 1 OR before IS DISTINCT FROM row(open, high, low, close, volume))
SELECT ticker, trade_date, row_number() OVER w AS revision, r.ingest_seq AS valid_from_seq,
       lead(r.ingest_seq) OVER w AS valid_to_seq, landed_at, open, high, low, close, volume
FROM revised r LEFT JOIN raw_landings l ON l.ingest_seq = r.ingest_seq
WINDOW w AS (PARTITION BY ticker, trade_date ORDER BY r.ingest_seq)"""
