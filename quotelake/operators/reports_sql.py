"""Plain SQL statements of what the reports compute."""

from quotelake.operators.extracts_sql import CLEAN_SYMBOLS_SQL, DEDUPE_BARS_KEEP_LAST_SQL
from quotelake.operators.refine_sql import COMPACT_RAW_QUOTES_SQL, CONFORM_RAW_QUOTES_SQL

LATE_ARRIVALS_SQL = """
WITH timed AS (
  SELECT CAST(q."Date" AS DATE) AS trade_date, q.ticker, l.landed_at,
         date_diff('day', CAST(q."Date" AS DATE), CAST(l.landed_at AS DATE)) AS delay
  FROM raw_quotes q LEFT JOIN raw_landings l ON l.ingest_seq = q.ingest_seq)
SELECT trade_date, count(*) AS raw_rows, count(*) - count(landed_at) AS unlogged_rows,
       count(*) FILTER (WHERE delay > 0) AS late_rows,
       count(DISTINCT ticker) FILTER (WHERE delay > 0) AS late_tickers,
       max(delay) AS max_delay_days, max(landed_at) AS last_landed_at
FROM timed GROUP BY trade_date"""

WEEKLY_MONTHLY_BARS_SQL = f"""
WITH daily AS ({COMPACT_RAW_QUOTES_SQL}),
clean AS (
  SELECT ticker, trade_date,
         CASE WHEN NOT isnan("Open") THEN "Open" END AS o, CASE WHEN NOT isnan("High") THEN "High" END AS h,
         CASE WHEN NOT isnan("Low") THEN "Low" END AS l, CASE WHEN NOT isnan("Close") THEN "Close" END AS c,
         CAST("Volume" AS DOUBLE) AS v
  FROM daily),
dated AS (
  SELECT 'week' AS period, CAST(date_trunc('week', trade_date) AS DATE) AS period_start, * FROM clean
  UNION ALL
  SELECT 'month', CAST(date_trunc('month', trade_date) AS DATE), * FROM clean),
bars AS (
  SELECT period, period_start, ticker,
         first(o ORDER BY trade_date) FILTER (WHERE o IS NOT NULL) AS open, max(h) AS high, min(l) AS low,
         last(c ORDER BY trade_date) FILTER (WHERE c IS NOT NULL) AS close, sum(v) AS volume, count(*) AS sessions
  FROM dated GROUP BY period, period_start, ticker),
linked AS (
  SELECT *, lag(close) OVER (PARTITION BY period, ticker ORDER BY period_start) AS prev_close FROM bars)
SELECT *, (close / nullif(prev_close, 0) - 1) * 100 AS return_pct FROM linked"""

STALE_DAYS_SQL = f"""
WITH c AS ({CONFORM_RAW_QUOTES_SQL}),
days AS (SELECT dt, max(trade_date) AS m, max(ingest_seq) AS t FROM c GROUP BY dt),
batches AS (SELECT DISTINCT dt, ticker FROM c WHERE ticker IS NOT NULL)
SELECT d.dt, count(*) AS late_rows, count(DISTINCT c.ticker) AS late_tickers,
       min(c.trade_date) AS first_late_date, max(c.ingest_seq) AS last_late_seq
FROM days d JOIN batches b ON b.dt = d.dt
JOIN c ON c.ticker = b.ticker AND c.trade_date BETWEEN d.m - 7 AND d.m AND c.ingest_seq > d.t
GROUP BY d.dt"""

RECONCILE_WITH_VENDOR_SQL = f"""
WITH listed AS (SELECT ticker FROM ({CLEAN_SYMBOLS_SQL})),
vendor AS (
  SELECT ticker, CAST("Date" AS DATE) AS session, close, volume
  FROM ({DEDUPE_BARS_KEEP_LAST_SQL})
  WHERE close IS NOT NULL AND ticker IN (SELECT ticker FROM listed)
  QUALIFY row_number() OVER (
    PARTITION BY ticker, CAST("Date" AS DATE) ORDER BY ingest_seq DESC, "Date" DESC) = 1),
stored AS (
  SELECT ticker, trade_date AS session, "Close" AS close, CAST("Volume" AS DOUBLE) AS volume
  FROM ({COMPACT_RAW_QUOTES_SQL})
  WHERE "Close" IS NOT NULL AND NOT isnan("Close") AND ticker IN (SELECT ticker FROM listed)
    AND trade_date BETWEEN (SELECT min(session) FROM vendor) AND (SELECT max(session) FROM vendor))
SELECT coalesce(v.ticker, s.ticker) AS ticker, coalesce(v.session, s.session) AS session,
       CASE WHEN s.ticker IS NULL THEN 'missing_in_raw' WHEN v.ticker IS NULL THEN 'missing_at_vendor'
            ELSE 'matched' END AS status,
       v.close AS vendor_close, s.close AS raw_close, v.volume AS vendor_volume, s.volume AS raw_volume
FROM vendor v FULL JOIN stored s ON s.ticker = v.ticker AND s.session = v.session"""
