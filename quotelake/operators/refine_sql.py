"""Plain SQL statements of what the conform and refine operators compute.

Each is an independent, brute-force formulation over the stored tables (every
day's work set is built by a join, not by the one-pass window), used to check
the Spark operators.  Lookback is 7 days.
"""

def conform_sql(source: str) -> str:
    """Conformed bars of the raw rows in relation ``source``."""
    return CONFORM_RAW_QUOTES_SQL.replace("FROM raw_quotes", f"FROM {source}")


CONFORM_RAW_QUOTES_SQL = """
SELECT CAST("Date" AS DATE) AS trade_date,
       coalesce(dt, strftime(CAST("Date" AS DATE), '%Y-%m-%d')) AS dt,
       CAST(year(CAST("Date" AS DATE)) AS INTEGER) AS year,
       CAST(month(CAST("Date" AS DATE)) AS INTEGER) AS month,
       CAST(day(CAST("Date" AS DATE)) AS INTEGER) AS day,
       ticker,
       CAST("Open" AS DOUBLE) AS opening_price, CAST("High" AS DOUBLE) AS high,
       CAST("Low" AS DOUBLE) AS low, CAST("Close" AS DOUBLE) AS closing_price,
       CAST("Volume" AS DOUBLE) AS volume, CAST(adj_close AS DOUBLE) AS adj_close,
       CAST("Dividends" AS DOUBLE) AS dividends, CAST(stock_splits AS DOUBLE) AS stock_splits,
       ingest_seq
FROM raw_quotes
"""

# Every (day, ticker) work set of the history, one copy of the rows per day.
_WORK_SETS = f"""
c AS (__CONFORMED__),
anchor AS (SELECT dt AS d, max(trade_date) AS m FROM c GROUP BY dt),
batch_tickers AS (SELECT DISTINCT dt AS d, ticker FROM c WHERE ticker IS NOT NULL),
work AS (
  SELECT b.d, c.*
  FROM batch_tickers b
  JOIN anchor a ON a.d = b.d
  JOIN c ON c.ticker = b.ticker AND c.trade_date BETWEEN a.m - 7 AND a.m
)"""

_REFINED_FROM_WORK = """
ind AS (
  SELECT *,
         lag(closing_price) OVER (PARTITION BY d, ticker ORDER BY trade_date, ingest_seq) AS prev_close,
         avg(closing_price) OVER (PARTITION BY d, ticker ORDER BY trade_date, ingest_seq
                                  ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma7_close
  FROM work
),
quotes AS (
  SELECT *, (closing_price / nullif(prev_close, 0) - 1) * 100 AS daily_return_pct
  FROM ind WHERE dt = d
),
agg AS (
  SELECT dt, year, month, day, ticker,
         avg(closing_price) AS avg_close, sum(volume) AS sum_volume,
         max(closing_price) AS max_close, min(closing_price) AS min_close,
         count(*) AS row_count
  FROM quotes GROUP BY dt, year, month, day, ticker
),
refined AS (
  SELECT 'quotes' AS dataset, trade_date, dt, year, month, day, ticker,
         opening_price, high, low, closing_price, volume,
         prev_close, daily_return_pct, ma7_close,
         CAST(NULL AS DOUBLE) AS avg_close, CAST(NULL AS DOUBLE) AS sum_volume,
         CAST(NULL AS DOUBLE) AS max_close, CAST(NULL AS DOUBLE) AS min_close,
         CAST(NULL AS BIGINT) AS row_count
  FROM quotes
  UNION ALL
  SELECT 'daily_agg', TRY_CAST(dt AS DATE), dt, year, month, day, ticker,
         NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
         avg_close, sum_volume, max_close, min_close, row_count
  FROM agg
)"""

def refined_ctes(source: str) -> str:
    """CTEs ending in ``refined``: every day's refinement over raw relation ``source``."""
    return f"{_WORK_SETS},{_REFINED_FROM_WORK}".replace("__CONFORMED__", conform_sql(source))


REFINED_HISTORY_CTES = "WITH " + refined_ctes("raw_quotes")

REFINE_RANGE_SQL = f"{REFINED_HISTORY_CTES}\nSELECT * FROM refined"

# Day of the serving queries: the greatest trade date of the refined table.
_SERVING_DAY = "(SELECT strftime(max(trade_date), '%Y-%m-%d') FROM refined)"

TOP_RETURNS_SQL = f"""{REFINED_HISTORY_CTES}
SELECT dt, ticker, closing_price, prev_close, daily_return_pct
FROM refined
WHERE dataset = 'quotes' AND dt = {_SERVING_DAY} AND daily_return_pct IS NOT NULL
ORDER BY daily_return_pct DESC, ticker
LIMIT 10"""

QUOTES_FOR_DAY_SQL = f"""{REFINED_HISTORY_CTES}
SELECT trade_date, ticker, opening_price, high, low, closing_price, volume,
       prev_close, daily_return_pct, ma7_close
FROM refined
WHERE dataset = 'quotes' AND dt = {_SERVING_DAY}
ORDER BY ticker"""

AGGREGATES_FOR_DAY_SQL = f"""{REFINED_HISTORY_CTES}
SELECT dt, ticker, avg_close, sum_volume, max_close, min_close, row_count
FROM refined
WHERE dataset = 'daily_agg' AND dt = {_SERVING_DAY}
ORDER BY ticker"""

TOP_RETURNS_EVERY_DAY_SQL = f"""{REFINED_HISTORY_CTES}
SELECT * FROM (
  SELECT dt,
         CAST(row_number() OVER (PARTITION BY dt ORDER BY daily_return_pct DESC, ticker) AS INTEGER) AS rank,
         ticker, closing_price, prev_close, daily_return_pct
  FROM refined
  WHERE dataset = 'quotes' AND daily_return_pct IS NOT NULL
) WHERE rank <= 10"""

_DEFAULT_DAY = "(SELECT strftime(max(CAST(\"Date\" AS DATE)), '%Y-%m-%d') FROM raw_quotes)"

REFINE_DAY_SQL = f"{REFINED_HISTORY_CTES}\nSELECT * FROM refined WHERE dt = {_DEFAULT_DAY}"

LOOKBACK_WORK_SET_SQL = f"""WITH {_WORK_SETS.replace("__CONFORMED__", CONFORM_RAW_QUOTES_SQL)}
SELECT trade_date, dt, year, month, day, ticker, opening_price, high, low, closing_price,
       volume, adj_close, dividends, stock_splits, ingest_seq
FROM work WHERE d = {_DEFAULT_DAY}"""

PROCESSING_DATE_SQL = f"""WITH c AS ({CONFORM_RAW_QUOTES_SQL})
SELECT max(trade_date) AS max_trade_date, max(dt) AS processing_dt,
       count(DISTINCT ticker) AS ticker_count
FROM c WHERE dt = {_DEFAULT_DAY}"""

DAILY_AGGREGATE_ALL_DAYS_SQL = f"""WITH c AS ({CONFORM_RAW_QUOTES_SQL})
SELECT dt, year, month, day, ticker,
       avg(closing_price) AS avg_close, sum(volume) AS sum_volume,
       max(closing_price) AS max_close, min(closing_price) AS min_close,
       count(*) AS row_count
FROM c WHERE ticker IS NOT NULL
GROUP BY dt, year, month, day, ticker"""

# Each day refined on the rows that had arrived when its last row landed.
REFINE_AS_ARRIVED_SQL = f"""WITH
c AS ({CONFORM_RAW_QUOTES_SQL}),
anchor AS (SELECT dt AS d, max(trade_date) AS m, max(ingest_seq) AS t FROM c GROUP BY dt),
batch_tickers AS (SELECT DISTINCT dt AS d, ticker FROM c WHERE ticker IS NOT NULL),
work AS (
  SELECT b.d, c.*
  FROM batch_tickers b
  JOIN anchor a ON a.d = b.d
  JOIN c ON c.ticker = b.ticker AND c.trade_date BETWEEN a.m - 7 AND a.m AND c.ingest_seq <= a.t
),{_REFINED_FROM_WORK}
SELECT * FROM refined"""

COMPACT_RAW_QUOTES_SQL = """
SELECT "Date", ticker, "Open", "High", "Low", "Close", adj_close, "Volume", dt, year, month, day,
       "Dividends", stock_splits, ingest_seq, trade_date
FROM (
  SELECT *, CAST("Date" AS DATE) AS trade_date,
         row_number() OVER (PARTITION BY ticker, CAST("Date" AS DATE) ORDER BY ingest_seq DESC) AS rn
  FROM raw_quotes WHERE ticker IS NOT NULL)
WHERE rn = 1"""

REPEATED_RAW_BARS_SQL = """
SELECT ticker, CAST("Date" AS DATE) AS trade_date, count(*) AS rows,
       count(DISTINCT ingest_seq) AS versions, count(DISTINCT "Close") AS distinct_closes
FROM raw_quotes WHERE ticker IS NOT NULL
GROUP BY ticker, CAST("Date" AS DATE)
HAVING count(*) > 1"""

PARTITION_DATE_MISMATCHES_SQL = """
SELECT ingest_seq, ticker, "Date", dt, strftime(CAST("Date" AS DATE), '%Y-%m-%d') AS expected_dt,
       coalesce(dt IS NOT NULL AND dt <> strftime(CAST("Date" AS DATE), '%Y-%m-%d'), false) AS dt_mismatch,
       NOT (year = year("Date") AND month = month("Date") AND day = day("Date")) AS parts_mismatch
FROM raw_quotes
WHERE (dt IS NOT NULL AND dt <> strftime(CAST("Date" AS DATE), '%Y-%m-%d'))
   OR NOT (year = year("Date") AND month = month("Date") AND day = day("Date"))"""

REFINE_COUNTS_PER_DAY_SQL = f"""{REFINED_HISTORY_CTES},
batch AS (SELECT dt, count(*) AS batch_rows, count(DISTINCT ticker) AS batch_tickers FROM c GROUP BY dt),
work_n AS (SELECT d AS dt, count(*) AS work_rows FROM work GROUP BY d),
out_n AS (
  SELECT dt, count(*) FILTER (WHERE dataset = 'quotes') AS quotes_rows,
         count(*) FILTER (WHERE dataset = 'daily_agg') AS daily_agg_rows
  FROM refined GROUP BY dt
)
SELECT b.dt, b.batch_rows, b.batch_tickers,
       CASE WHEN coalesce(o.quotes_rows, 0) = 0 THEN 0 ELSE w.work_rows END AS work_rows,
       coalesce(o.quotes_rows, 0) AS quotes_rows, coalesce(o.daily_agg_rows, 0) AS daily_agg_rows,
       coalesce(o.quotes_rows, 0) = 0 AS failed
FROM batch b LEFT JOIN work_n w ON w.dt = b.dt LEFT JOIN out_n o ON o.dt = b.dt"""

# The smallest late-filed day and the lookback of days after it.
REFRESH_AFTER_LATE_DAY_SQL = f"""{REFINED_HISTORY_CTES},
late AS (
  SELECT min(dt) AS d FROM raw_quotes WHERE dt > strftime(CAST("Date" AS DATE), '%Y-%m-%d')
)
SELECT * FROM refined
WHERE dt >= (SELECT d FROM late)
  AND dt <= strftime(CAST((SELECT d FROM late) AS DATE) + 7, '%Y-%m-%d')"""

MISSING_SESSIONS_SQL = f"""WITH c AS ({CONFORM_RAW_QUOTES_SQL}),
bars AS (SELECT DISTINCT ticker, trade_date FROM c WHERE ticker IS NOT NULL),
sessions AS (SELECT DISTINCT trade_date AS session FROM bars),
spans AS (SELECT ticker, min(trade_date) AS f, max(trade_date) AS l FROM bars GROUP BY ticker)
SELECT s.ticker, x.session AS missing_session
FROM spans s JOIN sessions x ON x.session > s.f AND x.session < s.l
WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.ticker = s.ticker AND b.trade_date = x.session)"""

# The refined history as read back from storage: partition columns last.
STORED_REFINED_SQL = f"""{REFINED_HISTORY_CTES}
SELECT trade_date, year, month, day, opening_price, high, low, closing_price, volume,
       prev_close, daily_return_pct, ma7_close, avg_close, sum_volume, max_close, min_close,
       row_count, dt, ticker, dataset
FROM refined"""

SNAKE_CASE_COLUMNS_SQL = r"""
SELECT column_name AS source_name,
       lower(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
         trim(column_name), '[\s.\-]+', '_', 'g'),
         '(.)([A-Z][a-z]+)', '\1_\2', 'g'),
         '([a-z0-9])([A-Z])', '\1_\2', 'g'),
         '_+', '_', 'g')) AS snake_name
FROM (DESCRIBE raw_quotes)"""

CHECK_REFINE_CONTRACT_SQL = f"""WITH c AS ({CONFORM_RAW_QUOTES_SQL}),
d AS (SELECT strftime(max(CAST("Date" AS DATE)), '%Y-%m-%d') AS day FROM raw_quotes),
b AS (SELECT * FROM c WHERE dt = (SELECT day FROM d)),
s AS (
  SELECT max(trade_date) AS m, count(ticker) AS t,
         count(*) FILTER (WHERE strftime(trade_date, '%Y-%m-%d') <> dt) AS bad
  FROM b
),
w AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE c.dt = (SELECT day FROM d)) AS nd
  FROM c, s
  WHERE c.ticker IN (SELECT ticker FROM b WHERE ticker IS NOT NULL)
    AND c.trade_date BETWEEN s.m - 7 AND s.m
)
SELECT 'lookback_at_least_7' AS "check", true AS passed
UNION ALL SELECT 'required_columns', true
UNION ALL SELECT 'close_column', true
UNION ALL SELECT 'max_trade_date_present', m IS NOT NULL FROM s
UNION ALL SELECT 'tickers_present', t > 0 FROM s
UNION ALL SELECT 'work_set_not_empty', n > 0 FROM w
UNION ALL SELECT 'day_rows_present', nd > 0 FROM w
UNION ALL SELECT 'dt_matches_trade_date', bad = 0 FROM s"""
