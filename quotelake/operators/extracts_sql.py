"""Plain SQL statements of what the extract, ingest and backfill operators compute.

Written independently of the Spark operators (window ranking instead of
struct maxima, ``NOT EXISTS`` instead of anti-joins) to check them.
"""

from quotelake.operators.refine_sql import refined_ctes

_FIELDS = "('Open', 'High', 'Low', 'Close', 'Adj Close', 'Volume', 'Dividends', 'Stock Splits')"

_BARS = f"""
cells AS (
  SELECT ingest_seq, "Date", field,
         CASE WHEN isnan(value) OR lower(CAST(value AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE value END AS value,
         strpos(field, '__') AS p, length(field) - strpos(reverse(field), '__') + 1 AS q
  FROM extract_cells
),
named AS (
  SELECT ingest_seq, "Date", value,
    CASE WHEN p > 0 AND substr(field, 1, p - 1) IN {_FIELDS} THEN substr(field, 1, p - 1)
         WHEN p > 0 AND field[q + 1:] IN {_FIELDS} THEN field[q + 1:]
         WHEN p = 0 AND field IN {_FIELDS} THEN field END AS measure,
    CASE WHEN p > 0 AND substr(field, 1, p - 1) IN {_FIELDS} THEN substr(field, p + 2)
         WHEN p > 0 AND field[q + 1:] IN {_FIELDS} THEN field[:q - 2] END AS owner
  FROM cells
),
owned AS (
  SELECT n.ingest_seq, n."Date", n.measure, n.value, coalesce(n.owner, b.tickers[1]) AS ticker
  FROM named n LEFT JOIN extract_batches b ON b.ingest_seq = n.ingest_seq
  WHERE n.measure IS NOT NULL
),
bars AS (
  SELECT ingest_seq, "Date", ticker,
    max(value) FILTER (WHERE measure = 'Open') AS open,
    max(value) FILTER (WHERE measure = 'High') AS high,
    max(value) FILTER (WHERE measure = 'Low') AS low,
    max(value) FILTER (WHERE measure = 'Close') AS close,
    max(value) FILTER (WHERE measure = 'Adj Close') AS adj_close,
    max(value) FILTER (WHERE measure = 'Volume') AS volume,
    max(value) FILTER (WHERE measure = 'Dividends') AS dividends,
    max(value) FILTER (WHERE measure = 'Stock Splits') AS stock_splits
  FROM owned WHERE ticker IS NOT NULL
  GROUP BY ingest_seq, "Date", ticker
)"""

_CLEAN = """
clean AS (
  SELECT t AS ticker, min(position) AS position
  FROM (SELECT upper(regexp_replace(ticker, '^\\s+|\\s+$', '', 'g')) AS t, position FROM symbols)
  WHERE t IS NOT NULL AND t LIKE '%.SA' AND NOT contains(t, '?') AND length(t) >= 6
  GROUP BY t
)"""

EXTRACT_BARS_SQL = f"WITH {_BARS}\nSELECT * FROM bars"

CLEAN_SYMBOLS_SQL = f"WITH {_CLEAN}\nSELECT ticker, position FROM clean"

_DEDUPED = """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, "Date" ORDER BY ingest_seq DESC) AS rn FROM bars
),
deduped AS (
  SELECT ticker, "Date", ingest_seq, open, high, low, close, adj_close, volume, dividends, stock_splits
  FROM ranked WHERE rn = 1
)"""

DEDUPE_BARS_KEEP_LAST_SQL = f"WITH {_BARS},{_DEDUPED}\nSELECT * FROM deduped"

LATEST_BAR_PER_TICKER_SQL = f"""WITH {_BARS},{_DEDUPED}
SELECT ticker, "Date", ingest_seq, open, high, low, close, adj_close, volume, dividends, stock_splits
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY "Date" DESC) AS r FROM deduped)
WHERE r = 1"""

ABSENT_REQUESTED_TICKERS_SQL = f"""WITH {_BARS},
requested AS (
  SELECT DISTINCT ingest_seq, ticker, requested_at
  FROM (SELECT ingest_seq, requested_at, unnest(tickers) AS ticker FROM extract_batches)
  WHERE ticker IS NOT NULL
)
SELECT r.ingest_seq, r.ticker, r.requested_at
FROM requested r
WHERE NOT EXISTS (SELECT 1 FROM owned o WHERE o.ingest_seq = r.ingest_seq AND o.ticker = r.ticker)"""

# Latest listed bar per (run date, ticker), as raw rows.
_RUN_BARS = f"""{_BARS},{_CLEAN},
run_bars AS (
  SELECT CAST(b.requested_at AS DATE) AS run_date, x.*
  FROM bars x JOIN extract_batches b ON b.ingest_seq = x.ingest_seq
  WHERE x.ticker IN (SELECT ticker FROM clean)
),
run_last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_date, ticker, "Date" ORDER BY ingest_seq DESC) AS rn
    FROM run_bars) WHERE rn = 1
),
run_latest AS (
  SELECT "Date", ticker, open AS "Open", high AS "High", low AS "Low", close AS "Close",
         adj_close, CAST(volume AS DOUBLE) AS "Volume", strftime(CAST("Date" AS DATE), '%Y-%m-%d') AS dt,
         CAST(year("Date") AS INTEGER) AS year, CAST(month("Date") AS INTEGER) AS month,
         CAST(day("Date") AS INTEGER) AS day, dividends AS "Dividends", stock_splits, ingest_seq, run_date
  FROM (
    SELECT *, row_number() OVER (PARTITION BY run_date, ticker ORDER BY "Date" DESC) AS r FROM run_last)
  WHERE r = 1
),
last_run AS (SELECT max(CAST(requested_at AS DATE)) AS d FROM extract_batches)"""

_RAW_NAMES = ('"Date", ticker, "Open", "High", "Low", "Close", adj_close, "Volume", dt, '
              'year, month, day, "Dividends", stock_splits')

INGEST_LATEST_BARS_SQL = f"""WITH {_RUN_BARS}
SELECT {_RAW_NAMES} FROM run_latest WHERE run_date = (SELECT d FROM last_run)"""

MERGE_INTO_RAW_DAY_SQL = f"""WITH {_RUN_BARS},
landed AS (SELECT * FROM run_latest WHERE run_date = (SELECT d FROM last_run))
SELECT {_RAW_NAMES}, ingest_seq FROM landed
UNION ALL
SELECT "Date", ticker, "Open", "High", "Low", "Close", adj_close, CAST("Volume" AS DOUBLE), dt,
       year, month, day, "Dividends", stock_splits, ingest_seq
FROM raw_quotes s
WHERE s.dt IN (SELECT dt FROM landed)
  AND NOT EXISTS (SELECT 1 FROM landed l
                  WHERE l.ticker = s.ticker AND CAST(l."Date" AS DATE) = CAST(s."Date" AS DATE))"""

INGEST_BATCH_SUMMARY_SQL = f"""WITH {_RUN_BARS},
runs AS (SELECT DISTINCT CAST(requested_at AS DATE) AS run_date FROM extract_batches)
SELECT r.run_date, count(l.ticker) AS row_count, count(DISTINCT l.ticker) AS distinct_tickers,
       coalesce(list_sort(list(DISTINCT l.dt) FILTER (WHERE l.dt IS NOT NULL)), []) AS days
FROM runs r LEFT JOIN run_latest l ON l.run_date = r.run_date
GROUP BY r.run_date"""

CHECK_INGEST_SQL = f"""WITH {_RUN_BARS},
runs AS (SELECT DISTINCT CAST(requested_at AS DATE) AS run_date FROM extract_batches),
sizes AS (SELECT count(*) AS n FROM clean),
counts AS (
  SELECT r.run_date, count(l.ticker) AS bar_rows
  FROM runs r LEFT JOIN run_latest l ON l.run_date = r.run_date GROUP BY r.run_date
)
SELECT run_date, bar_rows, (SELECT n FROM sizes) AS universe_size,
       CASE WHEN bar_rows = 0 THEN 'fail' WHEN (SELECT n FROM sizes) <> 30 THEN 'warn' ELSE 'ok' END AS status
FROM counts"""

_SPINE = """
bounds AS (
  SELECT run_id, coalesce(start_date, today - CAST(isodow(today) - 1 AS INTEGER)) AS s,
         coalesce(end_date, today) AS e
  FROM backfill_runs
),
spine AS (
  SELECT run_id, CAST(unnest(generate_series(CAST(s AS TIMESTAMP), CAST(e AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day,
         false AS failed
  FROM bounds WHERE s <= e
  UNION ALL
  SELECT run_id, CAST(NULL AS DATE), true FROM bounds WHERE s > e
)"""

DATE_SPINE_SQL = f"WITH {_SPINE}\nSELECT run_id, day, failed FROM spine"

_BACKFILL = f"""{_BARS},{_CLEAN},{_SPINE},
listed AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, "Date" ORDER BY ingest_seq DESC) AS rn
    FROM bars WHERE ticker IN (SELECT ticker FROM clean)) WHERE rn = 1
),
filled AS (
  SELECT s.run_id, l."Date", l.ticker, l.open AS "Open", l.high AS "High", l.low AS "Low",
         l.close AS "Close", l.adj_close, CAST(l.volume AS DOUBLE) AS "Volume",
         strftime(CAST(l."Date" AS DATE), '%Y-%m-%d') AS dt,
         CAST(year(l."Date") AS INTEGER) AS year, CAST(month(l."Date") AS INTEGER) AS month,
         CAST(day(l."Date") AS INTEGER) AS day, l.dividends AS "Dividends", l.stock_splits, l.ingest_seq
  FROM spine s JOIN listed l ON CAST(l."Date" AS DATE) = s.day
  WHERE NOT s.failed
),
coverage AS (
  SELECT s.run_id, s.day, count(f.ticker) AS bar_rows
  FROM spine s LEFT JOIN filled f ON f.run_id = s.run_id AND CAST(f."Date" AS DATE) = s.day
  WHERE NOT s.failed
  GROUP BY s.run_id, s.day
)"""

BACKFILL_RANGE_SQL = f"""WITH {_BACKFILL}
SELECT run_id, "Date", ticker, "Open", "High", "Low", "Close", adj_close, "Volume", dt,
       year, month, day, "Dividends", stock_splits
FROM filled"""

BACKFILL_COVERAGE_SQL = f"""WITH {_BACKFILL}
SELECT run_id, day, CASE WHEN bar_rows > 0 THEN 'processed' ELSE 'no_data' END AS status, bar_rows
FROM coverage"""

BACKFILL_SUMMARY_SQL = f"""WITH {_BACKFILL}
SELECT b.run_id, b.s > b.e AS failed,
  coalesce(list_sort(list(strftime(c.day, '%Y-%m-%d')) FILTER (WHERE c.bar_rows > 0)), []) AS processed_days,
  coalesce(list_sort(list(strftime(c.day, '%Y-%m-%d')) FILTER (WHERE c.bar_rows = 0)), []) AS no_data_days
FROM bounds b LEFT JOIN coverage c ON c.run_id = b.run_id
GROUP BY b.run_id, b.s, b.e"""

_RAW_WITH_SEQ = ('"Date", ticker, "Open", "High", "Low", "Close", adj_close, CAST("Volume" AS DOUBLE) AS "Volume", '
                 'dt, year, month, day, "Dividends", stock_splits, ingest_seq')

DAILY_INGEST_AND_REFINE_SQL = f"""WITH {_RUN_BARS},
landed AS (SELECT * FROM run_latest WHERE run_date = (SELECT d FROM last_run)),
merged AS (
  SELECT {_RAW_WITH_SEQ} FROM landed
  UNION ALL
  SELECT {_RAW_WITH_SEQ} FROM raw_quotes s
  WHERE s.dt IN (SELECT dt FROM landed)
    AND NOT EXISTS (SELECT 1 FROM landed l
                    WHERE l.ticker = s.ticker AND CAST(l."Date" AS DATE) = CAST(s."Date" AS DATE))
),
layer AS (
  SELECT {_RAW_WITH_SEQ} FROM raw_quotes WHERE dt IS NULL OR dt NOT IN (SELECT dt FROM landed)
  UNION ALL SELECT * FROM merged
),
{refined_ctes("layer")}
SELECT * FROM refined WHERE dt IN (SELECT dt FROM landed)"""

BACKFILL_AND_REFINE_SQL = f"""WITH {_BACKFILL},
replaced AS (SELECT DISTINCT dt FROM filled),
landed AS (SELECT DISTINCT "Date", ticker, "Open", "High", "Low", "Close", adj_close, "Volume", dt, year, month,
                  day, "Dividends", stock_splits, ingest_seq FROM filled),
layer AS (
  SELECT {_RAW_WITH_SEQ} FROM raw_quotes WHERE dt IS NULL OR dt NOT IN (SELECT dt FROM replaced)
  UNION ALL SELECT * FROM landed
),
{refined_ctes("layer")}
SELECT * FROM refined WHERE dt IN (SELECT dt FROM replaced)"""

# Refined days as the run of date $run leaves them, of the days that no later run touches.
REFINED_BY_RUN_SQL = f"""WITH {_RUN_BARS},
so_far AS (SELECT * FROM run_latest WHERE run_date <= $run),
last_landed AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker, "Date" ORDER BY run_date DESC) AS v FROM so_far)
  WHERE v = 1
),
replaced AS (
  SELECT DISTINCT t.dt AS touched, l.ticker, l."Date"
  FROM so_far l JOIN (SELECT DISTINCT run_date, dt FROM so_far) t ON t.run_date = l.run_date
),
layer AS (
  SELECT {_RAW_WITH_SEQ} FROM last_landed
  UNION ALL
  SELECT {_RAW_WITH_SEQ} FROM raw_quotes s
  WHERE NOT EXISTS (SELECT 1 FROM replaced r WHERE r.touched = s.dt AND r.ticker = s.ticker
                    AND CAST(r."Date" AS DATE) = CAST(s."Date" AS DATE))
),
{refined_ctes("layer")}
SELECT * FROM refined
WHERE dt IN (SELECT dt FROM run_latest GROUP BY dt HAVING max(run_date) = $run)"""
