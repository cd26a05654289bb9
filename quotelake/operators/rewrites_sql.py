"""What the rewrite operators compute, as SQL over ``stored``: bars of readable raw-day writes.

``writes`` holds the readable writes (version_id, path), and ``stored`` their
rows, with those two columns added.
"""

_ORDERED = """
ordered AS (SELECT version_id, path, lag(version_id) OVER (PARTITION BY path ORDER BY version_id) AS previous
            FROM writes),
bars AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY version_id, ticker ORDER BY ingest_seq DESC) AS r
    FROM stored WHERE ticker IS NOT NULL) WHERE r = 1
)"""

FILE_REWRITE_CHANGES_SQL = f"""WITH {_ORDERED},
olds AS (SELECT o.version_id AS at, o.path AS at_path, b.* FROM ordered o JOIN bars b ON b.version_id = o.previous),
news AS (SELECT b.* FROM ordered o JOIN bars b ON b.version_id = o.version_id WHERE o.previous IS NOT NULL)
SELECT coalesce(n.version_id, o.at) AS version_id, coalesce(n.path, o.at_path) AS path,
       coalesce(n.ticker, o.ticker) AS ticker,
       CASE WHEN n.ticker IS NULL THEN 'removed' WHEN o.ticker IS NULL THEN 'added' ELSE 'revised' END AS change,
       o."Close" AS old_close, n."Close" AS new_close, o."Volume" AS old_volume, n."Volume" AS new_volume
FROM news n FULL JOIN olds o ON o.at = n.version_id AND o.ticker = n.ticker
WHERE n.ticker IS NULL OR o.ticker IS NULL
   OR (n."Open", n."High", n."Low", n."Close", n."Volume")
      IS DISTINCT FROM (o."Open", o."High", o."Low", o."Close", o."Volume")"""

RESTORE_OVERWRITTEN_DAYS_SQL = f"""WITH {_ORDERED},
last AS (SELECT path, max(version_id) AS last FROM writes GROUP BY path)
SELECT path, ticker, "Date", "Open", "High", "Low", "Close", "Volume", dt, ingest_seq, version_id,
       version_id < last AS restored
FROM (SELECT *, row_number() OVER (PARTITION BY path, ticker ORDER BY version_id DESC) AS v FROM bars)
JOIN last USING (path) WHERE v = 1"""
