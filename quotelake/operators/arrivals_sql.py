"""Plain SQL statements of what the notification operators compute."""

from quotelake.operators.refine_sql import refined_ctes

_CLASSIFIED = r"""
ev AS (SELECT event_id, received_at, body, json_valid(body) AS ok FROM arrival_events),
recs AS (
  SELECT event_id, received_at, body,
         unnest(range(CAST(json_array_length(body, '$.Records') AS BIGINT))) AS i
  FROM ev WHERE ok AND json_type(body, '$.Records') = 'ARRAY'
),
fields AS (
  SELECT event_id, received_at, i, json_type(rec) AS t,
         json_extract_string(rec, '$.eventSource') AS src,
         json_extract_string(rec, '$.s3.bucket.name') AS b,
         json_extract_string(rec, '$.s3.object.key') AS k0
  FROM (SELECT event_id, received_at, i, json_extract(body, '$.Records[' || i || ']') AS rec FROM recs)
),
decoded AS (
  SELECT *,
    CASE WHEN regexp_matches(k0, '%($|[^0-9A-Fa-f]|.$|.[^0-9A-Fa-f])') THEN k0
         ELSE url_decode(replace(k0, '+', ' ')) END AS k
  FROM fields
),
labelled AS (
  SELECT event_id, received_at, i, b, k,
    CASE WHEN t <> 'OBJECT' THEN 'failed'
         WHEN src IS NULL OR src <> 'aws:s3' THEN 'not_s3'
         WHEN b IS NULL OR k0 IS NULL THEN 'failed'
         WHEN regexp_full_match(k, 'raw/dt=[0-9]{4}-[0-9]{2}-[0-9]{2}/quotes\.parquet') THEN 'accepted'
         ELSE 'key_not_target' END AS status
  FROM decoded
),
classified AS (
  SELECT event_id, CAST(-1 AS INTEGER) AS record_index, 'failed' AS status,
         CAST(NULL AS VARCHAR) AS bucket, CAST(NULL AS VARCHAR) AS key,
         CAST(NULL AS VARCHAR) AS input_uri, CAST(NULL AS VARCHAR) AS root, received_at
  FROM ev WHERE NOT ok
  UNION ALL
  SELECT event_id, CAST(i AS INTEGER), status,
         CASE WHEN status IN ('accepted', 'key_not_target') THEN b END,
         CASE WHEN status IN ('accepted', 'key_not_target') THEN k END,
         CASE WHEN status = 'accepted' THEN 's3://' || b || '/' || k END,
         CASE WHEN status = 'accepted' THEN 's3://' || b END,
         received_at
  FROM labelled
)"""

CLASSIFY_ARRIVALS_SQL = f"""WITH {_CLASSIFIED}
SELECT event_id, record_index, status, bucket, key, input_uri, root FROM classified"""

ARRIVAL_OUTCOME_SUMMARY_SQL = f"""WITH {_CLASSIFIED}
SELECT e.event_id,
       count(c.status) FILTER (WHERE c.status = 'accepted') AS started,
       count(c.status) FILTER (WHERE c.status IN ('not_s3', 'key_not_target')) AS skipped,
       count(c.status) FILTER (WHERE c.status = 'failed') AS failed
FROM arrival_events e LEFT JOIN classified c ON c.event_id = e.event_id
GROUP BY e.event_id"""

DISTINCT_REFINE_REQUESTS_SQL = f"""WITH {_CLASSIFIED}
SELECT input_uri, min(regexp_extract(key, 'dt=([^/]*)/', 1)) AS dt,
       try_strptime(min(regexp_extract(key, 'dt=([^/]*)/', 1)), '%Y-%m-%d') IS NOT NULL AS dt_valid,
       count(*) AS deliveries, min(event_id) AS first_event_id, min(received_at) AS first_received_at
FROM classified WHERE status = 'accepted'
GROUP BY input_uri"""

ARRIVAL_TRIGGERED_REFINE_SQL = f"""WITH {_CLASSIFIED},
days AS (
  SELECT DISTINCT regexp_extract(key, 'dt=([^/]*)/', 1) AS dt
  FROM classified
  WHERE status = 'accepted'
    AND try_strptime(regexp_extract(key, 'dt=([^/]*)/', 1), '%Y-%m-%d') IS NOT NULL
),
{refined_ctes("raw_quotes")}
SELECT * FROM refined WHERE dt IN (SELECT dt FROM days)"""
