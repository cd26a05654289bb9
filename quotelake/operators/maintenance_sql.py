"""Plain SQL statements of the file listing and selection (default parameters)."""

_LISTED = r"""
keyed AS (
  SELECT path, regexp_extract(path, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/]+/(.*)$', 1) AS key,
         length, modificationTime
  FROM raw_objects
),
listed AS (
  SELECT path, key,
         CAST(regexp_extract(key, '^.*/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/quotes\.parquet$', 1) AS DATE) AS dt,
         length, modificationTime
  FROM keyed
  WHERE starts_with(key, 'raw/')
    AND regexp_full_match(key, '.*/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/quotes\.parquet')
)"""

LIST_PARTITION_FILES_SQL = f"WITH {_LISTED}\nSELECT * FROM listed"

SELECT_PARTITIONS_SQL = f"""WITH {_LISTED}
SELECT *, row_number() OVER (ORDER BY path) AS seq FROM listed"""
