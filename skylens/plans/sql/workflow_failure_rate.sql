WITH r AS (
  SELECT attrs_string['dag_id'] AS dag_id, attrs_string['state'] = 'failed' AS failed
  FROM spans
  WHERE attrs_string['category'] = 'DAG runs'
    AND regexp_matches(attrs_string['run_start_date'], '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
    AND TRY_CAST(attrs_string['run_start_date'] AS TIMESTAMPTZ) >= TIMESTAMPTZ '2026-03-08 00:00:00+00'
)
SELECT dag_id, count(*) FILTER (WHERE failed) AS failed, count(*) AS runs, count(*) FILTER (WHERE failed) * 100.0 / count(*) AS percent_failed
FROM r GROUP BY dag_id
UNION ALL
SELECT NULL, count(*) FILTER (WHERE failed), count(*), coalesce(count(*) FILTER (WHERE failed) * 100.0 / nullif(count(*), 0), 0) FROM r
