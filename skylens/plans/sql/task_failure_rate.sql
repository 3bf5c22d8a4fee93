WITH r AS (
  SELECT attrs_string['state'] = 'failed' AS failed FROM spans
  WHERE attrs_string['category'] = 'scheduler' AND coalesce(attrs_string['dag_id'], '') <> ''
    AND regexp_matches(attrs_string['execution_date'], '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
    AND TRY_CAST(attrs_string['execution_date'] AS TIMESTAMPTZ) >= TIMESTAMPTZ '2026-03-08 00:00:00+00'
)
SELECT count(*) FILTER (WHERE failed) AS failed, count(*) AS tasks,
       count(*) FILTER (WHERE failed) * 100.0 / nullif(count(*), 0) AS error_rate_pct FROM r
