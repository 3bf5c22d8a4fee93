SELECT attrs_string['dag_id'] AS dag_id, TRY_CAST(attrs_string['run_duration'] AS DOUBLE) AS run_duration,
       TRY_CAST(attrs_string['run_start_date'] AS TIMESTAMPTZ) AS run_start,
       CASE WHEN regexp_matches(attrs_string['run_end_date'], '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
            THEN TRY_CAST(attrs_string['run_end_date'] AS TIMESTAMPTZ) END AS run_end,
       attrs_string['state'] AS state
FROM spans
WHERE attrs_string['category'] = 'DAG runs'
  AND regexp_matches(attrs_string['run_start_date'], '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
  AND TRY_CAST(attrs_string['run_start_date'] AS TIMESTAMPTZ) >= TIMESTAMPTZ '2026-03-08 00:00:00+00'
  AND TRY_CAST(attrs_string['run_duration'] AS DOUBLE) > 0
