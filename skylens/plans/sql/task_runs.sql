SELECT name, attrs_string['dag_id'] AS dag_id,
       CASE WHEN regexp_matches(attrs_string['start_date'], '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
            THEN TRY_CAST(attrs_string['start_date'] AS TIMESTAMPTZ) END AS run_start,
       CASE WHEN regexp_matches(attrs_string['end_date'], '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
            THEN TRY_CAST(attrs_string['end_date'] AS TIMESTAMPTZ) END AS run_end,
       attrs_string['state'] AS state
FROM spans
WHERE attrs_string['category'] = 'scheduler' AND coalesce(attrs_string['dag_id'], '') <> ''
  AND regexp_matches(attrs_string['execution_date'], '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
  AND TRY_CAST(attrs_string['execution_date'] AS TIMESTAMPTZ) >= TIMESTAMPTZ '2026-03-08 00:00:00+00'
