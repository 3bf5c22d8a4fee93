WITH l AS (
  SELECT attrs_string['log.file.path'] AS p, body FROM logs
  WHERE map_contains(attrs_string, 'log.file.path') AND contains(body, 'ERROR')
), x AS (
  SELECT CASE WHEN regexp_matches(p, 'dag_id=') THEN regexp_extract(p, 'dag_id=([^/]*)', 1) END AS dag_id,
         CASE WHEN regexp_matches(p, 'task_id=') THEN regexp_extract(p, 'task_id=([^/]*)', 1) END AS task_id,
         CASE WHEN regexp_matches(p, 'run_id=') THEN regexp_extract(p, 'run_id=([^/]*)', 1) END AS run_id,
         body FROM l
)
SELECT DISTINCT dag_id, task_id, run_id, split_part(run_id, '__', 1) AS run_type,
       CASE WHEN strpos(run_id, '__') > 0
             AND regexp_matches(substr(run_id, strpos(run_id, '__') + 2), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
            THEN TRY_CAST(substr(run_id, strpos(run_id, '__') + 2) AS TIMESTAMPTZ) END AS run_time,
       body
FROM x
