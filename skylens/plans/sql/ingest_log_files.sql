WITH l AS (
  SELECT file_path, line_no, regexp_replace(line, '\r$', '') AS line,
         regexp_matches(line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AS is_start
  FROM raw_lines WHERE starts_with(file_path, '/var/log/app/')
), t AS (
  SELECT *, max(CASE WHEN is_start THEN line_no END) OVER (PARTITION BY file_path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st FROM l
), r AS (
  SELECT file_path, st, min(line_no) AS first_line_no, count(*) AS n_lines, string_agg(line, chr(10) ORDER BY line_no) AS body,
         arg_min(line, line_no) AS first FROM t GROUP BY file_path, st
)
SELECT file_path, first_line_no, n_lines, body,
       CASE WHEN st IS NOT NULL THEN try_strptime(regexp_extract(first, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3})', 1), '%Y-%m-%d %H:%M:%S,%g') END AS ts,
       CASE WHEN st IS NOT NULL AND regexp_matches(first, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(?:,\d+)? (INFO|DEBUG|WARN|ERROR)(?:\s|$)')
            THEN regexp_extract(first, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(?:,\d+)? (INFO|DEBUG|WARN|ERROR)(?:\s|$)', 1) END AS level
FROM r
