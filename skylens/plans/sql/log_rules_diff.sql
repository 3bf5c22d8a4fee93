WITH p AS (SELECT '^(\S+) \S+ \S+ \[[^\]]+\] "(\S+) (\S+) [^"]*" (\d{3}) (\d+)' AS re),
s0 AS (SELECT l.*, coalesce(l.resource['service.name'] = 'edge-proxy' AND regexp_matches(l.body, p.re), false) AS m1, p.re FROM logs l, p),
s1 AS (
  SELECT *,
    CASE WHEN m1 THEN map_concat(attrs_string, MAP {'client_ip': regexp_extract(body, re, 1), 'method': regexp_extract(body, re, 2), 'path': regexp_extract(body, re, 3)}) ELSE attrs_string END AS as1,
    CASE WHEN m1 THEN map_concat(attrs_number, MAP {'status': regexp_extract(body, re, 4)::DOUBLE, 'bytes': regexp_extract(body, re, 5)::DOUBLE}) ELSE attrs_number END AS an1
  FROM s0
), j AS (
  SELECT *, coalesce(starts_with(body, '{') AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS m2 FROM s1
), jb AS (SELECT *, CASE WHEN m2 THEN body ELSE '{}' END AS jb FROM j),
s2 AS (
  SELECT *,
    CASE WHEN m2 THEN map_concat(as1, map_from_entries([{'key': k, 'value': json_extract_string(jb, '$."' || k || '"')} FOR k IN json_keys(jb) IF json_type(jb, '$."' || k || '"') = 'VARCHAR'])) ELSE as1 END AS as2,
    CASE WHEN m2 THEN map_concat(an1, map_from_entries([{'key': k, 'value': json_extract(jb, '$."' || k || '"')::DOUBLE} FOR k IN json_keys(jb) IF json_type(jb, '$."' || k || '"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')])) ELSE an1 END AS an2,
    CASE WHEN m2 THEN map_concat(attrs_bool, map_from_entries([{'key': k, 'value': json_extract(jb, '$."' || k || '"')::BOOLEAN} FOR k IN json_keys(jb) IF json_type(jb, '$."' || k || '"') = 'BOOLEAN'])) ELSE attrs_bool END AS ab2
  FROM jb
), s3 AS (
  SELECT *, coalesce(lower(as2['level']) IN ('trace', 'debug', 'info', 'warn', 'warning', 'error', 'fatal'), false) AS m3,
    CASE lower(as2['level']) WHEN 'trace' THEN 'TRACE' WHEN 'debug' THEN 'DEBUG' WHEN 'info' THEN 'INFO' WHEN 'warn' THEN 'WARN'
         WHEN 'warning' THEN 'WARN' WHEN 'error' THEN 'ERROR' WHEN 'fatal' THEN 'FATAL' ELSE severity_text END AS st3,
    CASE lower(as2['level']) WHEN 'trace' THEN 1 WHEN 'debug' THEN 5 WHEN 'info' THEN 9 WHEN 'warn' THEN 13 WHEN 'warning' THEN 13
         WHEN 'error' THEN 17 WHEN 'fatal' THEN 21 ELSE severity_number END AS sn3
  FROM s2
), s4 AS (
  SELECT *, map_contains(as2, 'msg') AS m4,
    CASE WHEN map_contains(as2, 'msg') THEN map_concat(map_from_entries(list_filter(map_entries(as2), lambda e: e.key NOT IN ('msg', 'message'))), MAP {'message': as2['msg']}) ELSE as2 END AS as4
  FROM s3
), s5 AS (
  SELECT *, map_contains(as4, 'level') AS m5, map_from_entries(list_filter(map_entries(as4), lambda e: e.key <> 'level')) AS as5 FROM s4
), f AS (
  SELECT m1, m1 AND (list_sort(map_entries(as1)) IS DISTINCT FROM list_sort(map_entries(attrs_string)) OR list_sort(map_entries(an1)) IS DISTINCT FROM list_sort(map_entries(attrs_number))) AS c1,
         m2, m2 AND (list_sort(map_entries(as2)) IS DISTINCT FROM list_sort(map_entries(as1)) OR list_sort(map_entries(an2)) IS DISTINCT FROM list_sort(map_entries(an1))
                     OR list_sort(map_entries(ab2)) IS DISTINCT FROM list_sort(map_entries(attrs_bool))) AS c2,
         m3, m3 AND (st3 IS DISTINCT FROM severity_text OR sn3 IS DISTINCT FROM severity_number) AS c3,
         m4, m4 AND list_sort(map_entries(as4)) IS DISTINCT FROM list_sort(map_entries(as2)) AS c4,
         m5, m5 AND list_sort(map_entries(as5)) IS DISTINCT FROM list_sort(map_entries(as4)) AS c5
  FROM s5
)
SELECT 1 AS rule, count(*) AS rows_in, count(*) FILTER (WHERE m1) AS rows_matched, count(*) FILTER (WHERE c1) AS rows_changed FROM f
UNION ALL SELECT 2, count(*), count(*) FILTER (WHERE m2), count(*) FILTER (WHERE c2) FROM f
UNION ALL SELECT 3, count(*), count(*) FILTER (WHERE m3), count(*) FILTER (WHERE c3) FROM f
UNION ALL SELECT 4, count(*), count(*) FILTER (WHERE m4), count(*) FILTER (WHERE c4) FROM f
UNION ALL SELECT 5, count(*), count(*) FILTER (WHERE m5), count(*) FILTER (WHERE c5) FROM f
