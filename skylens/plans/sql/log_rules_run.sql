WITH r1 AS (
  SELECT id, ts_ns, severity_text, severity_number, body, attrs_number, attrs_bool, resource,
         CASE WHEN resource['service.name'] = 'edge-proxy'
                   AND regexp_matches(body, '^(\S+) \S+ \S+ \[[^\]]+\] "(\S+) (\S+) [^"]*" (\d{3}) (\d+)')
              THEN map_concat(attrs_string, MAP {
                     'client_ip': regexp_extract(body, '^(\S+) \S+ \S+ \[[^\]]+\] "(\S+) (\S+) [^"]*" (\d{3}) (\d+)', 1),
                     'method': regexp_extract(body, '^(\S+) \S+ \S+ \[[^\]]+\] "(\S+) (\S+) [^"]*" (\d{3}) (\d+)', 2),
                     'path': regexp_extract(body, '^(\S+) \S+ \S+ \[[^\]]+\] "(\S+) (\S+) [^"]*" (\d{3}) (\d+)', 3)})
              ELSE attrs_string END AS attrs_string,
         CASE WHEN resource['service.name'] = 'edge-proxy'
                   AND regexp_matches(body, '^(\S+) \S+ \S+ \[[^\]]+\] "(\S+) (\S+) [^"]*" (\d{3}) (\d+)')
              THEN map_concat(attrs_number, MAP {
                     'status': regexp_extract(body, '^(\S+) \S+ \S+ \[[^\]]+\] "(\S+) (\S+) [^"]*" (\d{3}) (\d+)', 4)::DOUBLE,
                     'bytes': regexp_extract(body, '^(\S+) \S+ \S+ \[[^\]]+\] "(\S+) (\S+) [^"]*" (\d{3}) (\d+)', 5)::DOUBLE})
              ELSE attrs_number END AS attrs_number2
  FROM logs
), j AS (
  SELECT *, coalesce(starts_with(body, '{') AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS is_obj FROM r1
), jb AS (
  SELECT *, CASE WHEN is_obj THEN body ELSE '{}' END AS jb FROM j
), r2 AS (
  SELECT id, ts_ns, severity_text, severity_number, body, resource,
         CASE WHEN is_obj THEN map_concat(attrs_string, map_from_entries(
             [{'key': k, 'value': json_extract_string(jb, '$."' || k || '"')} FOR k IN json_keys(jb) IF json_type(jb, '$."' || k || '"') = 'VARCHAR']))
              ELSE attrs_string END AS attrs_string,
         CASE WHEN is_obj THEN map_concat(attrs_number2, map_from_entries(
             [{'key': k, 'value': json_extract(jb, '$."' || k || '"')::DOUBLE} FOR k IN json_keys(jb) IF json_type(jb, '$."' || k || '"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')]))
              ELSE attrs_number2 END AS attrs_number,
         CASE WHEN is_obj THEN map_concat(attrs_bool, map_from_entries(
             [{'key': k, 'value': json_extract(jb, '$."' || k || '"')::BOOLEAN} FOR k IN json_keys(jb) IF json_type(jb, '$."' || k || '"') = 'BOOLEAN']))
              ELSE attrs_bool END AS attrs_bool
  FROM jb
), r3 AS (
  SELECT id, ts_ns, body, resource, attrs_number, attrs_bool, attrs_string,
         CASE lower(attrs_string['level']) WHEN 'trace' THEN 'TRACE' WHEN 'debug' THEN 'DEBUG' WHEN 'info' THEN 'INFO'
              WHEN 'warn' THEN 'WARN' WHEN 'warning' THEN 'WARN' WHEN 'error' THEN 'ERROR' WHEN 'fatal' THEN 'FATAL' ELSE severity_text END AS severity_text,
         CASE lower(attrs_string['level']) WHEN 'trace' THEN 1 WHEN 'debug' THEN 5 WHEN 'info' THEN 9
              WHEN 'warn' THEN 13 WHEN 'warning' THEN 13 WHEN 'error' THEN 17 WHEN 'fatal' THEN 21 ELSE severity_number END AS severity_number
  FROM r2
), r4 AS (
  SELECT * REPLACE (CASE WHEN map_contains(attrs_string, 'msg')
                         THEN map_concat(map_from_entries(list_filter(map_entries(attrs_string), lambda e: e.key NOT IN ('msg', 'message'))),
                                         MAP {'message': attrs_string['msg']})
                         ELSE attrs_string END AS attrs_string)
  FROM r3
)
SELECT id, ts_ns, severity_text, severity_number, body,
       map_from_entries(list_filter(map_entries(attrs_string), lambda e: e.key <> 'level')) AS attrs_string,
       attrs_number, attrs_bool, resource
FROM r4
