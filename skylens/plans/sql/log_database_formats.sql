WITH p AS (
  SELECT *, resource['service.name'] = 'mongodb' AND json_valid(body) AS m,
         CASE WHEN resource['service.name'] = 'clickhouse' THEN regexp_extract(regexp_replace(body, chr(27) || '\[[0-9;]*m', '', 'g'),
           '^(\d{4}\.\d\d\.\d\d \d\d:\d\d:\d\d\.\d{6}) \[ (\d+) \] \{([^}]*)\} <(\w+)> (?:(\S+):(?: |\z))?((?s:.*))$', ['t', 'thread', 'query', 'level', 'component', 'msg']) END AS c
  FROM server_logs),
j AS (SELECT *, CASE WHEN m THEN json_extract_string(body, ['$.t."$date"', '$.s', '$.c', '$.id', '$.msg']) END AS v FROM p),
f AS (
  SELECT *, CASE WHEN c.t <> '' THEN strptime(c.t, '%Y.%m.%d %H:%M:%S.%f') WHEN m THEN CAST(CAST(v[1] AS TIMESTAMPTZ) AS TIMESTAMP) END AS t,
         CASE WHEN m THEN v[2][1] ELSE c.level END AS level FROM j),
n AS (
  SELECT *, CASE WHEN t IS NULL THEN NULL WHEN level IN ('F', 'Fatal', 'Critical') THEN 21 WHEN level IN ('E', 'Error') THEN 17 WHEN level IN ('W', 'Warning') THEN 13
         WHEN level IN ('I', 'Information', 'Notice') THEN 9 WHEN level IN ('D', 'Debug') THEN 5 ELSE 1 END AS n FROM f)
SELECT id, coalesce(epoch_us(t) * 1000, ts_ns) AS ts_ns,
       CASE n WHEN 21 THEN 'FATAL' WHEN 17 THEN 'ERROR' WHEN 13 THEN 'WARN' WHEN 9 THEN 'INFO' WHEN 5 THEN 'DEBUG' WHEN 1 THEN 'TRACE' ELSE severity_text END AS severity_text,
       coalesce(n, severity_number) AS severity_number, CASE WHEN n IS NULL THEN body WHEN m THEN v[5] ELSE c.msg END AS body,
       CASE WHEN n IS NULL THEN NULL WHEN m THEN v[3] ELSE nullif(c.component, '') END AS component, CASE WHEN m THEN TRY_CAST(v[4] AS BIGINT) END AS log_id,
       CASE WHEN n IS NOT NULL AND NOT m THEN TRY_CAST(c.thread AS BIGINT) END AS thread_id, CASE WHEN n IS NOT NULL AND NOT m THEN nullif(c.query, '') END AS query_id
FROM n
