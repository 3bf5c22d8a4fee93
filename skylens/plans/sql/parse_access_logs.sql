WITH m AS (
  SELECT id, ts_ns, regexp_extract(body, '^(\S+) \S+ (\S+) \[([^\]]+)\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"$',
                                   ['ip', 'user', 't', 'method', 'path', 'proto', 'status', 'bytes', 'ref', 'ua']) AS g
  FROM logs WHERE regexp_full_match(body, '(\S+) \S+ (\S+) \[([^\]]+)\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"')
)
SELECT id, ts_ns, g.ip AS client_ip, g.method AS method, g.path AS path, g.proto AS protocol,
       try_strptime(g.t, '%d/%b/%Y:%H:%M:%S %z') AS request_time,
       g.status::INT AS status, CASE WHEN g.bytes = '-' THEN NULL ELSE g.bytes::BIGINT END AS bytes,
       g.ref AS referer, g.ua AS user_agent
FROM m
