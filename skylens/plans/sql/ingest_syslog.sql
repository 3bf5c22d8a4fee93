WITH m AS (
  SELECT file_path, line_no, regexp_extract(line, '^([A-Z][a-z]{2}) +(\d{1,2}) (\d{2}:\d{2}:\d{2}) (\S+) docker/([^\[\s]+)\[(\d+)\]: (.*)$',
                                                 ['mon', 'day', 'time', 'host', 'container', 'pid', 'body']) AS g
  FROM raw_lines WHERE ends_with(file_path, '/syslog')
    AND regexp_full_match(line, '([A-Z][a-z]{2}) +(\d{1,2}) (\d{2}:\d{2}:\d{2}) (\S+) docker/([^\[\s]+)\[(\d+)\]: (.*)', 's')
)
SELECT file_path, line_no, try_strptime('2026 ' || g.mon || ' ' || g.day || ' ' || g.time, '%Y %b %d %H:%M:%S') AS ts,
       g.host AS host, g.container AS container, g.pid::INT AS pid, g.body AS body
FROM m WHERE g.container NOT IN ('otel-agent', 'kube-proxy')
