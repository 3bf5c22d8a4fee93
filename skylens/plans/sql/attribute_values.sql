WITH v AS (
  SELECT 'tag' AS scope, 'http.method' AS key, attrs_string['http.method'] AS value FROM logs
  UNION ALL SELECT 'tag', 'code.function', attrs_string['code.function'] FROM logs
  UNION ALL SELECT 'tag', 'thread.name', attrs_string['thread.name'] FROM logs
  UNION ALL SELECT 'resource', 'service.name', resource['service.name'] FROM logs
  UNION ALL SELECT 'resource', 'deployment.environment', resource['deployment.environment'] FROM logs
)
SELECT scope, key, value, count(*) AS rows FROM v WHERE value IS NOT NULL GROUP BY 1, 2, 3
