WITH pairs AS (
  SELECT 'resource' AS scope, unnest(map_keys(resource)) AS key, unnest(map_values(resource)) AS value FROM logs
  UNION ALL SELECT 'tag', unnest(map_keys(attrs_string)), unnest(map_values(attrs_string)) FROM logs
), counts AS (SELECT scope, key, value, count(*) AS n FROM pairs GROUP BY 1, 2, 3),
keys AS (
  SELECT DISTINCT scope, key,
         CASE WHEN scope = 'resource' AND key IN ('service.name', 'deployment.environment', 'k8s.cluster.name', 'k8s.namespace.name', 'host.name') THEN 0
              WHEN scope = 'resource' THEN 1 ELSE 2 END AS tier,
         list_position(['service.name', 'deployment.environment', 'k8s.cluster.name', 'k8s.namespace.name', 'host.name'], key) AS pos
  FROM counts
), chosen AS (SELECT scope, key, row_number() OVER (ORDER BY tier, CASE WHEN tier = 0 THEN pos ELSE 0 END, key)::INT AS rank FROM keys
              QUALIFY rank <= 10),
ex AS (SELECT scope, key, value, row_number() OVER (PARTITION BY scope, key ORDER BY n DESC, value ASC) AS r FROM counts)
SELECT c.rank, c.scope, c.key, list(e.value ORDER BY e.r) AS examples
FROM chosen c JOIN ex e ON e.scope = c.scope AND e.key = c.key AND e.r <= 3
GROUP BY 1, 2, 3
