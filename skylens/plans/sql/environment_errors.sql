WITH l AS (
  SELECT resource AS r, severity_number >= 17 AS bad, 'l' AS kind, ts_ns FROM logs
  UNION ALL SELECT resource, has_error, 's', ts_ns FROM spans)
SELECT r['service.name'] AS service, r['k8s.pod.name'] AS pod, count(*) FILTER (kind = 'l') AS logs, count(*) FILTER (kind = 'l' AND bad) AS error_logs,
       count(*) FILTER (kind = 's') AS calls, count(*) FILTER (kind = 's' AND bad) AS failed_calls
FROM l WHERE ts_ns >= 1772928000000000000 AND ts_ns < 1773532800000000000
  AND contains(lower(coalesce(r['deployment.environment'], '')), 'prod') AND r['k8s.cluster.name'] = 'prod-eu-1'
  AND coalesce(r['k8s.namespace.name'], '') <> 'data' AND r['service.name'] IS NOT NULL AND r['k8s.pod.name'] IS NOT NULL
GROUP BY 1, 2
