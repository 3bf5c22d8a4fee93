SELECT '1' AS query, resource['service.name'] AS service, count(*) AS log_rows, NULL::BIGINT AS span_rows, NULL::BIGINT AS errors FROM logs GROUP BY 2
UNION ALL
SELECT '2', service, NULL, count(*), count(*) FILTER (WHERE status_code = 2) FROM spans GROUP BY 2
