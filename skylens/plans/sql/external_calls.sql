WITH c AS (
  SELECT service,
         CASE WHEN coalesce(attrs_string['net.peer.name'], '') <> '' THEN attrs_string['net.peer.name']
              ELSE regexp_extract(attrs_string['http.url'], '://([^/:]*)', 1) END AS address,
         duration_ns / 1e6 AS ms, status_code
  FROM spans WHERE kind = 3 AND map_contains(attrs_string, 'http.url'))
SELECT service, address, count(*) AS calls, count(*) / 1209600.0 AS rate, avg(ms) AS avg_ms,
       count(*) FILTER (WHERE status_code = 2) * 100.0 / count(*) AS error_pct
FROM c GROUP BY 1, 2
