WITH r AS (SELECT fingerprint, ts_ms, labels['host_name'] AS host, labels['os_type'] AS os FROM metric_series WHERE labels['host_name'] IS NOT NULL),
o AS (SELECT host, arg_min(os, (-ts_ms, os)) FILTER (WHERE os IS NOT NULL) AS os_type FROM r GROUP BY 1),
s AS (SELECT r.host, max(p.ts_ms) AS last_seen_ms FROM (SELECT DISTINCT host, fingerprint FROM r) r JOIN metric_points p USING (fingerprint) GROUP BY 1)
SELECT o.host AS host_name, o.os_type, s.last_seen_ms, coalesce(s.last_seen_ms >= 1773532200000, false) AS active
FROM o LEFT JOIN s USING (host)
