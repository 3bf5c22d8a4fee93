SELECT 'logs' AS signal, count(*) AS total_rows,
       count(*) FILTER (WHERE event_time >= TIMESTAMP '2026-03-14' AND event_time < TIMESTAMP '2026-03-15') AS recent_rows,
       count(DISTINCT resource['service.name']) AS sources FROM logs
UNION ALL
SELECT 'spans', count(*), count(*) FILTER (WHERE event_time >= TIMESTAMP '2026-03-14' AND event_time < TIMESTAMP '2026-03-15'),
       count(DISTINCT service) FROM spans
UNION ALL
SELECT 'metrics', count(*), count(*) FILTER (WHERE ts_ms >= 1773446400000 AND ts_ms < 1773532800000),
       count(DISTINCT fingerprint) FROM metric_points
