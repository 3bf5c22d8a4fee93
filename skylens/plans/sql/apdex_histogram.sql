WITH labels AS (SELECT fingerprint, arg_min(labels, (-ts_ms, metric)) AS labels FROM metric_series GROUP BY fingerprint),
p AS (SELECT l.labels['service_name'] AS service_name, TRY_CAST(l.labels['le'] AS DOUBLE) AS le, sum(m.value) AS v
      FROM metric_points m JOIN labels l USING (fingerprint) WHERE m.metric = 'span_latency_bucket' AND (isfinite(m.value) OR isinf(m.value)) GROUP BY 1, 2),
q AS (SELECT *, coalesce(min(le) FILTER (WHERE le >= 500) OVER (PARTITION BY service_name), 'inf'::DOUBLE) AS s_le,
                coalesce(min(le) FILTER (WHERE le >= 2000) OVER (PARTITION BY service_name), 'inf'::DOUBLE) AS g_le FROM p WHERE le IS NOT NULL)
SELECT service_name, (coalesce(sum(v) FILTER (WHERE le = s_le), 0) + coalesce(sum(v) FILTER (WHERE le = g_le), 0)) / 2.0 / sum(v) FILTER (WHERE le = 'inf'::DOUBLE) AS apdex
FROM q GROUP BY 1 HAVING sum(v) FILTER (WHERE le = 'inf'::DOUBLE) > 0
