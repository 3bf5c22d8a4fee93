SELECT metric, fingerprint, ts_ms, value FROM metric_points
WHERE NOT coalesce(starts_with(metric, 'k8s_volume_inodes'), false) AND coalesce(isfinite(value) OR isinf(value), true)
