SELECT metric, fingerprint::VARCHAR AS fingerprint, ts_ms AS ts, value FROM metric_points WHERE isfinite(value)
