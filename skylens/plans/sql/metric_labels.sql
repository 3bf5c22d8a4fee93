WITH e AS (SELECT metric, fingerprint, unnest(map_entries(labels)) AS kv FROM metric_series)
SELECT metric, kv.key AS key, kv.value AS value, count(DISTINCT fingerprint) AS n_series FROM e WHERE NOT starts_with(kv.key, '__') GROUP BY 1, 2, 3
