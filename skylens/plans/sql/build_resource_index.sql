SELECT 'logs' AS signal, resource_fingerprint, floor(epoch(event_time) / 1800)::BIGINT * 1800 AS bucket_s,
       map_from_entries(list_sort(map_entries(resource))) AS labels, count(*) AS n_rows
FROM logs GROUP BY 1, 2, 3, list_sort(map_entries(resource))
UNION ALL
SELECT 'spans', resource_fingerprint, floor(epoch(event_time) / 1800)::BIGINT * 1800,
       map_from_entries(list_sort(map_entries(resource))), count(*)
FROM spans GROUP BY 1, 2, 3, list_sort(map_entries(resource))
