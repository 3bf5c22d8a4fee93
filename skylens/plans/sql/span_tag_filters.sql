SELECT 't1' AS filter, count(*) FILTER (WHERE starts_with(name, 'GET ')) AS matches FROM spans
UNION ALL SELECT 't2', count(*) FILTER (WHERE NOT starts_with(name, 'GET ')) FROM spans
UNION ALL SELECT 't3', count(*) FILTER (WHERE starts_with(coalesce(attrs_string['http.route'], ''), '/api/cart')) FROM spans
UNION ALL SELECT 't4', count(*) FILTER (WHERE NOT starts_with(coalesce(attrs_string['http.route'], ''), '/api/cart')) FROM spans
UNION ALL SELECT 't5', count(*) FILTER (WHERE coalesce(attrs_string['peer.service'], '') IN ('payment', 'inventory')) FROM spans
UNION ALL SELECT 't6', count(*) FILTER (WHERE coalesce(attrs_number['http.status_code'], 0) >= 400) FROM spans
