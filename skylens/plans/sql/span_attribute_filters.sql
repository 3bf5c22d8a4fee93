SELECT 'f1' AS filter, count(*) FILTER (WHERE coalesce(attrs_string['http.route'], '') IN ('/api/cart/{id}', '/api/checkout')) AS matches FROM spans
UNION ALL SELECT 'f2', count(*) FILTER (WHERE coalesce(attrs_string['db.statement'], '') ILIKE '%orders%') FROM spans
UNION ALL SELECT 'f3', count(*) FILTER (WHERE regexp_matches(name, '^(GET|POST) /api/(cart|pay)')) FROM spans
UNION ALL SELECT 'f4', count(*) FILTER (WHERE map_contains(attrs_string, 'peer.service')) FROM spans
UNION ALL SELECT 'f5', count(*) FILTER (WHERE NOT map_contains(attrs_string, 'peer.service')) FROM spans
UNION ALL SELECT 'f6', count(*) FILTER (WHERE coalesce(attrs_number['http.status_code'], 0) NOT IN (200)) FROM spans
UNION ALL SELECT 'f7', count(*) FILTER (WHERE coalesce(attrs_string['messaging.system'], '') <> 'kafka') FROM spans
UNION ALL SELECT 'f8', count(*) FILTER (WHERE NOT (coalesce(attrs_string['db.statement'], '') ILIKE '%orders%')) FROM spans
