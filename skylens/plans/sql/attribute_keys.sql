WITH k AS (
  SELECT 'logs' AS signal, unnest(map_keys(attrs_string)) AS key, 'tag' AS scope, 'string' AS dtype FROM logs
  UNION ALL SELECT 'logs', unnest(map_keys(attrs_number)), 'tag', 'float64' FROM logs
  UNION ALL SELECT 'logs', unnest(map_keys(attrs_bool)), 'tag', 'bool' FROM logs
  UNION ALL SELECT 'logs', unnest(map_keys(resource)), 'resource', 'string' FROM logs
  UNION ALL SELECT 'spans', unnest(map_keys(attrs_string)), 'tag', 'string' FROM spans
  UNION ALL SELECT 'spans', unnest(map_keys(attrs_number)), 'tag', 'float64' FROM spans
  UNION ALL SELECT 'spans', unnest(map_keys(attrs_bool)), 'tag', 'bool' FROM spans
  UNION ALL SELECT 'spans', unnest(map_keys(resource)), 'resource', 'string' FROM spans
)
SELECT signal, key, scope, dtype, dtype = 'float64' AS aggregatable, count(*) AS rows FROM k GROUP BY 1, 2, 3, 4
