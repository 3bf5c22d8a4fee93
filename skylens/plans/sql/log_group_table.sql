SELECT resource['service.name'] AS service, attrs_string['http.method'] AS method,
       count(*)::DOUBLE AS count, count(*) / 60.0 AS rate_per_min
FROM logs WHERE resource['service.name'] IS NOT NULL AND map_contains(attrs_string, 'http.method')
GROUP BY 1, 2
