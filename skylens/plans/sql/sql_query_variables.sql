SELECT resource['service.name'] AS service, (ts_ns // 3600000000000) * 3600000 AS ts, count(*) AS errors FROM logs
WHERE ts_ns >= 1772323200000000000 AND ts_ns < 1773532800000000000 AND severity_number >= 17
  AND resource['service.name'] IN ('checkout', 'payment', 'cart')
GROUP BY 1, 2
