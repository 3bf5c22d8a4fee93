SELECT resource['service.name'] AS service, severity_text, (ts_ns // 21600000000000) * 21600000 AS ts,
       count(*)::DOUBLE AS count, count(*) / 21600.0 AS rate
FROM logs WHERE ts_ns >= 1772323200000000000 AND ts_ns < 1773532800000000000 AND resource['service.name'] IS NOT NULL
GROUP BY 1, 2, 3
