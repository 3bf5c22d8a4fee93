WITH r AS (
  SELECT resource['service.name'] AS service, CASE WHEN ts_ns = 0 THEN observed_ns ELSE ts_ns END AS t,
         trim(regexp_replace(regexp_replace(split_part(body, chr(10), 1), '[^ \t\r\n\v\f]*[0-9][^ \t\r\n\v\f]*', '<*>', 'g'), '[ \t\r\n\v\f]+', ' ', 'g'), ' ') AS pattern
  FROM logs WHERE body IS NOT NULL)
SELECT service, pattern, count(*) AS count, min(t) AS first_ns, max(t) AS last_ns, min(t) >= 1772928000000000000 AS is_new FROM r GROUP BY 1, 2
