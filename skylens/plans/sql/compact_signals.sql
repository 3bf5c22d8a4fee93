WITH r AS (
  SELECT 'logs' AS signal, id AS a, '' AS b, CAST(event_time AS DATE) AS day FROM logs
  UNION ALL SELECT 'spans', trace_id, span_id, CAST(event_time AS DATE) FROM spans),
k AS (SELECT signal, a, b, min(day) AS day FROM r GROUP BY ALL),
i AS (SELECT signal, day, count(*) AS n FROM r GROUP BY ALL), o AS (SELECT signal, day, count(*) AS n FROM k GROUP BY ALL)
SELECT signal, day, coalesce(i.n, 0) AS rows_in, coalesce(o.n, 0) AS rows_kept, coalesce(i.n, 0) - coalesce(o.n, 0) AS removed FROM i FULL JOIN o USING (signal, day)
