WITH d AS (SELECT DISTINCT ON (trace_id, span_id) * FROM spans),
p AS (
  SELECT pr.service AS producer_service, co.service AS consumer_service, pr.trace_id,
         (co.ts_ns - pr.ts_ns + pr.duration_ns) / 1e6 AS delay_ms
  FROM d pr JOIN d co ON co.trace_id = pr.trace_id AND co.parent_span_id = pr.span_id
  WHERE pr.kind = 4 AND co.kind = 5
)
SELECT producer_service, consumer_service, count(*) AS total,
       count(*) FILTER (WHERE delay_ms > 50) AS breaches,
       count(*) FILTER (WHERE delay_ms > 50) * 100.0 / count(*) AS breach_pct,
       list(trace_id ORDER BY delay_ms DESC, trace_id ASC)[1:10] AS worst
FROM p GROUP BY 1, 2
