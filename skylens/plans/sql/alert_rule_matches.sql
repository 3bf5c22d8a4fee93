WITH r AS (SELECT * FROM alert_rules WHERE rule_id IN ('r-01','r-02','r-03','r-04','r-05','r-06','r-07','r-08','r-09','r-10','r-11','r-12')),
s AS (SELECT metric, fingerprint, ts_ms - ts_ms % 300000 AS ts, avg(value) AS v FROM metric_points
      WHERE isfinite(value) OR isinf(value) GROUP BY 1, 2, 3),
j AS (SELECT r.rule_id, r.op, r.match_type, r.target, r.min_points, s.fingerprint, make_timestamp(s.ts * 1000)::DATE AS day, s.ts, s.v,
             CASE r.op WHEN '1' THEN s.v > r.target WHEN '2' THEN s.v < r.target WHEN '3' THEN s.v = r.target WHEN '4' THEN s.v <> r.target
                       WHEN '5' THEN s.v >= r.target WHEN '6' THEN s.v <= r.target WHEN '7' THEN abs(s.v) >= r.target END AS hit
      FROM s JOIN r USING (metric)),
a AS (SELECT rule_id, op, match_type, target, min_points, fingerprint, day, count(*) AS n, bool_or(hit) AS anyh, bool_and(hit) AS allh,
             arg_min(v, ts) FILTER (WHERE hit) AS first_hit, arg_min(v, ts) AS first, arg_max(v, ts) AS last,
             min(v) AS mn, max(v) AS mx, avg(v) AS av, sum(v) AS sm
      FROM j GROUP BY ALL),
e AS (SELECT *, CASE match_type WHEN '3' THEN av WHEN '4' THEN sm WHEN '5' THEN last END AS agg FROM a)
SELECT rule_id, fingerprint, day,
       CASE match_type WHEN '1' THEN first_hit WHEN '2' THEN (CASE op WHEN '1' THEN mn WHEN '2' THEN mx ELSE first END) ELSE agg END AS value
FROM e
WHERE (min_points <= 0 OR n >= min_points)
  AND CASE match_type WHEN '1' THEN anyh WHEN '2' THEN allh
      ELSE CASE op WHEN '1' THEN agg > target WHEN '2' THEN agg < target WHEN '3' THEN agg = target WHEN '4' THEN agg <> target
                   WHEN '5' THEN agg >= target WHEN '6' THEN agg <= target WHEN '7' THEN abs(agg) >= target END END
