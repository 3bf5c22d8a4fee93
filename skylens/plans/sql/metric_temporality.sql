WITH a AS (
  SELECT metric,
         count(*) FILTER (WHERE temporality = 'Delta') AS delta_rows,
         count(*) FILTER (WHERE temporality = 'Cumulative') AS cumulative_rows,
         count(*) FILTER (WHERE temporality NOT IN ('Delta', 'Cumulative')) AS other_rows
  FROM metric_series GROUP BY metric
)
SELECT metric,
       CASE WHEN delta_rows > 0 THEN 'Delta' WHEN cumulative_rows > 0 THEN 'Cumulative' ELSE 'Unspecified' END AS temporality,
       (delta_rows > 0)::INT + (cumulative_rows > 0)::INT + (other_rows > 0)::INT > 1 AS conflicting,
       delta_rows, cumulative_rows, other_rows
FROM a
