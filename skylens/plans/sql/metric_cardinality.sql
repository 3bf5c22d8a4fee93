WITH s AS (SELECT DISTINCT metric, list_sort(map_entries(labels)) AS l FROM metric_series),
k AS (SELECT DISTINCT metric, unnest(list_transform(l, lambda x: x.key)) AS label FROM s),
n AS (SELECT metric, count(*) AS n FROM metric_points GROUP BY 1)
SELECT k.metric, k.label, count(DISTINCT s.l) AS series,
       count(DISTINCT list_filter(s.l, lambda x: x.key = k.label)[1].value) AS label_values,
       count(DISTINCT list_filter(s.l, lambda x: x.key <> k.label)) AS series_without, coalesce(any_value(n.n), 0) AS samples
FROM k JOIN s USING (metric) LEFT JOIN n ON n.metric = k.metric WHERE NOT starts_with(k.label, '__') GROUP BY 1, 2
