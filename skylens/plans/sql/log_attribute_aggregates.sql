SELECT resource['service.name'] AS service,
       count(*) FILTER (WHERE map_contains(attrs_number, 'retry.count')) AS rows_with_retry,
       sum(attrs_number['retry.count']) AS sum_retry,
       avg(attrs_number['retry.count']) AS avg_retry,
       max(attrs_number['retry.count']) AS max_retry,
       quantile_cont(attrs_number['retry.count'], 0.9) AS p90_retry,
       count(DISTINCT attrs_string['thread.name']) AS distinct_threads
FROM logs WHERE resource['service.name'] IS NOT NULL GROUP BY 1
