WITH k AS (SELECT * FROM spans WHERE kind IN (4, 5) AND attrs_string['messaging.system'] = 'kafka')
SELECT 'messaging.destination.name' AS item, 'attribute' AS kind, count(*) FILTER (WHERE map_contains(attrs_string, 'messaging.destination.name')) = 0 AS missing FROM k
UNION ALL SELECT 'messaging.destination.partition.id', 'attribute', count(*) FILTER (WHERE map_contains(attrs_string, 'messaging.destination.partition.id')) = 0 FROM k
UNION ALL SELECT 'messaging.client_id', 'attribute', count(*) FILTER (WHERE map_contains(attrs_string, 'messaging.client_id')) = 0 FROM k
UNION ALL SELECT 'messaging.message.body.size', 'attribute', count(*) FILTER (WHERE map_contains(attrs_number, 'messaging.message.body.size')) = 0 FROM k
UNION ALL SELECT 'messaging.kafka.consumer.group', 'attribute', count(*) FILTER (WHERE kind = 5 AND map_contains(attrs_string, 'messaging.kafka.consumer.group')) = 0 FROM k
UNION ALL SELECT 'kafka_consumer_group_lag', 'metric', count(*) FILTER (WHERE metric = 'kafka_consumer_group_lag') = 0 FROM metric_points
UNION ALL SELECT 'kafka_producer_byte_rate', 'metric', count(*) FILTER (WHERE metric = 'kafka_producer_byte_rate') = 0 FROM metric_points
UNION ALL SELECT 'kafka_consumer_fetch_latency_avg', 'metric', count(*) FILTER (WHERE metric = 'kafka_consumer_fetch_latency_avg') = 0 FROM metric_points
