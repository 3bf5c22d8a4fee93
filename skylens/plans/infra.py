"""Ready-made infrastructure, messaging and workflow reports over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylens.functions.timefn import epoch_ms
from skylens.operators import infra as inf
from skylens.operators import messaging as mq
from skylens.operators import workflows as wf
from skylens.sources import tables

RANGE_S = (epoch_ms("2026-03-15") - epoch_ms("2026-03-01")) // 1000
NOW = "2026-03-15"
SINCE = "2026-03-08"


def _pts(spark: SparkSession, base: str) -> DataFrame:
    return tables.metric_points(spark, base)


def _ser(spark: SparkSession, base: str) -> DataFrame:
    return tables.metric_series(spark, base)


def infra_hosts(spark: SparkSession, base: str) -> DataFrame:
    return inf.hosts(_pts(spark, base), _ser(spark, base))


def infra_processes(spark: SparkSession, base: str) -> DataFrame:
    return inf.processes(_pts(spark, base), _ser(spark, base))


def infra_pods(spark: SparkSession, base: str) -> DataFrame:
    return inf.pods(_pts(spark, base), _ser(spark, base))


def infra_nodes(spark: SparkSession, base: str) -> DataFrame:
    return inf.nodes(_pts(spark, base), _ser(spark, base))


def infra_namespaces(spark: SparkSession, base: str) -> DataFrame:
    return inf.namespaces(_pts(spark, base), _ser(spark, base))


def infra_clusters(spark: SparkSession, base: str) -> DataFrame:
    return inf.clusters(_pts(spark, base), _ser(spark, base))


def infra_deployments(spark: SparkSession, base: str) -> DataFrame:
    return inf.workloads(_pts(spark, base), _ser(spark, base), "deployment")


def infra_daemonsets(spark: SparkSession, base: str) -> DataFrame:
    return inf.workloads(_pts(spark, base), _ser(spark, base), "daemonset")


def infra_statefulsets(spark: SparkSession, base: str) -> DataFrame:
    return inf.workloads(_pts(spark, base), _ser(spark, base), "statefulset")


def infra_jobs(spark: SparkSession, base: str) -> DataFrame:
    return inf.workloads(_pts(spark, base), _ser(spark, base), "job")


def infra_volumes(spark: SparkSession, base: str) -> DataFrame:
    return inf.volumes(_pts(spark, base), _ser(spark, base))


def infra_activity(spark: SparkSession, base: str) -> DataFrame:
    return inf.host_activity(_pts(spark, base), _ser(spark, base), epoch_ms(NOW))


def queue_overview(spark: SparkSession, base: str) -> DataFrame:
    return mq.queue_overview(tables.spans(spark, base), RANGE_S)


def _kafka(spark: SparkSession, base: str, kind: int) -> DataFrame:
    return mq.queue_spans(tables.spans(spark, base), ("kafka",), (kind,))


def partition_latency(spark: SparkSession, base: str) -> DataFrame:
    out = mq.queue_stats(_kafka(spark, base, mq.PRODUCER), ["topic", "partition"], RANGE_S, 0.99)
    return out.select("topic", "partition", "p99_ms", "throughput")


def partition_producers(spark: SparkSession, base: str) -> DataFrame:
    out = mq.queue_stats(_kafka(spark, base, mq.PRODUCER), ["topic", "partition", "service"], RANGE_S, 0.99)
    return out.select("topic", "partition", "service", "p99_ms", "error_pct", "throughput")


def partition_consumers(spark: SparkSession, base: str) -> DataFrame:
    sums = {"_size_sum": F.col("msg_size"), "_size_n": F.col("msg_size").isNotNull().cast("long")}
    out = mq.queue_stats(_kafka(spark, base, mq.CONSUMER), ["topic", "partition", "grp", "service"], RANGE_S, 0.99, extra_sums=sums)
    avg_size = F.try_divide(F.col("_size_sum"), F.col("_size_n"))
    return out.select("topic", "partition", "grp", "service", "p99_ms", "error_pct", "throughput", avg_size.alias("avg_msg_size"))


def producer_throughput(spark: SparkSession, base: str) -> DataFrame:
    """Producer throughput per topic and service with the mean producer byte rate."""
    out = mq.queue_stats(_kafka(spark, base, mq.PRODUCER), ["topic", "service"], RANGE_S, 0.99)
    rate = mq.metric_mean_by_labels(_pts(spark, base), _ser(spark, base), "kafka_producer_byte_rate", ["topic", "service_name"])
    rate = rate.select("topic", F.col("service_name").alias("service"), F.col("value").alias("byte_rate"))
    return out.join(rate, ["topic", "service"], "left").select("topic", "service", "throughput", "error_pct", "p99_ms", "byte_rate")


def producer_throughput_detail(spark: SparkSession, base: str) -> DataFrame:
    out = mq.queue_stats(_kafka(spark, base, mq.PRODUCER), ["topic", "service", "partition"], RANGE_S, 0.99)
    return out.select("topic", "service", "partition", "throughput", "error_pct", "p99_ms")


def consumer_throughput(spark: SparkSession, base: str) -> DataFrame:
    out = mq.queue_stats(
        _kafka(spark, base, mq.CONSUMER), ["topic", "service"], RANGE_S, extra=[F.sum("msg_size").alias("_bytes")]
    )
    return out.select(
        "topic",
        "service",
        "throughput",
        "error_pct",
        "avg_ms",
        F.col("throughput").alias("msg_rate"),
        (F.coalesce(F.col("_bytes"), F.lit(0.0)) / F.lit(float(RANGE_S))).alias("byte_rate"),
    )


def consumer_throughput_detail(spark: SparkSession, base: str) -> DataFrame:
    out = mq.queue_stats(_kafka(spark, base, mq.CONSUMER), ["topic", "service", "partition"], RANGE_S)
    return out.select("topic", "service", "partition", "throughput", "error_pct", "avg_ms")


def consumer_fetch_latency(spark: SparkSession, base: str) -> DataFrame:
    """Consumer throughput per client and service with the client's mean fetch latency."""
    out = mq.queue_stats(_kafka(spark, base, mq.CONSUMER), ["client", "service"], RANGE_S)
    lat = mq.metric_mean_by_labels(_pts(spark, base), _ser(spark, base), "kafka_consumer_fetch_latency_avg", ["client_id"])
    lat = lat.select(F.col("client_id").alias("client"), F.col("value").alias("fetch_latency_ms"))
    return out.join(lat, "client", "left").select("client", "service", "throughput", "fetch_latency_ms")


def consumer_lag(spark: SparkSession, base: str) -> DataFrame:
    return mq.consumer_lag(_pts(spark, base), _ser(spark, base))


def messaging_coverage(spark: SparkSession, base: str) -> DataFrame:
    return mq.messaging_coverage(tables.spans(spark, base), _pts(spark, base))


def producer_consumer_breaches(spark: SparkSession, base: str) -> DataFrame:
    return mq.producer_consumer_breaches(tables.spans(spark, base), 50.0, 10)


def workflow_failure_rate(spark: SparkSession, base: str) -> DataFrame:
    return wf.workflow_failure_rate(tables.spans(spark, base), epoch_ms(SINCE))


def task_failure_rate(spark: SparkSession, base: str) -> DataFrame:
    return wf.task_failure_rate(tables.spans(spark, base), epoch_ms(SINCE))


def workflow_runs(spark: SparkSession, base: str) -> DataFrame:
    return wf.workflow_runs(tables.spans(spark, base), epoch_ms(SINCE))


def task_runs(spark: SparkSession, base: str) -> DataFrame:
    return wf.task_runs(tables.spans(spark, base), epoch_ms(SINCE))


def consumer_group_latency(spark: SparkSession, base: str) -> DataFrame:
    """p99 latency, error % and throughput per topic, partition, consumer group and consuming service."""
    out = mq.queue_stats(_kafka(spark, base, mq.CONSUMER), ["topic", "partition", "grp", "service"], RANGE_S, 0.99)
    return out.select("topic", "partition", "grp", "service", "p99_ms", "error_pct", "throughput")
