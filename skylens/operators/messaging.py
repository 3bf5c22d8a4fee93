"""Messaging-queue analytics over producer (kind 4) and consumer (kind 5) spans.

Latency is in milliseconds, throughput is rows per second of the report
range and error % counts spans with status code 2.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylens.functions.fields import attr_num, attr_str, has_key
from skylens.functions.stats import count_if, exact_percentiles
from skylens.operators.metrics import samples, series_labels
from skylens.operators.traces import distinct_spans

PRODUCER = 4
CONSUMER = 5

# Attribute keys of the messaging conventions.
TOPIC = "messaging.destination.name"
PARTITION = "messaging.destination.partition.id"
GROUP = "messaging.kafka.consumer.group"
CLIENT = "messaging.client_id"
BODY_SIZE = "messaging.message.body.size"


def queue_spans(spans: DataFrame, systems: Sequence[str] = ("kafka",), kinds: Sequence[int] = (PRODUCER, CONSUMER)) -> DataFrame:
    """Messaging spans of the given systems (exact match) with convention columns."""
    src = spans.where(F.col("kind").isin(*kinds) & attr_str("messaging.system").isin(*systems))
    return src.select(
        "*",
        attr_str("messaging.system").alias("system"),
        attr_str(TOPIC).alias("topic"),
        attr_str(PARTITION).alias("partition"),
        attr_str(GROUP).alias("grp"),
        attr_str(CLIENT).alias("client"),
        attr_num(BODY_SIZE).alias("msg_size"),
        (F.col("duration_ns") / F.lit(1e6)).alias("_ms"),
    )


def _error() -> Column:
    return F.coalesce(F.col("status_code") == 2, F.lit(False))


def queue_stats(
    df: DataFrame,
    keys: Sequence[str],
    range_s: float,
    quantile: float | None = None,
    extra: Sequence[Column] = (),
    extra_sums: dict[str, Column] | None = None,
) -> DataFrame:
    """Throughput, error % (and a latency percentile) per group; rows lacking a key are left out.

    ``extra`` are aggregate columns (used without a percentile); ``extra_sums``
    are per-group sums computed in the same pass as the percentile.
    """
    extra_sums = dict(extra_sums or {})
    src = df
    for k in keys:
        src = src.where(F.col(k).isNotNull())
    if quantile is None:
        aggs = [F.count(F.lit(1)).alias("_n"), count_if(_error()).alias("_e"), F.avg("_ms").alias("avg_ms"), *extra]
        out = src.groupBy(*keys).agg(*aggs)
    else:
        sums = {"_n": F.lit(1), "_e": _error().cast("long"), "_ms_sum": F.col("_ms"), **extra_sums}
        out = exact_percentiles(src, keys, F.col("_ms"), [quantile], ["_p"], sums)
        out = out.withColumn("avg_ms", F.col("_ms_sum") / F.col("_n"))
    out = out.withColumns(
        {
            "throughput": F.col("_n") / F.lit(float(range_s)),
            "error_pct": F.col("_e") * 100.0 / F.col("_n"),
        }
    )
    if quantile is not None:
        out = out.withColumnRenamed("_p", f"p{int(round(quantile * 100))}_ms")
    return out


def queue_overview(spans: DataFrame, range_s: float) -> DataFrame:
    src = queue_spans(spans, ("kafka", "celery"))
    dest = F.when(has_key("attrs_string", TOPIC), attr_str(TOPIC)).otherwise(attr_str("messaging.destination"))
    src = src.withColumns(
        {"destination": dest, "kind_name": F.when(F.col("kind") == PRODUCER, F.lit("producer")).otherwise(F.lit("consumer"))}
    )
    out = queue_stats(src, ["service", "name", "system", "destination", "kind_name"], range_s, 0.95)
    return out.select("service", "name", "system", "destination", "kind_name", "throughput", "error_pct", "p95_ms")


def metric_mean_by_labels(points: DataFrame, series: DataFrame, metric: str, label_keys: Sequence[str]) -> DataFrame:
    """Mean of a metric's non-NaN samples per label combination (newest registration)."""
    smp = samples(points, metric)
    per_fp = smp.groupBy("fingerprint").agg(F.sum("value").alias("_s"), F.count("value").alias("_c"))
    labelled = per_fp.join(series_labels(series, label_keys), "fingerprint")
    return labelled.groupBy(*label_keys).agg((F.sum("_s") / F.sum("_c")).alias("value"))


def consumer_lag(points: DataFrame, series: DataFrame) -> DataFrame:
    """Maximum lag over time per series, averaged over the series of each group, topic and partition."""
    smp = samples(points, "kafka_consumer_group_lag")
    per_fp = smp.groupBy("fingerprint").agg(F.max("value").alias("m"))
    labelled = per_fp.join(series_labels(series, ["group", "topic", "partition"]), "fingerprint")
    return labelled.groupBy(F.col("group").alias("consumer_group"), "topic", "partition").agg(
        F.avg("m").alias("lag"), F.count(F.lit(1)).alias("n_series")
    )


# Coverage items: (item, kind, where it is checked).
COVERAGE_ATTRIBUTES = [
    (TOPIC, "attrs_string", False),
    (PARTITION, "attrs_string", False),
    (CLIENT, "attrs_string", False),
    (BODY_SIZE, "attrs_number", False),
    (GROUP, "attrs_string", True),
]
COVERAGE_METRICS = ["kafka_consumer_group_lag", "kafka_producer_byte_rate", "kafka_consumer_fetch_latency_avg"]


def messaging_coverage(spans: DataFrame, points: DataFrame) -> DataFrame:
    """Flag required attributes and metrics that no qualifying row supplies."""
    src = queue_spans(spans, ("kafka",))
    attr_aggs = []
    for key, map_col, consumer_only in COVERAGE_ATTRIBUTES:
        cond = F.map_contains_key(F.col(map_col), F.lit(key))
        if consumer_only:
            cond = cond & (F.col("kind") == CONSUMER)
        attr_aggs.append(F.count_if(cond).alias(key))
    a = src.agg(*attr_aggs)
    m = points.where(F.col("metric").isin(*COVERAGE_METRICS)).agg(
        *[F.count_if(F.col("metric") == name).alias(name) for name in COVERAGE_METRICS]
    )
    a_stack = ", ".join(f"'{k}', 'attribute', `{k}`" for k, _, _ in COVERAGE_ATTRIBUTES)
    m_stack = ", ".join(f"'{k}', 'metric', `{k}`" for k in COVERAGE_METRICS)
    a_long = a.selectExpr(f"stack({len(COVERAGE_ATTRIBUTES)}, {a_stack}) as (item, kind, n)")
    m_long = m.selectExpr(f"stack({len(COVERAGE_METRICS)}, {m_stack}) as (item, kind, n)")
    return a_long.unionByName(m_long).select("item", "kind", (F.col("n") == 0).alias("missing"))


def producer_consumer_breaches(spans: DataFrame, threshold_ms: float, worst_n: int = 10) -> DataFrame:
    """Producer-to-consumer delay per service pair: totals, breaches and the worst traces."""
    nodes = distinct_spans(spans.where(F.col("kind").isin(PRODUCER, CONSUMER)))
    prod = nodes.where(F.col("kind") == PRODUCER).select(
        "trace_id", F.col("span_id").alias("parent_span_id"), F.col("service").alias("producer_service"),
        F.col("ts_ns").alias("_pts"), F.col("duration_ns").alias("_pdur"),
    )
    cons = nodes.where(F.col("kind") == CONSUMER).select(
        "trace_id", "parent_span_id", F.col("service").alias("consumer_service"), F.col("ts_ns").alias("_cts")
    )
    pairs = prod.join(cons, ["trace_id", "parent_span_id"])
    pairs = pairs.withColumn("delay_ms", (F.col("_cts") - F.col("_pts") + F.col("_pdur")) / F.lit(1e6))
    keys = ["producer_service", "consumer_service"]
    totals = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("delay_ms") > threshold_ms).alias("breaches")
    )
    w = Window.partitionBy(*keys).orderBy(F.col("delay_ms").desc(), F.col("trace_id").asc())
    # row_number <= n lets Spark keep only the top n per pair before the shuffle.
    worst = pairs.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= worst_n)
    worst = worst.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_r", "trace_id"))), lambda x: x["trace_id"]).alias("worst")
    )
    return totals.join(worst, keys).select(
        *keys, "total", "breaches", (F.col("breaches") * 100.0 / F.col("total")).alias("breach_pct"), "worst"
    )
