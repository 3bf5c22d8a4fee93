"""Service-level reports over spans: entry operations, RED metrics, edges.

Latencies are reported in milliseconds (``duration_ns / 1e6``); an error is a
span with ``status_code`` 2. Rates divide by a range length in seconds that
the caller passes, so no report depends on the clock.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylens.functions.fields import attr_str, has_key
from skylens.functions.stats import approx_pct, count_if, exact_percentiles, safe_div
from skylens.functions.timefn import bucket_ms_of_ns, idiv
from skylens.operators.traces import distinct_spans, is_root
from skylens.session import store

# Latency histogram bounds (ms) of derived span metrics; +Inf is implied last.
SPAN_LATENCY_BOUNDS_MS = [0.1, 1, 2, 6, 10, 50, 100, 250, 500, 1000, 1400, 2000, 5000, 10000, 20000, 50000, 60000]


def duration_ms() -> Column:
    return F.col("duration_ns") / F.lit(1e6)


def is_error() -> Column:
    return F.coalesce(F.col("status_code") == 2, F.lit(False))


def with_parent_service(spans: DataFrame) -> DataFrame:
    """Distinct spans with the service of their parent (NULL when absent)."""
    nodes = distinct_spans(spans)
    parents = nodes.select(
        "trace_id",
        F.col("span_id").alias("parent_span_id"),
        F.col("service").alias("parent_service"),
        F.lit(True).alias("parent_found"),
    )
    return nodes.join(parents, ["trace_id", "parent_span_id"], "left")


def top_level_operations(spans: DataFrame) -> DataFrame:
    """(service, name) of spans that enter a service, with last-seen time.

    A span is top-level when it has no parent in its trace or its parent
    belongs to another service.
    """
    linked = with_parent_service(spans)
    top = linked.where(
        is_root()
        | F.col("parent_found").isNull()
        | ~F.col("parent_service").eqNullSafe(F.col("service"))
    )
    return top.groupBy("service", "name").agg(F.max("ts_ns").alias("last_seen_ns"))


def top_level_spans(spans: DataFrame, ops: DataFrame | None = None) -> DataFrame:
    """Every span row whose (service, name) is a top-level operation."""
    if ops is None:
        ops = top_level_operations(spans)
    return spans.join(ops.select("service", "name"), ["service", "name"], "left_semi")


def service_overview(spans: DataFrame, range_s: float, ops: DataFrame | None = None) -> DataFrame:
    """p99 and mean latency, calls, call rate, errors and error % per service."""
    top = top_level_spans(spans, ops)
    sums = {"calls": F.lit(1), "errors": is_error().cast("long"), "_ms": duration_ms()}
    agg = exact_percentiles(top, ["service"], duration_ms(), [0.99], ["p99_ms"], sums)
    return agg.select(
        "service",
        "p99_ms",
        (F.col("_ms") / F.col("calls")).alias("avg_ms"),
        "calls",
        (F.col("calls") / F.lit(float(range_s))).alias("calls_per_s"),
        "errors",
        (F.col("errors") * 100.0 / F.col("calls")).alias("error_pct"),
    )


def top_operations(spans: DataFrame, service: str) -> DataFrame:
    """Latency percentiles, calls and errors per operation of one service, slowest first."""
    src = spans.where(F.col("service") == service)
    sums = {"calls": F.lit(1), "errors": is_error().cast("long")}
    pcts = exact_percentiles(src, ["name"], duration_ms(), [0.5, 0.95, 0.99], ["p50_ms", "p95_ms", "p99_ms"], sums)
    return pcts.select("name", "p50_ms", "p95_ms", "p99_ms", "calls", "errors").orderBy(
        F.col("p99_ms").desc(), F.col("name").asc()
    )


def dependency_graph(spans: DataFrame, range_s: float, store_edges: bool = False) -> DataFrame:
    """Caller -> callee edges: a child span whose parent is in another service.

    With ``store_edges`` the call rows (four narrow columns) are written once
    under the checkpoint folder, so the statistics read them instead of
    repeating the de-duplication and the parent self-join.
    """
    linked = with_parent_service(spans).where(
        F.col("parent_found") & F.col("service").isNotNull() & F.col("parent_service").isNotNull()
        & (F.col("service") != F.col("parent_service"))
    )
    qs = [0.5, 0.75, 0.9, 0.95, 0.99]
    names = [f"p{int(q * 100)}_ms" for q in qs]
    edges = linked.select(F.col("parent_service").alias("caller"), F.col("service").alias("callee"), "duration_ns", "has_error")
    if store_edges:
        edges = store(edges)
    sums = {"calls": F.lit(1), "_err": F.coalesce(F.col("has_error"), F.lit(False)).cast("long")}
    agg = exact_percentiles(edges, ["caller", "callee"], duration_ms(), qs, names, sums)
    return agg.select(
        "caller",
        "callee",
        *names,
        "calls",
        (F.col("calls") / F.lit(float(range_s))).alias("rate"),
        (F.col("_err") * 100.0 / F.col("calls")).alias("error_pct"),
    )


def service_timeseries(spans: DataFrame, step_s: int, kind: int | None = 2) -> DataFrame:
    """Latency percentiles, operations per second and error % per service and bucket."""
    src = spans if kind is None else spans.where(F.col("kind") == kind)
    src = src.withColumn("ts", bucket_ms_of_ns("ts_ns", step_s))
    sums = {"_n": F.lit(1), "_err": is_error().cast("long")}
    agg = exact_percentiles(src, ["service", "ts"], duration_ms(), [0.5, 0.9, 0.99], ["p50_ms", "p90_ms", "p99_ms"], sums)
    return agg.select(
        "service",
        "ts",
        "p50_ms",
        "p90_ms",
        "p99_ms",
        (F.col("_n") / F.lit(float(step_s))).alias("ops_per_s"),
        (F.col("_err") * 100.0 / F.col("_n")).alias("error_pct"),
    )


def apdex_spans(spans: DataFrame, threshold_ms: float, ops: DataFrame | None = None) -> DataFrame:
    """Apdex per service over top-level operations."""
    top = top_level_spans(spans, ops)
    ok = ~is_error()
    d = duration_ms()
    agg = top.groupBy("service").agg(
        count_if(ok & (d <= threshold_ms)).alias("satisfied"),
        count_if(ok & (d > threshold_ms) & (d <= 4 * threshold_ms)).alias("tolerating"),
        F.count(F.lit(1)).alias("total"),
    )
    return agg.select(
        "service",
        ((F.col("satisfied") * 2 + F.col("tolerating")) / 2.0 / F.col("total")).alias("apdex"),
        "satisfied",
        "tolerating",
        "total",
    )


def database_calls(spans: DataFrame, range_s: float) -> DataFrame:
    """Calls, rate and mean duration per service and database system, plus per-service totals."""
    db = spans.where((F.col("kind") == 3) & has_key("attrs_string", "db.system")).select(
        "service", attr_str("db.system").alias("db_system"), duration_ms().alias("_ms")
    )
    # rollup gives the per-system rows and the per-service total in one aggregation.
    agg = db.rollup("service", "db_system").agg(
        F.count(F.lit(1)).alias("calls"), F.avg("_ms").alias("avg_ms"), F.grouping_id().alias("_g")
    )
    return agg.where(F.col("_g") < 3).select(
        "service", "db_system", "calls", (F.col("calls") / F.lit(float(range_s))).alias("rate"), "avg_ms"
    )


def url_host(url: Column) -> Column:
    """Host part of a URL: between '://' and the next '/', ':' or the end."""
    return F.regexp_extract(url, r"://([^/:]*)", 1)


def external_calls(spans: DataFrame, range_s: float) -> DataFrame:
    """Rate, mean duration and error % of outgoing HTTP calls per remote address."""
    peer = attr_str("net.peer.name")
    address = F.when(peer.isNotNull() & (peer != ""), peer).otherwise(url_host(attr_str("http.url")))
    calls = spans.where((F.col("kind") == 3) & has_key("attrs_string", "http.url")).select(
        "service", address.alias("address"), duration_ms().alias("_ms"), is_error().alias("_err")
    )
    agg = calls.groupBy("service", "address").agg(
        F.count(F.lit(1)).alias("calls"), F.avg("_ms").alias("avg_ms"), count_if(F.col("_err")).alias("_e")
    )
    return agg.select(
        "service",
        "address",
        "calls",
        (F.col("calls") / F.lit(float(range_s))).alias("rate"),
        "avg_ms",
        (F.col("_e") * 100.0 / F.col("calls")).alias("error_pct"),
    )


def span_usage(spans: DataFrame, step_s: int) -> DataFrame:
    return spans.groupBy("service", bucket_ms_of_ns("ts_ns", step_s).alias("ts")).agg(F.count(F.lit(1)).alias("count"))


def span_metrics(spans: DataFrame, bounds_ms: Sequence[float] = SPAN_LATENCY_BOUNDS_MS) -> DataFrame:
    """Per-minute delta call counts and cumulative latency histograms."""
    d = duration_ms()
    counts = [F.count_if(d <= F.lit(float(b))).alias(f"_b{i}") for i, b in enumerate(bounds_ms)]
    agg = spans.groupBy(
        (idiv("ts_ns", 60_000_000_000) * F.lit(60_000)).alias("minute_ms"),
        "service",
        F.col("name").alias("operation"),
        "kind",
        "status_code",
    ).agg(F.count(F.lit(1)).alias("calls"), F.sum(d).alias("duration_sum_ms"), *counts)
    buckets = F.array(*[F.col(f"_b{i}") for i in range(len(bounds_ms))], F.col("calls"))
    return agg.select(
        "minute_ms", "service", "operation", "kind", "status_code", "calls", "duration_sum_ms", buckets.alias("bucket_counts")
    )


def span_metrics_as_samples(metrics: DataFrame, bounds_ms: Sequence[float] = SPAN_LATENCY_BOUNDS_MS) -> DataFrame:
    """Span metrics as delta samples: calls, latency sum and one bucket series per bound."""
    labels = {
        "service_name": F.col("service"),
        "operation": F.col("operation"),
        "span_kind": F.col("kind").cast("string"),
        "status_code": F.col("status_code").cast("string"),
    }
    pairs = lambda names: [part for name in names for part in (F.lit(name), labels[name])]
    les = [str(b).rstrip("0").rstrip(".") if "." in str(b) else str(b) for b in bounds_ms] + ["+Inf"]
    sample = lambda metric, value, le=None: F.struct(F.lit(metric).alias("metric"), F.lit(le).cast("string").alias("le"), value.cast("double").alias("value"))
    samples = [
        sample("span_calls_total", F.col("calls")),
        sample("span_latency_sum", F.col("duration_sum_ms")),
        sample("span_latency_count", F.col("calls")),
        *[sample("span_latency_bucket", F.get("bucket_counts", i), le) for i, le in enumerate(les)],
    ]
    has_le = F.col("le").isNotNull()
    # The same number as xxhash64(metric, array_sort(map_entries(labels))), without sorting labels for each sample:
    # nested values hash like a flat list, nulls add nothing, and "le" comes first in order.
    fingerprint = F.xxhash64("metric", F.when(has_le, F.lit("le")), "le", *pairs(sorted(labels)))
    return metrics.select("minute_ms", "service", "operation", "kind", "status_code", F.inline(F.array(*samples))).select(
        "metric",
        F.when(has_le, F.create_map(*pairs(labels), F.lit("le"), F.col("le"))).otherwise(F.create_map(*pairs(labels))).alias("labels"),
        F.col("minute_ms").alias("ts_ms"),
        "value",
        fingerprint.alias("fingerprint"),
        F.lit("Delta").alias("temporality"),
    )


def span_latency_approx(spans: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 / p99 latency per service; rank error about 1/accuracy."""
    agg = spans.groupBy("service").agg(
        approx_pct(duration_ms(), [0.5, 0.99], accuracy).alias("_p"), F.count(F.lit(1)).alias("calls")
    )
    return agg.select("service", F.col("_p")[0].alias("p50_ms"), F.col("_p")[1].alias("p99_ms"), "calls")


def distinct_users_approx(spans: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ``user.id`` per service and day (HyperLogLog++)."""
    users = spans.where(has_key("attrs_string", "user.id"))
    return users.groupBy("service", F.to_date("event_time").alias("date")).agg(
        F.approx_count_distinct(attr_str("user.id"), rsd).alias("users"), F.count(F.lit(1)).alias("rows")
    )


def error_percentage(errors: Column, total: Column) -> Column:
    return safe_div(errors * 100, total)
