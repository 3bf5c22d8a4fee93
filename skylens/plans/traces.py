"""Ready-made trace, service and exception reports over a folder of tables.

Each function takes ``(spark, base)`` where ``base`` is the folder that holds
the signal tables, and returns a lazy DataFrame. Parameters that a dashboard
would supply (service names, thresholds, ranges) are fixed here to the
defaults of the standard views; the operators in ``skylens.operators`` take
them as arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylens.functions.fields import contains_ci, map_filter_item
from skylens.functions.timefn import DAY_S, SIX_HOURS_S, epoch_ms, ns_to_timestamp
from skylens.operators import exceptions as exc
from skylens.operators import hotspots, patterns
from skylens.operators import services as svc
from skylens.operators import traces as tr
from skylens.operators.incidents import compare_periods
from skylens.session import scratch_dir, store
from skylens.sources import tables
from skylens.sources.stored import in_range, publish

# The standard reporting range: 14 days of data, 2026-03-01 to 2026-03-15 UTC.
RANGE_START = "2026-03-01"
RANGE_END = "2026-03-15"
RANGE_S = (epoch_ms(RANGE_END) - epoch_ms(RANGE_START)) // 1000
NOW = "2026-03-15"

# Rows of span metrics that one task turns into samples and writes.
METRICS_PER_TASK = 25_000


def trace_summary(spark: SparkSession, base: str) -> DataFrame:
    return tr.trace_summary(tables.spans(spark, base))


def trace_list(spark: SparkSession, base: str) -> DataFrame:
    """Longest server-kind, error-free root per trace; the 100 longest traces."""
    root_filter = (F.col("kind") == 2) & (F.col("has_error") == F.lit(False))
    return tr.trace_list(tables.spans(spark, base), root_filter=root_filter, limit=100)


def trace_detail(spark: SparkSession, base: str) -> DataFrame:
    """All spans of traces that contain an error, attributes merged."""
    spans = tables.spans(spark, base)
    return tr.trace_detail(spans, tr.error_traces(spans))


def trace_tree(spark: SparkSession, base: str) -> DataFrame:
    return tr.trace_tree(tables.spans(spark, base))


def trace_neighbourhood(spark: SparkSession, base: str) -> DataFrame:
    """Neighbourhood of every error span: 5 levels up and down, 500 spans each."""
    spans = tables.spans(spark, base)
    targets = spans.where(F.col("has_error")).select("trace_id", "span_id")
    return tr.trace_neighbourhood(spans, targets, levels_up=5, levels_down=5, budget=500)


def trace_logs(spark: SparkSession, base: str) -> DataFrame:
    return tr.trace_logs(tables.spans(spark, base), tables.logs(spark, base))


def tail_sample(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Keep error traces, traces with a span over 2 s, and 10% of the rest; writes the spans of kept traces."""
    spans, out = tables.spans(spark, base), out or scratch_dir(spark, "tables")
    decisions = publish(tr.tail_sample(spans, latency_ns=2_000_000_000, percent=10.0), "trace_decisions", out)
    publish(tr.kept_spans(spans, decisions), "sampled_spans", out)
    return decisions


def service_list(spark: SparkSession, base: str) -> DataFrame:
    """Services with spans in the last day before ``NOW``."""
    now_ms = epoch_ms(NOW)
    spans = tables.spans(spark, base)
    recent = in_range(spans, "event_time", now_ms - DAY_S * 1000, now_ms)
    return recent.where(F.col("service").isNotNull()).select("service").distinct()


def top_level_operations(spark: SparkSession, base: str) -> DataFrame:
    return svc.top_level_operations(tables.spans(spark, base))


def _entry_operations(spark: SparkSession, spans: DataFrame) -> DataFrame:
    """Entry operations, computed once and stored under the checkpoint folder.

    The table is small (one row per service and operation) but costs a self-join
    of all spans; storing it lets every later step read it instead.
    """
    return store(svc.top_level_operations(spans).select("service", "name"))


def service_overview(spark: SparkSession, base: str) -> DataFrame:
    spans = tables.spans(spark, base)
    return svc.service_overview(spans, RANGE_S, _entry_operations(spark, spans))


def top_operations(spark: SparkSession, base: str) -> DataFrame:
    return svc.top_operations(tables.spans(spark, base), "checkout")


def dependency_graph(spark: SparkSession, base: str) -> DataFrame:
    return svc.dependency_graph(tables.spans(spark, base), RANGE_S, store_edges=True)


def service_timeseries(spark: SparkSession, base: str) -> DataFrame:
    """p50/p90/p99, ops/s and error % of server spans per service every 6 hours."""
    return svc.service_timeseries(tables.spans(spark, base), SIX_HOURS_S, kind=2)


def apdex_spans(spark: SparkSession, base: str) -> DataFrame:
    spans = tables.spans(spark, base)
    return svc.apdex_spans(spans, 500.0, _entry_operations(spark, spans))


def database_calls(spark: SparkSession, base: str) -> DataFrame:
    return svc.database_calls(tables.spans(spark, base), RANGE_S)


def external_calls(spark: SparkSession, base: str) -> DataFrame:
    return svc.external_calls(tables.spans(spark, base), RANGE_S)


def span_usage(spark: SparkSession, base: str) -> DataFrame:
    return svc.span_usage(tables.spans(spark, base), SIX_HOURS_S)


def span_metrics(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Per-minute calls and latency histograms, also written as delta samples."""
    out = out or scratch_dir(spark, "tables")
    found = publish(svc.span_metrics(tables.spans(spark, base)), "span_metrics", out, day=F.to_date(F.timestamp_millis("minute_ms")))
    # A row becomes 21 samples, which their writer sorts by day in memory: rows are dealt out before that, few to each task.
    few = found.repartitionByRange(found.count() // METRICS_PER_TASK + 1, "minute_ms", "service", "operation", "kind", "status_code")
    publish(svc.span_metrics_as_samples(few), "metric_points", out, "span-metrics", day=F.to_date(F.timestamp_millis("ts_ms")), balance=False)
    return found


def span_latency_approx(spark: SparkSession, base: str) -> DataFrame:
    return svc.span_latency_approx(tables.spans(spark, base))


def distinct_users_approx(spark: SparkSession, base: str) -> DataFrame:
    return svc.distinct_users_approx(tables.spans(spark, base))


def extract_exceptions(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes the table of exceptions: one row for each exception event of a span."""
    found = exc.extract_exceptions(tables.spans(spark, base))
    return publish(found, "exceptions", out, day=F.to_date(ns_to_timestamp("ts_ns")))


EXCEPTION_COLUMNS = ["error_id", "group_id", "ts_ns", "trace_id", "span_id", "service", "type", "message", "stacktrace", "escaped"]


def exception_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups whose service mentions 'pay' or whose type mentions 'timeout'."""
    found = exc.extract_exceptions(tables.spans(spark, base))
    where = F.coalesce(contains_ci(F.col("service"), "pay"), F.lit(False)) | F.coalesce(
        contains_ci(F.col("type"), "timeout"), F.lit(False)
    )
    return exc.exception_groups(found, where)


def exception_latest(spark: SparkSession, base: str) -> DataFrame:
    return exc.exception_latest(exc.extract_exceptions(tables.spans(spark, base)))


def exception_lookup(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Opens the newest exception of the most frequent group, by group and time and again by its error id."""
    found = extract_exceptions(spark, base, out)
    group = ["service", "type", "message"]
    newest = F.max(F.struct("ts_ns", "group_id")).alias("newest")
    top = found.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), newest).orderBy(F.desc("n"), *group).select("newest.*").first()
    if top is None:
        return found.select(F.lit("group_time").alias("lookup"), *EXCEPTION_COLUMNS)
    by_time = exc.exception_lookup(found, group_id=top["group_id"], ts_ns=top["ts_ns"])
    by_id = exc.exception_lookup(found, error_id=by_time.first()["error_id"])
    return by_time.select(F.lit("group_time").alias("lookup"), *EXCEPTION_COLUMNS).unionByName(by_id.select(F.lit("error_id").alias("lookup"), *EXCEPTION_COLUMNS))


def exception_neighbours(spark: SparkSession, base: str) -> DataFrame:
    return exc.exception_neighbours(exc.extract_exceptions(tables.spans(spark, base)))


def span_list(spark: SparkSession, base: str) -> DataFrame:
    """First page of failing checkout GET server spans, newest first."""
    spans = tables.spans(spark, base)
    where = (
        (F.col("service") == "checkout")
        & (F.col("kind") == 2)
        & F.col("name").startswith("GET ")
        & map_filter_item("attrs_number", "http.status_code", ">=", 500.0, dtype="float64", missing="default")
        & map_filter_item("attrs_string", "user.id", "!=", "u-1", missing="default")
    )
    return (
        spans.where(where)
        .select("ts_ns", "span_id", "trace_id", "name", "duration_ns")
        .orderBy(F.col("ts_ns").desc(), F.col("span_id").desc())
        .limit(100)
    )


# The span filter set evaluated by ``span_attribute_filters``.
SPAN_FILTERS = [
    ("f1", "attrs_string", "http.route", "in", ["/api/cart/{id}", "/api/checkout"], "string"),
    ("f2", "attrs_string", "db.statement", "ilike", "%orders%", "string"),
    ("f3", None, "name", "regex", r"^(GET|POST) /api/(cart|pay)", "string"),
    ("f4", "attrs_string", "peer.service", "exists", None, "string"),
    ("f5", "attrs_string", "peer.service", "nexists", None, "string"),
    ("f6", "attrs_number", "http.status_code", "nin", [200.0], "float64"),
    ("f7", "attrs_string", "messaging.system", "!=", "kafka", "string"),
    ("f8", "attrs_string", "db.statement", "nilike", "%orders%", "string"),
]


def span_attribute_filters(spark: SparkSession, base: str) -> DataFrame:
    """Matches per span filter operator, with span rules for case and missing keys."""
    spans = tables.spans(spark, base)
    counts = []
    for name, map_col, key, op, literal, dtype in SPAN_FILTERS:
        if map_col is None:
            pred = F.coalesce(F.col(key).rlike(literal), F.lit(False))
        else:
            pred = map_filter_item(map_col, key, op, literal, dtype=dtype, missing="default")
        counts.append(F.count_if(pred).alias(name))
    wide = spans.agg(*counts)
    stack = ", ".join(f"'{n}', {n}" for n, *_ in SPAN_FILTERS)
    return wide.selectExpr(f"stack({len(SPAN_FILTERS)}, {stack}) as (filter, matches)")



def exception_group_count(spark: SparkSession, base: str) -> DataFrame:
    """Number of exception groups whose service mentions 'pay' or whose type mentions 'timeout' (a paging total)."""
    found = exc.extract_exceptions(tables.spans(spark, base))
    where = F.coalesce(contains_ci(F.col("service"), "pay"), F.lit(False)) | F.coalesce(
        contains_ci(F.col("type"), "timeout"), F.lit(False)
    )
    return exc.exception_group_count(found, where)


# The older span tag filter set: starts-with and its negation besides the usual operators.
SPAN_TAG_FILTERS = [
    ("t1", None, "name", "startswith", "GET ", "string"),
    ("t2", None, "name", "nstartswith", "GET ", "string"),
    ("t3", "attrs_string", "http.route", "startswith", "/api/cart", "string"),
    ("t4", "attrs_string", "http.route", "nstartswith", "/api/cart", "string"),
    ("t5", "attrs_string", "peer.service", "in", ["payment", "inventory"], "string"),
    ("t6", "attrs_number", "http.status_code", ">=", 400.0, "float64"),
]


def span_tag_filters(spark: SparkSession, base: str) -> DataFrame:
    """Spans matched by each filter of the older tag filter set (a missing attribute compares as '' or 0)."""
    from skylens.functions.fields import compare

    spans = tables.spans(spark, base)
    counts = []
    for name, map_col, key, op, literal, dtype in SPAN_TAG_FILTERS:
        if map_col is None:
            pred = F.coalesce(compare(F.col(key), op, literal), F.lit(False))
        else:
            pred = map_filter_item(map_col, key, op, literal, dtype=dtype, missing="default")
        counts.append(F.count_if(pred).alias(name))
    stack = ", ".join(f"'{n}', {n}" for n, *_ in SPAN_TAG_FILTERS)
    return spans.agg(*counts).selectExpr(f"stack({len(SPAN_TAG_FILTERS)}, {stack}) as (filter, matches)")


def error_origins(spark: SparkSession, base: str) -> DataFrame:
    """Failures by the operation where they began and the one where they surfaced."""
    return hotspots.error_origins(tables.spans(spark, base))


def operation_self_time(spark: SparkSession, base: str) -> DataFrame:
    """Time of each operation that none of the calls it made covers."""
    return hotspots.operation_self_time(tables.spans(spark, base))


def failure_drivers(spark: SparkSession, base: str) -> DataFrame:
    """Attribute values that are more frequent among a service's failed spans than among its successful ones."""
    return patterns.failure_drivers(tables.spans(spark, base))


def incident_report(spark: SparkSession, base: str) -> DataFrame:
    """Six incident hours on 10 March next to the same hours a day earlier, per service and host."""
    return compare_periods(
        tables.spans(spark, base), tables.logs(spark, base), tables.metric_points(spark, base), tables.metric_series(spark, base),
        epoch_ms("2026-03-10T06:00:00"), epoch_ms("2026-03-09T06:00:00"), SIX_HOURS_S)
