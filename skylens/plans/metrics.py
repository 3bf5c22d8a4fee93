"""Ready-made metric, series-function and formula reports over a folder of tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylens.functions.fields import log_service
from skylens.functions.stats import exact_percentiles, join_on_keys
from skylens.functions.timefn import HOUR_S, SIX_HOURS_S, bucket_ms_of_ns, epoch_ms
from skylens.operators import metrics as mt
from skylens.operators import series as sr
from skylens.operators.alerts import DISPLAY_FAMILIES, convert_unit
from skylens.operators.rollups import range_aggregates, roll_up, rolled_up
from skylens.session import scratch_dir, store
from skylens.sources import tables
from skylens.sources.stored import publish

RANGE_START = "2026-03-01"
NOW = "2026-03-15"


def _points(spark: SparkSession, base: str, metric, drop_nan: bool = True) -> DataFrame:
    return mt.samples(tables.metric_points(spark, base), metric, drop_nan)


def _series(spark: SparkSession, base: str) -> DataFrame:
    return tables.metric_series(spark, base)


def metric_series_select(spark: SparkSession, base: str) -> DataFrame:
    """CPU samples of 'api-' pods in the shop and payments namespaces."""
    pts = _points(spark, base, "k8s_pod_cpu_utilization", drop_nan=False)
    labelled = mt.with_labels(pts, _series(spark, base), ["k8s_namespace_name", "k8s_pod_name"])
    ns = F.coalesce(F.col("k8s_namespace_name"), F.lit(""))
    pod = F.coalesce(F.col("k8s_pod_name"), F.lit(""))
    return labelled.where(ns.isin("shop", "payments") & pod.like("api-%")).select(
        "fingerprint", "ts_ms", "value", "k8s_namespace_name", "k8s_pod_name"
    )


def _counter(spark: SparkSession, base: str, metric: str, step_s: int, divide: bool) -> DataFrame:
    maxima = mt.time_agg(_points(spark, base, metric), "max", step_s)
    return mt.counter_rate(maxima, step_s, divide=divide)


def counter_rate_series(spark: SparkSession, base: str) -> DataFrame:
    """CPU-time rate per host and state every six hours."""
    rates = mt.with_labels(_counter(spark, base, "system_cpu_time", SIX_HOURS_S, True), _series(spark, base), ["host_name", "state"])
    return mt.space_agg(rates, ["host_name", "state"], "sum").select("host_name", "state", "ts", "value")


def counter_increase_series(spark: SparkSession, base: str) -> DataFrame:
    inc = mt.with_labels(_counter(spark, base, "process_cpu_time", SIX_HOURS_S, False), _series(spark, base), ["host_name"])
    return mt.space_agg(inc, ["host_name"], "sum").select("host_name", "ts", "value")


def counter_reset_aware(spark: SparkSession, base: str) -> DataFrame:
    maxima = mt.time_agg(_points(spark, base, "system_cpu_time"), "max", SIX_HOURS_S)
    return mt.reset_aware_rate(maxima, epoch_ms(RANGE_START))


def gauge_series(spark: SparkSession, base: str) -> DataFrame:
    """Pod memory: per-series average summed by namespace, and maximum of maxima."""
    pts = _points(spark, base, "k8s_pod_memory_usage")
    out = []
    for combo, tfn, sfn in (("avg_sum", "avg", "sum"), ("max_max", "max", "max")):
        per = mt.with_labels(mt.time_agg(pts, tfn, SIX_HOURS_S), _series(spark, base), ["k8s_namespace_name"], missing="")
        out.append(mt.space_agg(per, ["k8s_namespace_name"], sfn).withColumn("combo", F.lit(combo)))
    return out[0].unionByName(out[1]).select("combo", "k8s_namespace_name", "ts", "value")


def delta_rate_series(spark: SparkSession, base: str) -> DataFrame:
    """Span calls (delta) per service: increase and per-second rate every six hours."""
    sums = mt.time_agg(_points(spark, base, "span_calls_total"), "sum", SIX_HOURS_S)
    per = mt.with_labels(sums, _series(spark, base), ["service_name"])
    agg = mt.space_agg(per, ["service_name"], "sum")
    return agg.select("service_name", "ts", F.col("value").alias("increase"), (F.col("value") / float(SIX_HOURS_S)).alias("rate"))


def rate_of_aggregate(spark: SparkSession, base: str) -> DataFrame:
    """Sum bucket maxima across a host's series first, then differentiate."""
    maxima = mt.time_agg(_points(spark, base, "system_cpu_time"), "max", SIX_HOURS_S)
    per_host = mt.space_agg(mt.with_labels(maxima, _series(spark, base), ["host_name"]), ["host_name"], "sum")
    return mt.counter_rate(per_host, SIX_HOURS_S, keys=["host_name"]).select("host_name", "ts", "value")


def histogram_quantile(spark: SparkSession, base: str) -> DataFrame:
    """p99 span latency per service from delta histogram buckets every six hours."""
    sums = mt.time_agg(_points(spark, base, "span_latency_bucket"), "sum", SIX_HOURS_S)
    per = mt.with_labels(sums, _series(spark, base), ["service_name", "le"])
    rates = per.groupBy("service_name", "le", "ts").agg((F.sum("value") / float(SIX_HOURS_S)).alias("value"))
    return mt.bucket_quantile(rates, ["service_name", "ts"], 0.99).select("service_name", "ts", "value")


def http_latency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """p50 to p99 request latency per service every five minutes from cumulative buckets, counter resets left out."""
    counts = mt.time_agg(_points(spark, base, "http_server_duration_bucket"), "max", 300)
    per = mt.with_labels(mt.counter_rate(counts, 300), _series(spark, base), ["service_name", "le"])
    rates = per.groupBy("service_name", "ts", "le").agg(F.sum("value").alias("value"))
    qs = {"p50": 0.5, "p90": 0.9, "p95": 0.95, "p99": 0.99}
    found = mt.bucket_quantiles(rates, ["service_name", "ts"], qs, slack=1e-9)
    return found.select("service_name", "ts", F.inline(F.array(*[F.struct(F.lit(q).alias("quantile"), F.col(q).alias("value")) for q in qs])))


def sketch_quantile(spark: SparkSession, base: str) -> DataFrame:
    """Median and p99 outbound call duration per service and hour from sketch bins."""
    bins = tables.sketch_bins(spark, base)
    labelled = mt.with_labels(bins, _series(spark, base), ["service_name"])
    hourly = labelled.withColumn("ts", F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(HOUR_S * 1000)))
    return mt.sketch_quantiles(hourly, ["service_name", "ts"], [0.5, 0.99], ["p50", "p99"])


def apdex_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Apdex per service from the latency histogram, threshold 500 ms."""
    t = 500.0
    pts = _points(spark, base, "span_latency_bucket")
    sums = pts.groupBy("fingerprint").agg(F.sum("value").alias("value"))
    per = mt.with_labels(sums, _series(spark, base), ["service_name", "le"])
    per = per.groupBy("service_name", "le").agg(F.sum("value").alias("value")).withColumn("_b", mt.parse_le(F.col("le")))
    per = per.where(F.col("_b").isNotNull())
    inf = F.lit(float("inf"))
    bounds = per.groupBy("service_name").agg(
        F.coalesce(F.min(F.when(F.col("_b") >= t, F.col("_b"))), inf).alias("_s_le"),
        F.coalesce(F.min(F.when(F.col("_b") >= 4 * t, F.col("_b"))), inf).alias("_g_le"),
    )
    j = per.join(bounds, "service_name")
    agg = j.groupBy("service_name").agg(
        F.sum(F.when(F.col("_b") == F.col("_s_le"), F.col("value"))).alias("_s"),
        F.sum(F.when(F.col("_b") == F.col("_g_le"), F.col("value"))).alias("_g"),
        F.sum(F.when(F.col("_b") == inf, F.col("value"))).alias("_t"),
    )
    apdex = (F.coalesce(F.col("_s"), F.lit(0.0)) + F.coalesce(F.col("_g"), F.lit(0.0))) / 2.0 / F.col("_t")
    return agg.where(F.col("_t") > 0).select("service_name", apdex.alias("apdex"))


def metric_range_table(spark: SparkSession, base: str) -> DataFrame:
    """Whole-range CPU-time rate per host, averaged over coarse steps."""
    start, end = epoch_ms("2026-03-01"), epoch_ms("2026-03-14T23:59:59.999")
    # The range includes its last millisecond: 1,209,600 s.
    d = (end - start + 1) // 1000
    step = max(d // 120, 60)
    if d > 1800:
        step *= 5
    points = d // step
    pts = _points(spark, base, "system_cpu_time").where((F.col("ts_ms") >= start) & (F.col("ts_ms") <= end))
    rates = mt.counter_rate(mt.time_agg(pts, "max", step), step)
    per = mt.with_labels(rates, _series(spark, base), ["host_name"])
    return per.groupBy("host_name").agg((F.sum("value") / float(points)).alias("value"))


def metric_value_filter(spark: SparkSession, base: str) -> DataFrame:
    """Pods per namespace and hour whose latest phase value is 2 (running)."""
    latest = mt.time_agg(_points(spark, base, "k8s_pod_phase"), "latest", HOUR_S)
    kept = mt.with_labels(latest.where(F.col("value") == 2.0), _series(spark, base), ["k8s_namespace_name"], missing="")
    return mt.space_agg(kept, ["k8s_namespace_name"], "count").withColumnRenamed("value", "count")


def metric_sample_agg(spark: SparkSession, base: str) -> DataFrame:
    """Pooled consumer-lag samples per topic and hour: sum, avg, min, max, count, distinct, p90."""
    pts = mt.with_labels(_points(spark, base, "kafka_consumer_group_lag"), _series(spark, base), ["topic"])
    ts = (F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(HOUR_S * 1000))).alias("ts")
    v = F.col("value")
    agg = pts.groupBy("topic", ts).agg(
        F.sum(v).alias("sum"),
        F.avg(v).alias("avg"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.count(v).cast("double").alias("count"),
        F.count_distinct(v).cast("double").alias("count_distinct"),
    )
    agg = join_on_keys(agg, exact_percentiles(pts.withColumn("ts", ts), ["topic", "ts"], v, [0.9], ["p90"]), ["topic", "ts"])
    fns = ["sum", "avg", "min", "max", "count", "count_distinct", "p90"]
    stack = ", ".join(f"'{f}', `{f}`" for f in fns)
    return agg.selectExpr("topic", "ts", f"stack({len(fns)}, {stack}) as (fn, value)")


def _hourly_base(spark: SparkSession, base: str, metric: str, fn: str) -> DataFrame:
    return mt.time_agg(_points(spark, base, metric), fn, HOUR_S)


def series_cut_clamp(spark: SparkSession, base: str) -> DataFrame:
    s = _hourly_base(spark, base, "k8s_pod_cpu_utilization", "avg")
    v = F.col("value")
    return s.select(
        "fingerprint",
        "ts",
        v.alias("base"),
        sr.cut_off_min(v, 0.1).alias("cut_min"),
        sr.cut_off_max(v, 0.9).alias("cut_max"),
        sr.clamp_min(v, 0.1).alias("clamp_min"),
        sr.clamp_max(v, 0.9).alias("clamp_max"),
        F.abs(v).alias("abs_value"),
        sr.log_base(v, 10).alias("log10_value"),
    )


def series_running(spark: SparkSession, base: str) -> DataFrame:
    s = _hourly_base(spark, base, "span_calls_total", "sum")
    s = s.select("fingerprint", "ts", sr.cut_off_min(F.col("value"), 5.0).alias("value"))
    diff = sr.running_diff(s, ["fingerprint"]).withColumn("fn", F.lit("runningDiff"))
    cum = sr.cumulative_sum(s, ["fingerprint"]).withColumn("fn", F.lit("cumSum"))
    return diff.unionByName(cum).select("fn", "fingerprint", "ts", "value")


def series_smoothing(spark: SparkSession, base: str) -> DataFrame:
    s = _hourly_base(spark, base, "kafka_consumer_group_lag", "avg")
    e = sr.ewma(s, ["fingerprint"], 1.0 / 3.0).withColumn("fn", F.lit("ewma5"))
    m5 = sr.moving_median(s, ["fingerprint"], 2).withColumn("fn", F.lit("median5"))
    m3 = sr.moving_median(s, ["fingerprint"], 1).withColumn("fn", F.lit("median3"))
    return e.unionByName(m5).unionByName(m3).select("fn", "fingerprint", "ts", "value")


def having_limit_reduce(spark: SparkSession, base: str) -> DataFrame:
    """Points above 0.05, the ten series with the highest mean, reduced to last and avg."""
    s = _hourly_base(spark, base, "k8s_pod_cpu_utilization", "avg")
    s = mt.with_labels(s, _series(spark, base), ["k8s_pod_name"])
    kept = s.where(F.col("value") > 0.05)
    top = sr.top_series_by_mean(kept, ["fingerprint"], 10)
    reduced = sr.reduce_series(kept.join(top.select("fingerprint"), "fingerprint", "left_semi"), ["fingerprint"])
    names = kept.groupBy("fingerprint").agg(F.first("k8s_pod_name").alias("k8s_pod_name"))
    return (
        top.join(reduced, "fingerprint")
        .join(names, "fingerprint")
        .select("fingerprint", "k8s_pod_name", "rank", "mean", "last", "avg")
    )


def series_collapse(spark: SparkSession, base: str) -> DataFrame:
    return sr.collapse(_hourly_base(spark, base, "kafka_consumer_group_lag", "avg"))


def value_histogram(spark: SparkSession, base: str) -> DataFrame:
    return sr.value_histogram(_hourly_base(spark, base, "k8s_pod_cpu_utilization", "avg"), 0.05).drop("width")


def memory_histogram(spark: SparkSession, base: str) -> DataFrame:
    """How pod memory use is spread in each namespace, in bins whose width follows from the data."""
    used = _points(spark, base, "k8s_pod_memory_usage").select("fingerprint", "value")
    labelled = mt.with_labels(used, _series(spark, base), ["k8s_namespace_name"], missing="")
    return sr.value_histogram(labelled, by=["k8s_namespace_name"]).drop("bin_index")


def metric_cardinality(spark: SparkSession, base: str) -> DataFrame:
    """How many series each label of a metric makes, and how many would remain without it."""
    return mt.label_cardinality(_series(spark, base), tables.metric_points(spark, base))


# The status board: metric, stored unit and shown unit.
STATUS_BOARD = [
    ("k8s_pod_cpu_utilization", "percentunit", "percent"),
    ("k8s_pod_memory_usage", "bytes", "mbytes"),
    ("kafka_producer_byte_rate", "Bps", "KBs"),
    ("kafka_consumer_fetch_latency_avg", "ms", "s"),
    ("k8s_node_condition_ready", "bool_1_0", "bool_yes_no"),
    ("span_calls_total", "cpm", "rpm"),
]


def metric_display_values(spark: SparkSession, base: str) -> DataFrame:
    """The newest value of every series on the status board, in the unit shown there."""
    newest = mt.newest_values(_points(spark, base, [metric for metric, *_ in STATUS_BOARD]))
    unit = lambda i: F.try_element_at(F.create_map(*[F.lit(x) for row in STATUS_BOARD for x in (row[0], row[i])]), F.col("metric"))
    return newest.select("metric", "fingerprint", "ts_ms", convert_unit(F.col("value"), unit(1), unit(2), DISPLAY_FAMILIES).alias("value"), unit(2).alias("unit"))


def volume_forecast(spark: SparkSession, base: str) -> DataFrame:
    """When each volume claim runs full, from the trend of its free space over its last day of data."""
    claim = ["k8s_persistentvolumeclaim_name", "k8s_namespace_name", "k8s_cluster_name"]
    free = mt.with_labels(_points(spark, base, "k8s_volume_available").select("fingerprint", "ts_ms", "value"), _series(spark, base), claim, missing="")
    return mt.time_left(free, claim).withColumnsRenamed({"free": "free_bytes", "per_day": "bytes_per_day"})


def rows_to_series(spark: SparkSession, base: str) -> DataFrame:
    """metric_points as a series frame: metric and fingerprint become labels."""
    from skylens.operators.tabular import rows_to_series as to_series

    return to_series(tables.metric_points(spark, base), time_col="ts_ms", value_col="value")


def _hourly_span_counts(spans: DataFrame, by, where=None) -> DataFrame:
    src = spans if where is None else spans.where(where)
    return src.groupBy(*by, bucket_ms_of_ns("ts_ns", HOUR_S).alias("ts")).agg(F.count(F.lit(1)).cast("double").alias("value"))


def formula_series(spark: SparkSession, base: str) -> DataFrame:
    """Error % per service and kind: hourly error spans * 100 / hourly spans of the service."""
    spans = tables.spans(spark, base).where(F.col("service").isNotNull())
    # Both operands come from one small hourly aggregate, stored once: the
    # formula reads its operands several times and should not rescan the spans.
    hourly = store(
        spans.groupBy("service", "kind", bucket_ms_of_ns("ts_ns", HOUR_S).alias("ts")).agg(
            F.count(F.lit(1)).cast("double").alias("_all"), F.count_if(F.col("has_error")).cast("double").alias("_err")
        )
    )
    a = hourly.where(F.col("_err") > 0).select("service", "kind", "ts", F.col("_err").alias("value"))
    b = hourly.groupBy("service", "ts").agg(F.sum("_all").alias("value"))
    out = sr.formula_default_zero(a, b, ["service", "kind"], ["service"], lambda x, y: F.try_divide(x * 100.0, y))
    return out.select("service", "kind", "ts", "value")


def formula_failed_calls(spark: SparkSession, base: str) -> DataFrame:
    """Per service and hour, how many ms longer failed calls take, and the share of calls that fails.

    Without failed calls their share is 0, but there is no latency to compare.
    """
    failed, ms = F.coalesce("has_error", F.lit(False)), F.col("duration_ns") / 1e6
    hourly = store(tables.spans(spark, base).groupBy("service", bucket_ms_of_ns("ts_ns", HOUR_S).alias("ts")).agg(
        F.avg(F.when(failed, ms)).alias("failed_ms"), F.avg(F.when(~failed, ms)).alias("other_ms"),
        F.count_if(failed).cast("double").alias("failed"), F.count(F.lit(1)).cast("double").alias("all")), "hourly")
    operand = lambda c: hourly.where(F.col(c) > 0 if c == "failed" else F.col(c).isNotNull()).select("service", "ts", F.col(c).alias("value"))
    by = ["service"]
    extra = sr.formula_default_zero(operand("failed_ms"), operand("other_ms"), by, by, lambda a, b: a - b, missing=(None, None))
    share = sr.formula_default_zero(operand("failed"), operand("all"), by, by, lambda c, d: F.try_divide(c * 100, d))
    named = lambda name, rows: rows.select(F.lit(name).alias("formula"), "service", "ts", "value")
    return named("extra_ms", extra).unionByName(named("error_pct", share))


def formula_inner(spark: SparkSession, base: str) -> DataFrame:
    """Server spans per error log, per service and hour, where both exist."""
    spans = tables.spans(spark, base)
    logs = tables.logs(spark, base)
    a = _hourly_span_counts(spans, ["service"], F.col("kind") == 2)
    errs = logs.where((F.col("severity_number") >= 17) & (F.col("ts_ns") != 0))
    b = errs.groupBy(log_service().alias("service"), bucket_ms_of_ns("ts_ns", HOUR_S).alias("ts")).agg(
        F.count(F.lit(1)).cast("double").alias("value")
    )
    return sr.formula_inner(a, b, ["service"], lambda x, y: F.try_divide(x, y))


def formula_functions(spark: SparkSession, base: str) -> DataFrame:
    """Math functions of the hourly error fraction per service; non-finite results dropped."""
    spans = tables.spans(spark, base)
    frac = spans.groupBy("service", bucket_ms_of_ns("ts_ns", HOUR_S).alias("ts")).agg(
        (F.count_if(F.col("status_code") == 2) / F.count(F.lit(1))).alias("value")
    )
    now_s = epoch_ms(NOW) / 1000.0
    exprs = [F.struct(F.lit(fn).alias("fn"), sr.math_function(fn, F.col("value")).alias("value")) for fn in sr.FORMULA_FUNCTIONS]
    exprs.append(F.struct(F.lit("age_s").alias("fn"), (F.lit(now_s) - F.col("ts") / 1000.0).alias("value")))
    out = frac.select("service", "ts", F.explode(F.array(*exprs)).alias("r")).select("r.fn", "service", "ts", "r.value")
    return out.where(sr.finite(F.col("value")))


def build_series_index(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes one index table for each grain; the coarser ones are added up from the hourly one."""
    out = out or scratch_dir(spark, "tables")
    (first, hour), *coarser = mt.INDEX_GRAINS
    hourly = publish(mt.series_index(tables.metric_points(spark, base), _series(spark, base), first, hour), f"series_index_{first}", out)
    found = [publish(mt.coarser_index(hourly, grain, length), f"series_index_{grain}", out) for grain, length in coarser]
    return reduce(DataFrame.unionByName, found, hourly)


def build_rollups(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes 5-minute rollups of all samples and 30-minute rollups merged from them."""
    points = tables.metric_points(spark, base)
    first, last = points.agg(F.min("ts_ms"), F.max("ts_ms")).first()
    half_hour = 1_800_000
    start = (first or 0) // half_hour * half_hour
    five, thirty = roll_up(points, out or scratch_dir(spark, "tables"), start, ((last or 0) // half_hour + 1) * half_hour)
    return five.unionByName(thirty)


def query_rollups(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """avg, sum, min, max and count of pod CPU every six hours, from stored rollups and the samples of the last day.

    The last day isn't rolled up yet, as late samples still arrive.
    """
    out = out or scratch_dir(spark, "tables")
    start, last_day, end = epoch_ms("2026-03-01"), epoch_ms("2026-03-14"), epoch_ms("2026-03-15")
    points = _points(spark, base, "k8s_pod_cpu_utilization")
    if not any(a < last_day and start < b for a, b in rolled_up(spark, out)):
        roll_up(points, out, start, last_day)
    found = range_aggregates(points, out, start, end, SIX_HOURS_S).where(F.col("metric") == "k8s_pod_cpu_utilization")
    functions = [F.struct(F.lit(fn).alias("fn"), F.col(fn).cast("double").alias("value")) for fn in ("avg", "sum", "min", "max", "count")]
    return found.select("fingerprint", "ts", F.inline(F.array(*functions)))


def drop_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Samples kept after dropping inode metrics and NaN values."""
    from skylens.operators.tabular import drop_points

    return drop_points(tables.metric_points(spark, base), name_prefixes=["k8s_volume_inodes"], drop_nan=True)


def metric_catalog(spark: SparkSession, base: str) -> DataFrame:
    from skylens.operators.catalog import metric_catalog as catalog

    return catalog(_series(spark, base))


def metric_labels(spark: SparkSession, base: str) -> DataFrame:
    from skylens.operators.catalog import metric_labels as labels

    return labels(_series(spark, base))


def normalize_labels(spark: SparkSession, base: str) -> DataFrame:
    from skylens.operators.tabular import normalize_label_keys

    s = _series(spark, base)
    return s.select("metric", "fingerprint", "ts_ms", normalize_label_keys(F.col("labels")).alias("labels"))


def metric_temporality(spark: SparkSession, base: str) -> DataFrame:
    """Temporality chosen per metric, flagging metrics whose registrations disagree."""
    from skylens.operators.catalog import metric_temporality as temporality

    return temporality(_series(spark, base))
