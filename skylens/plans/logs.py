"""Ready-made log reports over a folder of tables.

Each function takes ``(spark, base)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylens.functions import json_fields as js
from skylens.functions.dates import parse_iso_datetime
from skylens.functions.fields import (
    any_string_attribute_equals,
    contains_ci,
    has_key,
    log_service,
    map_get,
)
from skylens.functions.timefn import DAY_S, HOUR_S, SIX_HOURS_S, bucket_ms_of_ns, epoch_ms, idiv
from skylens.operators import logs as lg
from skylens.operators import patterns as pt
from skylens.operators import pipelines as pl
from skylens.operators import tables_ops as to
from skylens.operators.database_logs import parse_database_logs
from skylens.operators.pseudonyms import pseudonymize, users
from skylens.session import scratch_dir, store
from skylens.sources import sinks, tables
from skylens.sources.stored import in_range, publish

NOW = "2026-03-15"


def _errors_with_service(logs: DataFrame) -> DataFrame:
    return logs.where((F.col("severity_number") >= 17) & log_service().isNotNull())


def log_search(spark: SparkSession, base: str) -> DataFrame:
    """Checkout logs mentioning 'timeout' with a non-GET method, 3-5 March, newest first."""
    logs = in_range(tables.logs(spark, base), "ts_ns", epoch_ms("2026-03-03"), epoch_ms("2026-03-05"), inclusive_end=True)
    where = (
        (F.coalesce(log_service(), F.lit("")) == "checkout")
        & F.coalesce(contains_ci(F.col("body"), "timeout"), F.lit(False))
        & has_key("attrs_string", "http.method")
        & F.coalesce(map_get("attrs_string", "http.method") != "GET", F.lit(False))
    )
    return lg.newest_first(
        logs.where(where).select("ts_ns", "id", "severity_text", "body", log_service().alias("service"))
    )


def log_json_filter(spark: SparkSession, base: str) -> DataFrame:
    """JSON bodies with latency_ms > 500, tag 'beta' and a status other than 200."""
    logs = tables.logs(spark, base)
    src = logs.select("id", "ts_ns", lg.json_body().alias("_v"))
    latency = lg.json_number(F.col("_v"), "latency_ms")
    status = lg.json_number(F.col("_v"), "status")
    where = (
        F.coalesce(latency > 500, F.lit(False))
        & F.coalesce(lg.json_array_has_string(F.col("_v"), "user.tags", "beta"), F.lit(False))
        & F.coalesce(status != 200, F.lit(False))
    )
    return src.where(where).select(
        "id",
        "ts_ns",
        latency.alias("latency_ms"),
        status.cast("long").alias("status"),
        lg.json_array_size(F.col("_v"), "user.tags").cast("int").alias("n_tags"),
    )


def log_attribute_aggregates(spark: SparkSession, base: str) -> DataFrame:
    return lg.attribute_aggregates(tables.logs(spark, base), "retry.count", "thread.name", 0.9)


def log_group_table(spark: SparkSession, base: str) -> DataFrame:
    """Counts and per-minute rates per service and HTTP method over the whole range."""
    logs = tables.logs(spark, base)
    method = map_get("attrs_string", "http.method")
    agg = (
        logs.where(log_service().isNotNull() & has_key("attrs_string", "http.method"))
        .groupBy(log_service().alias("service"), method.alias("method"))
        .agg(F.count(F.lit(1)).cast("double").alias("count"))
    )
    return agg.select("service", "method", "count", (F.col("count") / 60.0).alias("rate_per_min")).orderBy(
        F.col("count").desc(), "service", "method"
    )


def log_top_groups(spark: SparkSession, base: str) -> DataFrame:
    """Hourly error series of the five services with the most error logs."""
    logs = _errors_with_service(tables.logs(spark, base)).where(F.col("ts_ns") != 0)
    series = lg.count_series(logs, [log_service().alias("service")], HOUR_S).withColumnRenamed("count", "value")
    return lg.top_groups_series(series, "service", 5).select("service", "ts", "value")


def log_keyset_page(spark: SparkSession, base: str) -> DataFrame:
    return lg.keyset_page(tables.logs(spark, base), 1772971200000000000, "ffffffffffffffff", 50)


def log_context(spark: SparkSession, base: str) -> DataFrame:
    """Ten lines either side of the newest fatal log, from the same source."""
    logs = tables.logs(spark, base)
    anchor = lg.newest_first(logs.where(F.col("severity_number") == 21)).limit(1)
    return lg.log_context(logs, anchor, 10)


def json_log_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Hourly counts per service of JSON log bodies that meet each of some named conditions."""
    logs = tables.logs(spark, base).where((F.col("ts_ns") != 0) & log_service().isNotNull())
    rows = logs.select(log_service().alias("service"), bucket_ms_of_ns("ts_ns", HOUR_S).alias("ts"), lg.json_body().alias("doc")).where("doc is not null")
    doc = F.col("doc")
    conditions = {
        "error": js.compare_json(doc, "level", "=", "error"),
        "flagged": js.compare_json(doc, "flags[*]", "=", True),
        "anonymous": ~js.has(doc, "user"),
        "not_eu": js.lacks(doc, "user.tags[*]", "eu"),
        "scored": js.compare_json(doc, "user.scores[*][*]", "=", 2.25),
        "bad_status": js.compare_json(doc, "status", "!=", 200.0),
        "text_status": js.is_text(doc, "status"),
        "no_timeout": js.compare_json(doc, "msg", "ncontains", "timeout"),
    }
    met = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in conditions.items()]))
    return rows.select("service", "ts", F.explode(met).alias("condition")).groupBy("condition", "service", "ts").agg(F.count(F.lit(1)).cast("double").alias("value"))


def log_any_attribute_search(spark: SparkSession, base: str) -> DataFrame:
    logs = tables.logs(spark, base)
    where = (
        any_string_attribute_equals("GET")
        & has_key("attrs_string", "thread.name")
        & ~has_key("attrs_number", "retry.count")
    )
    return logs.where(where).select("id", "ts_ns")


def log_count_series(spark: SparkSession, base: str) -> DataFrame:
    """Log counts and rates per service and severity text every six hours."""
    logs = tables.logs(spark, base)
    src = in_range(logs, "ts_ns", epoch_ms("2026-03-01"), epoch_ms("2026-03-15"))
    out = lg.count_series(
        src, [log_service().alias("service"), "severity_text"], SIX_HOURS_S, require=[log_service().isNotNull()]
    )
    return out.select("service", "severity_text", "ts", "count", (F.col("count") / float(SIX_HOURS_S)).alias("rate"))


def _hourly_errors(spark: SparkSession, base: str) -> DataFrame:
    logs = _errors_with_service(tables.logs(spark, base))
    return lg.count_series(logs, [log_service().alias("service")], HOUR_S).withColumnRenamed("count", "value")


def time_shift_compare(spark: SparkSession, base: str) -> DataFrame:
    """Hourly error counts next to the same hour one day earlier."""
    series = _hourly_errors(spark, base)
    start, end = epoch_ms("2026-03-02"), epoch_ms("2026-03-15")
    current = series.select("service", "ts", F.col("value").alias("current"))
    shifted = series.select("service", (F.col("ts") + DAY_S * 1000).alias("ts"), F.col("value").alias("previous"))
    both = current.join(shifted, ["service", "ts"], "full")
    return both.where((F.col("ts") >= start) & (F.col("ts") < end)).select("service", "ts", "current", "previous")


def fill_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Hourly error counts zero-filled on a fixed 14-day grid."""
    from skylens.operators.series import fill_gaps as fill

    series = _hourly_errors(spark, base)
    return fill(series, ["service"], epoch_ms("2026-03-01"), epoch_ms("2026-03-14T23:00:00"), HOUR_S)


def results_table(spark: SparkSession, base: str) -> DataFrame:
    """Error logs, spans and span error % per service as one rounded table."""
    from skylens.operators.series import round_for_table

    logs = _errors_with_service(tables.logs(spark, base))
    spans = tables.spans(spark, base).where(F.col("service").isNotNull())
    a = logs.groupBy(log_service().alias("service")).agg(F.count(F.lit(1)).cast("double").alias("a"))
    bc = spans.groupBy("service").agg(
        F.count(F.lit(1)).cast("double").alias("b"), F.count_if(F.col("status_code") == 2).alias("_e")
    )
    bc = bc.select("service", "b", (F.col("_e") * 100.0 / F.col("b")).alias("c"))
    table = a.join(bc, "service", "full")
    return table.select(
        "service", round_for_table(F.col("a")).alias("a"), round_for_table(F.col("b")).alias("b"), round_for_table(F.col("c")).alias("c")
    ).orderBy(F.col("a").desc_nulls_last(), "service")


def stack_results(spark: SparkSession, base: str) -> DataFrame:
    """Log rows per service stacked on span rows and errors per service."""
    logs = tables.logs(spark, base)
    spans = tables.spans(spark, base)
    r1 = logs.groupBy(log_service().alias("service")).agg(F.count(F.lit(1)).alias("log_rows")).withColumn("query", F.lit("1"))
    r2 = spans.groupBy("service").agg(
        F.count(F.lit(1)).alias("span_rows"), F.count_if(F.col("status_code") == 2).alias("errors")
    ).withColumn("query", F.lit("2"))
    return r1.unionByName(r2, allowMissingColumns=True).select("query", "service", "log_rows", "span_rows", "errors")


def task_error_logs(spark: SparkSession, base: str) -> DataFrame:
    """Distinct ERROR lines of workflow task logs with the run taken from the file path."""
    logs = tables.logs(spark, base)
    path = map_get("attrs_string", "log.file.path")

    def part(name: str):
        pattern = name + "=([^/]*)"
        return F.when(path.rlike(pattern), F.regexp_extract(path, pattern, 1))

    src = logs.where(has_key("attrs_string", "log.file.path") & F.coalesce(F.col("body").contains("ERROR"), F.lit(False)))
    run_id = F.col("run_id")
    after_sep = F.when(F.locate("__", run_id) > 0, F.substr(run_id, F.locate("__", run_id) + 2))
    out = src.select(part("dag_id").alias("dag_id"), part("task_id").alias("task_id"), part("run_id").alias("run_id"), "body")
    out = out.select(
        "dag_id",
        "task_id",
        "run_id",
        F.substring_index(run_id, "__", 1).alias("run_type"),
        parse_iso_datetime(after_sep).alias("run_time"),
        "body",
    )
    return out.distinct()


def attribute_keys(spark: SparkSession, base: str) -> DataFrame:
    from skylens.operators.catalog import attribute_keys as keys

    logs = tables.logs(spark, base)
    spans = tables.spans(spark, base)
    return keys(logs, "logs").unionByName(keys(spans, "spans"))


def attribute_values(spark: SparkSession, base: str) -> DataFrame:
    from skylens.operators.catalog import attribute_values as values

    fields = [
        ("tag", "http.method"),
        ("tag", "code.function"),
        ("tag", "thread.name"),
        ("resource", "service.name"),
        ("resource", "deployment.environment"),
    ]
    return values(tables.logs(spark, base), fields)


def filter_suggestions(spark: SparkSession, base: str) -> DataFrame:
    from skylens.operators.catalog import filter_suggestions as suggest

    return suggest(tables.logs(spark, base), n_keys=10, n_examples=3)


def ingestion_stats(spark: SparkSession, base: str) -> DataFrame:
    """Total and last-day volumes per signal with distinct sources."""
    now_ms = epoch_ms(NOW)
    lo = F.timestamp_millis(F.lit(now_ms - DAY_S * 1000))
    hi = F.timestamp_millis(F.lit(now_ms))
    logs = tables.logs(spark, base)
    spans = tables.spans(spark, base)
    points = tables.metric_points(spark, base)
    recent_t = (F.col("event_time") >= lo) & (F.col("event_time") < hi)
    recent_m = (F.col("ts_ms") >= now_ms - DAY_S * 1000) & (F.col("ts_ms") < now_ms)
    a = logs.agg(
        F.lit("logs").alias("signal"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(recent_t).alias("recent_rows"),
        F.count_distinct(log_service()).alias("sources"),
    )
    b = spans.agg(
        F.lit("spans").alias("signal"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(recent_t).alias("recent_rows"),
        F.count_distinct("service").alias("sources"),
    )
    c = points.agg(
        F.lit("metrics").alias("signal"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(recent_m).alias("recent_rows"),
        F.count_distinct("fingerprint").alias("sources"),
    )
    return a.unionByName(b).unionByName(c)


def source_freshness(spark: SparkSession, base: str) -> DataFrame:
    """Latest receipt per log service and per metric host."""
    from skylens.operators.metrics import series_labels

    logs = tables.logs(spark, base)
    a = (
        logs.where(log_service().isNotNull())
        .groupBy(log_service().alias("source"))
        .agg(F.max(idiv("observed_ns", 1_000_000)).alias("last_ms"))
        .withColumn("signal", F.lit("logs"))
    )
    labels = series_labels(tables.metric_series(spark, base), ["host_name"])
    points = tables.metric_points(spark, base)
    b = (
        points.groupBy("fingerprint")
        .agg(F.max("ts_ms").alias("_last"))
        .join(labels.where(F.col("host_name").isNotNull()), "fingerprint")
        .groupBy(F.col("host_name").alias("source"))
        .agg(F.max("_last").alias("last_ms"))
        .withColumn("signal", F.lit("metrics"))
    )
    return a.unionByName(b).select("signal", "source", "last_ms")


def promote_attribute(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Rewrites the log table with ``http.method`` and ``http.status_code`` promoted to columns."""
    logs = tables.logs(spark, base)
    promoted = to.promote_attributes(logs, [("string", "http.method"), ("number", "http.status_code")])
    promoted = publish(promoted, "logs", out, balance=False)
    return promoted.select(
        "id",
        "ts_ns",
        "attrs_string",
        "attrs_number",
        "attribute_string_http_method",
        "attribute_string_http_method_exists",
        "attribute_number_http_status_code",
        "attribute_number_http_status_code_exists",
    )


def apply_retention(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Rows per signal and tier under a 10-day delete and 3-day cold policy; writes the hot and the cold rows by day."""
    out = out or scratch_dir(spark, "tables")
    now_ms = epoch_ms(NOW)
    parts = []
    for signal, df in (("logs", tables.logs(spark, base)), ("spans", tables.spans(spark, base))):
        tiered = to.retention_tier(df, now_ms, delete_after_s=10 * DAY_S, cold_after_s=3 * DAY_S)
        publish(tiered.where("tier <> 'deleted'"), signal, out, partition_by=("tier", "date"), balance=False)
        parts.append(to.tier_counts(tiered, signal))
    return parts[0].unionByName(parts[1])


def compact_signals(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes logs and spans by day of their event with every copy removed, and tells how many rows each day lost."""
    out = out or scratch_dir(spark, "tables")
    parts = []
    for signal, rows, keys in (("logs", tables.logs(spark, base), ["id"]), ("spans", tables.spans(spark, base), ["trace_id", "span_id"])):
        clean = to.without_copies(rows, keys).withColumn("date", F.to_date("event_time"))
        kept = to.rows_per_day(publish(clean, signal, out), "rows_kept")
        days = to.rows_per_day(rows, "rows_in").join(kept, "day", "full").fillna(0, ["rows_in", "rows_kept"])
        parts.append(days.select(F.lit(signal).alias("signal"), "day", "rows_in", "rows_kept", (F.col("rows_in") - F.col("rows_kept")).alias("removed")))
    return parts[0].unionByName(parts[1])


def pseudonymize_users(spark: SparkSession, base: str, out: str | None = None, key: str | None = None) -> DataFrame:
    """Writes logs and spans with a pseudonym for each user id, and tells in how many rows each one stands.

    Runs with the same ``key`` give the same pseudonyms; without one, a new key is drawn and forgotten.
    """
    out, key = out or scratch_dir(spark, "tables"), key or secrets.token_hex(16)
    found = []
    for signal, name, rows in (("logs", "log_rows", tables.logs(spark, base)), ("spans", "span_rows", tables.spans(spark, base))):
        publish(pseudonymize(rows, key), signal, out, balance=False)
        found.append(users(rows, key, name))
    return found[0].join(found[1], "pseudonym", "full").fillna(0)


def log_patterns(spark: SparkSession, base: str) -> DataFrame:
    """Log messages per service as patterns, with those flagged that first appeared in the week from 8 March."""
    return pt.log_patterns(tables.logs(spark, base), {"service": log_service()}, epoch_ms("2026-03-08") * 1_000_000)


def export_rows_csv(spark: SparkSession, base: str) -> DataFrame:
    """Error log rows written as a CSV file with a header, then read back."""
    logs = tables.logs(spark, base)
    rows = logs.where(F.col("severity_number") >= 17).select(
        "ts_ns", "id", log_service().alias("service"), "severity_text", "body"
    )
    path = scratch_dir(spark, "export-rows-csv")
    sinks.write_csv(rows, path)
    return sinks.read_csv(spark, path)


def refresh_series(spark: SparkSession, base: str) -> DataFrame:
    """Hourly log counts stored after a first run, then refreshed by a second one."""
    from skylens.operators.series import refresh_series as refresh

    logs = tables.logs(spark, base).where(F.col("ts_ns") != 0)
    cutoff_ms = epoch_ms("2026-03-08")

    def series(src: DataFrame) -> DataFrame:
        return src.groupBy(log_service().alias("service"), bucket_ms_of_ns("ts_ns", HOUR_S).alias("ts")).agg(
            F.count(F.lit(1)).cast("double").alias("value")
        )

    store = scratch_dir(spark, "refresh-series")
    series(logs.where(F.col("observed_ns") <= F.lit(cutoff_ms * 1_000_000))).write.mode("overwrite").parquet(store + "/run1")
    stored = spark.read.parquet(store + "/run1")
    merged = refresh(stored, series(logs), ["service"], settled_before_ms=cutoff_ms - 5 * 60 * 1000, step_s=HOUR_S)
    merged.write.mode("overwrite").parquet(store + "/run2")
    return spark.read.parquet(store + "/run2")


def log_rules_run(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes the log table with the standard processing rules applied to every row."""
    logs = tables.logs(spark, base)
    processed = publish(pl.run_rules(logs, pl.standard_rules()), "logs", out, balance=False)
    return processed.select(
        "id", "ts_ns", "severity_text", "severity_number", "body", "attrs_string", "attrs_number", "attrs_bool", "resource"
    )


def log_rules_diff(spark: SparkSession, base: str) -> DataFrame:
    """Rows selected and changed by each standard processing rule."""
    logs = tables.logs(spark, base).select(
        "id", "ts_ns", "severity_text", "severity_number", "body", "attrs_string", "attrs_number", "attrs_bool", "resource"
    )
    rules = pl.standard_rules()
    return pl.rule_report(pl.run_rules(logs, rules, track=True), len(rules))


def log_time_trace_rules(spark: SparkSession, base: str) -> DataFrame:
    logs = tables.logs(spark, base)
    out = pl.run_rules(logs, pl.time_trace_rules())
    return out.select("id", "ts_ns", "trace_id", "span_id", "trace_flags", "attrs_string")


def parse_access_logs(spark: SparkSession, base: str) -> DataFrame:
    return pl.parse_access_logs(tables.logs(spark, base))



def build_resource_index(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes the resource index: label sets per 30-minute bucket for logs and spans."""
    from skylens.operators.catalog import resource_index

    found = resource_index(tables.logs(spark, base), "logs").unionByName(resource_index(tables.spans(spark, base), "spans"))
    return publish(found, "resource_index", out, day=F.to_date(F.timestamp_seconds("bucket_s")))


def environment_errors(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Logs, error logs, calls and failed calls per pod of the production cluster from 8 to 14 March.

    Resources are chosen in the stored resource index; logs and spans are counted per resource.
    """
    from skylens.operators.catalog import of_resources

    label = lambda key: F.try_element_at("labels", F.lit(key))
    text = lambda key: F.coalesce(label(key), F.lit(""))
    chosen = build_resource_index(spark, base, out).where(
        contains_ci(text("deployment.environment"), "prod") & (text("k8s.cluster.name") == "prod-eu-1") & (text("k8s.namespace.name") != "data"))
    chosen = chosen.select("resource_fingerprint", label("service.name").alias("service"), label("k8s.pod.name").alias("pod"))
    chosen = store(chosen.where("service is not null and pod is not null").dropDuplicates(["resource_fingerprint"]), "resources")

    def counts(rows: DataFrame, bad: Column, names: tuple[str, str]) -> DataFrame:
        rows = of_resources(in_range(rows, "ts_ns", epoch_ms("2026-03-08"), epoch_ms("2026-03-15")), chosen)
        return rows.groupBy("service", "pod").agg(F.count(F.lit(1)).alias(names[0]), F.count_if(F.coalesce(bad, F.lit(False))).alias(names[1]))

    logs = counts(tables.logs(spark, base), F.col("severity_number") >= 17, ("logs", "error_logs"))
    calls = counts(tables.spans(spark, base), F.col("has_error"), ("calls", "failed_calls"))
    return logs.join(calls, ["service", "pod"], "full").fillna(0)


# A dashboard panel written in SQL: error logs per service and hour for the
# services chosen in a variable, within the dashboard's time range.
ERRORS_BY_SERVICE_PANEL = """
SELECT resource['service.name'] AS service,
       (ts_ns DIV 3600000000000) * 3600000 AS ts,
       count(*) AS errors
FROM logs
WHERE ts_ns >= :start_ns AND ts_ns < :end_ns
  AND severity_number >= :min_severity
  AND array_contains(:services, resource['service.name'])
GROUP BY 1, 2
"""


def sql_query_variables(spark: SparkSession, base: str) -> DataFrame:
    """A SQL panel with a service-list variable, a severity variable and the reserved time range."""
    from skylens.operators.sql import sql_query

    views = {"logs": tables.logs(spark, base), "spans": tables.spans(spark, base),
             "metric_points": tables.metric_points(spark, base), "metric_series": tables.metric_series(spark, base)}
    variables = {"services": ["checkout", "payment", "cart"], "min_severity": 17}
    return sql_query(spark, views, ERRORS_BY_SERVICE_PANEL, variables, epoch_ms("2026-03-01"), epoch_ms("2026-03-15"))


def log_known_formats(spark: SparkSession, base: str) -> DataFrame:
    """nginx access and error, PostgreSQL and Redis presets applied to every log row, those of third-party servers included."""
    rules = [r for fmt in ("nginx_access", "nginx_error", "postgresql", "redis") for r in pl.known_format_rules(fmt)]
    out = pl.run_rules(tables.logs(spark, base).unionByName(tables.server_logs(spark, base)), rules)
    return out.select("id", "ts_ns", "severity_text", "severity_number", "attrs_string", "attrs_number")


def log_database_formats(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes the log table of third-party servers with MongoDB and ClickHouse lines parsed."""
    parsed = publish(parse_database_logs(tables.server_logs(spark, base)), "server_logs", out, balance=False)
    return parsed.select("id", "ts_ns", "severity_text", "severity_number", "body", "component", "log_id", "thread_id", "query_id")
