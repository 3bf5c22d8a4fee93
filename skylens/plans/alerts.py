"""Ready-made alert evaluation and alert-history reports over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylens.functions.timefn import DAY_S, HOUR_S, MINUTE_S, epoch_ms
from skylens.operators import alerts as al
from skylens.operators import metrics as mt
from skylens.operators.anomaly import SEASONS, anomaly_matches, seasonal_scores
from skylens.sources import tables
from skylens.sources.stored import publish

START = "2026-03-01"
END = "2026-03-15"


def _history(spark: SparkSession, base: str) -> DataFrame:
    return al.dedupe_history(tables.alert_history(spark, base))


def alert_replay(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Replay of rule r-01 (pod CPU above 0.9, any point in 5 minutes, 2 minutes behind) every minute.

    Evaluations inside a maintenance window of the rule are skipped. The state changes
    are written to the alert history.
    """
    pts = mt.samples(tables.metric_points(spark, base), "k8s_pod_cpu_utilization")
    per_fp = mt.time_agg(pts, "avg", MINUTE_S)
    per_pod = mt.space_agg(mt.with_labels(per_fp, tables.metric_series(spark, base), ["k8s_pod_name"]), ["k8s_pod_name"], "max")
    grid = al.evaluation_grid(spark, epoch_ms("2026-03-01T00:07:00"), epoch_ms(END), 60).withColumn("rule_id", F.lit("r-01"))
    skipped = al.suppressed_evaluations(grid, tables.maintenance_windows(spark, base)).select("t")
    evals = grid.join(skipped, "t", "left_anti").select("t")
    changes = al.replay_any_above(per_pod, ["k8s_pod_name"], evals, 0.9, window_s=300, delay_s=120, step_s=60)
    changes = changes.select("eval_ts", "k8s_pod_name", "state", "value")
    return publish(changes, "alert_history", out, "r-01", day=F.to_date(F.timestamp_millis("eval_ts")))


RULE_MATCH_IDS = [f"r-{i:02d}" for i in range(1, 13)]


def alert_rule_matches(spark: SparkSession, base: str) -> DataFrame:
    """Every match type and operator of rules r-01..r-12 on 5-minute series, one window per UTC day."""
    rules = tables.alert_rules(spark, base).where(F.col("rule_id").isin(*RULE_MATCH_IDS))
    rules = rules.select("rule_id", "metric", "op", "match_type", "target", "min_points")
    pts = tables.metric_points(spark, base).where(~F.isnan("value"))
    pts = pts.join(rules.select("metric").distinct(), "metric", "left_semi")
    series = mt.time_agg(pts, "avg", 300, keys=["metric", "fingerprint"])
    day = F.to_date(F.timestamp_millis(F.col("ts")))
    out = al.window_matches(series, ["fingerprint"], day, rules)
    return out.select("rule_id", "fingerprint", F.col("window").alias("day"), "value")


def alert_absent(spark: SparkSession, base: str) -> DataFrame:
    """No-data periods of rule r-03 (consumer lag of topic orders), absent for 10 minutes."""
    pts = tables.metric_points(spark, base).where(F.col("metric") == "kafka_consumer_group_lag")
    labelled = mt.with_labels(pts, tables.metric_series(spark, base), ["topic"]).where(F.col("topic") == "orders")
    return al.absent_periods(labelled.select("ts_ms"), epoch_ms("2026-03-01T00:10:00"), epoch_ms(END), 10)


def alert_notifications(spark: SparkSession, base: str) -> DataFrame:
    return al.notifications(_history(spark, base), epoch_ms(END), resend_s=4 * 3600)


def alert_maintenance(spark: SparkSession, base: str) -> DataFrame:
    """Evaluations of each rule suppressed by each maintenance window over the 14 days."""
    rules = tables.alert_rules(spark, base)
    return al.suppressed_counts(rules, tables.maintenance_windows(spark, base), epoch_ms(START), epoch_ms(END))


def _two_decimals(c):
    """Number with two decimals; NaN as 'NaN'."""
    return F.when(F.isnan(c), F.lit("NaN")).otherwise(F.format_string("%.2f", c))


def alert_annotations(spark: SparkSession, base: str) -> DataFrame:
    """Firing alerts with rule labels added and a filled summary text."""
    h = _history(spark, base).where((F.col("state") == "firing") & F.col("state_changed"))
    rules = tables.alert_rules(spark, base).select("rule_id", F.col("labels").alias("_rl"), "target")
    j = h.join(rules, "rule_id", "left")
    rule_labels = F.coalesce(F.col("_rl"), F.create_map().cast("map<string,string>"))
    labels = F.map_concat(F.col("labels"), F.map_filter(rule_labels, lambda k, v: ~F.map_contains_key(F.col("labels"), k)))
    summary = F.concat(
        F.col("rule_name"), F.lit(": value "), _two_decimals(F.col("value")), F.lit(" crosses "), _two_decimals(F.col("target"))
    )
    return j.select("rule_id", "fingerprint", "ts_ms", labels.alias("labels"), summary.alias("summary"))


def alert_timeline(spark: SparkSession, base: str) -> DataFrame:
    """State changes of rule r-03, newest first, with their total."""
    h = _history(spark, base).where((F.col("rule_id") == "r-03") & F.col("state_changed"))
    total = h.agg(F.count(F.lit(1)).alias("total")).withColumn("_k", F.lit(1))
    out = h.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    return out.select("fingerprint", "ts_ms", "state", "value", "total").orderBy(F.col("ts_ms").desc(), F.col("fingerprint").asc())


def alert_top_contributors(spark: SparkSession, base: str) -> DataFrame:
    h = _history(spark, base).where((F.col("state") == "firing") & F.col("state_changed") & (F.size("labels") > 0))
    out = h.groupBy("rule_id", "fingerprint").agg(
        F.max_by("labels", "ts_ms").alias("labels"), F.count(F.lit(1)).alias("firings")
    )
    return out.orderBy(F.col("firings").desc(), "rule_id", "fingerprint")


def alert_intervals(spark: SparkSession, base: str) -> DataFrame:
    return al.state_intervals(_history(spark, base), epoch_ms(END))


def alert_stats(spark: SparkSession, base: str) -> DataFrame:
    """Triggers and mean time to resolve per rule, this week against the week before."""
    pairs = al.firing_resolutions(_history(spark, base))
    mid, start, end = epoch_ms("2026-03-08"), epoch_ms(START), epoch_ms(END)
    period = F.when((F.col("fired_ms") >= mid) & (F.col("fired_ms") < end), F.lit("current")).when(
        (F.col("fired_ms") >= start) & (F.col("fired_ms") < mid), F.lit("previous")
    )
    out = pairs.withColumn("period", period).where(F.col("period").isNotNull())
    return out.groupBy("rule_id", "period").agg(
        F.count(F.lit(1)).alias("triggers"),
        F.avg((F.col("resolved_ms") - F.col("fired_ms")) / 1000.0).alias("avg_resolve_s"),
    )


def alert_trends(spark: SparkSession, base: str) -> DataFrame:
    """Firings and time to resolve per rule and day of the current week, next to the same weekday a week earlier."""
    return al.firing_trends(_history(spark, base), epoch_ms("2026-03-08"), days=7)


def alert_related_rows(spark: SparkSession, base: str) -> DataFrame:
    """Log rows behind each firing of rule r-13 (ERROR logs per service, 5-minute window)."""
    h = _history(spark, base).where((F.col("rule_id") == "r-13") & (F.col("state") == "firing") & F.col("state_changed"))
    alerts = h.select("fingerprint", F.col("ts_ms").alias("alert_ts_ms"), F.try_element_at("labels", F.lit("service.name")).alias("service"))
    logs = tables.logs(spark, base)
    return al.related_logs(alerts, logs, 300, "service.name", F.col("severity_text") == "ERROR")


def alert_current_state(spark: SparkSession, base: str) -> DataFrame:
    h = tables.alert_history(spark, base)
    out = h.groupBy("rule_id", "fingerprint").agg(
        F.min_by(F.struct("ts_ms", "state", "overall_state", "value"), F.struct(-F.col("ts_ms"), F.col("state"))).alias("_x")
    )
    return out.select("rule_id", "fingerprint", "_x.ts_ms", "_x.state", "_x.overall_state", "_x.value")


def convert_rule_targets(spark: SparkSession, base: str) -> DataFrame:
    r = tables.alert_rules(spark, base)
    return r.select(
        "rule_id", "target", "target_unit", "series_unit", al.convert_unit(F.col("target"), F.col("target_unit"), F.col("series_unit")).alias("converted")
    )


def format_alert_values(spark: SparkSession, base: str) -> DataFrame:
    """Each alert history value as text in its rule's series unit."""
    h = tables.alert_history(spark, base)
    rules = tables.alert_rules(spark, base).select("rule_id", "series_unit")
    j = h.join(rules, "rule_id", "left")
    return j.select("rule_id", "fingerprint", "ts_ms", "value", "series_unit", al.format_value(F.col("value"), F.col("series_unit")).alias("text"))


def _hourly_series(spark: SparkSession, base: str, metric: str, group_by, filters, time_agg: str = "rate", space_agg: str = "sum") -> DataFrame:
    """A metric per hour, filtered and grouped by labels; a rate is per second and follows the metric's temporality."""
    pts, series = mt.samples(tables.metric_points(spark, base), metric), tables.metric_series(spark, base)
    if time_agg in ("rate", "increase"):
        per_second = time_agg == "rate"
        delta = series.where(F.col("metric") == metric).agg(F.bool_or(F.col("temporality") == "Delta")).first()[0]
        if delta:
            per = mt.time_agg(pts, "sum", HOUR_S).withColumn("value", F.col("value") / F.lit(float(HOUR_S if per_second else 1)))
        else:
            per = mt.counter_rate(mt.time_agg(pts, "max", HOUR_S), HOUR_S, divide=per_second)
    else:
        per = mt.time_agg(pts, time_agg, HOUR_S)
    per = mt.with_labels(per, series, sorted(set(group_by) | set(filters)))
    for k, v in filters.items():
        per = per.where(F.col(k) == v)
    return mt.space_agg(per, list(group_by), space_agg)


def seasonal_anomaly(spark: SparkSession, base: str) -> DataFrame:
    """Daily-seasonal prediction, bounds and anomaly score of span call rates per service, for every day."""
    s = _hourly_series(spark, base, "span_calls_total", ["service_name"], {})
    return seasonal_scores(s, ["service_name"], epoch_ms(START), epoch_ms(END), SEASONS["daily"], HOUR_S, z=3.0, period_s=DAY_S)


def anomaly_alert(spark: SparkSession, base: str) -> DataFrame:
    """Firing series of every enabled anomaly rule on each day: score against the rule's z under its match type."""
    rules = (
        tables.alert_rules(spark, base)
        .where(F.col("anomaly_season").isNotNull() & ~F.coalesce("disabled", F.lit(False)) & F.col("metric").isNotNull())
        .select("rule_id", "metric", "filters", "group_by", "time_agg", "space_agg", "op", "match_type", "target", "anomaly_season")
        .dropDuplicates(["rule_id"])
        .collect()
    )
    out = spark.createDataFrame([], "rule_id string, labels map<string,string>, ts bigint, score double")
    for r in rules:
        by = list(r["group_by"] or [])
        s = _hourly_series(spark, base, r["metric"], by, dict(r["filters"] or {}), r["time_agg"] or "rate", r["space_agg"] or "sum")
        scores = seasonal_scores(s, by, epoch_ms(START), epoch_ms(END), SEASONS[r["anomaly_season"]], HOUR_S, period_s=DAY_S)
        scores = scores.withColumn("_day", F.floor(F.col("ts") / (DAY_S * 1000)))
        hits = anomaly_matches(scores, [*by, "_day"], r["op"], r["match_type"], float(r["target"]))
        labels = F.create_map(*[x for k in by for x in (F.lit(k), F.col(k))]) if by else F.create_map().cast("map<string,string>")
        out = out.unionByName(hits.select(F.lit(r["rule_id"]).alias("rule_id"), labels.alias("labels"), "ts", "score"))
    return out
