"""Jobs that write tables: what they store, what they set aside, and that a repeated run adds nothing."""

import os

import pytest
from pyspark.sql import functions as F

import compare
from skylens.functions.timefn import epoch_ms
from skylens.operators import rollups
from skylens.plans import alerts, ingest, logs, metrics, traces
from skylens.sources.stored import read_runs

JOBS = [
    (ingest.ingest_log_files, ["log_records", "logs"]),
    (ingest.ingest_otlp_logs, ["logs", "quarantine"]),
    (ingest.ingest_otlp_metrics, ["metric_points", "metric_series", "quarantine"]),
    (ingest.ingest_otlp_spans, ["spans", "quarantine"]),
    (ingest.ingest_syslog, ["syslog", "rejected_lines"]),
    (logs.apply_retention, ["logs", "spans"]),
    (logs.build_resource_index, ["resource_index"]),
    (logs.log_rules_run, ["logs"]),
    (logs.promote_attribute, ["logs"]),
    (metrics.build_rollups, ["samples_5m", "samples_30m", "rollup_ranges"]),
    (metrics.build_series_index, ["series_index_1h", "series_index_6h", "series_index_1d", "series_index_1w"]),
    (traces.extract_exceptions, ["exceptions"]),
    (traces.span_metrics, ["span_metrics", "metric_points"]),
    (traces.tail_sample, ["trace_decisions", "sampled_spans"]),
]


def stored(spark, folder, table):
    """The rows of a stored table, with whatever columns its newest files have."""
    newest = spark.read.option("basePath", f"{folder}/{table}").parquet(f"{folder}/{table}/run=*/version=*")
    return read_runs(spark, f"{folder}/{table}", newest.drop("run", "version").schema)


@pytest.mark.parametrize("job, names", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_a_second_run_adds_nothing(spark, odd, tmp_path, job, names):
    out = str(tmp_path)
    first = compare.spark_rows(job(spark, odd, out))
    tables = {name: compare.spark_rows(stored(spark, out, name)) for name in names}
    assert sorted(os.listdir(out)) == sorted(names)
    assert compare.same(compare.spark_rows(job(spark, odd, out)), first)
    for name in names:
        assert compare.same(compare.spark_rows(stored(spark, out, name)), tables[name]), name


def test_what_is_set_aside(spark, odd, tmp_path):
    """Made-up batches that end halfway, one of them sent twice, beside the sample ones."""
    base, out = str(tmp_path / "in"), str(tmp_path / "out")
    cut = [("cut-1", 5, "logs", '{"resourceLogs": [{'), ("cut-1", 6, "logs", '{"resourceLogs": [{'), ("cut-2", 5, "traces", "{"), ("cut-3", 5, "metrics", '{"resourceMetrics"')]
    batches = spark.read.parquet(f"{odd}/otlp_batches.parquet")
    batches.select("batch_id", "received_ns", "signal", "payload").union(spark.createDataFrame(cut, "a string, b long, c string, d string")).write.parquet(f"{base}/otlp_batches.parquet")
    for job, signal in ((ingest.ingest_otlp_logs, "logs"), (ingest.ingest_otlp_spans, "traces"), (ingest.ingest_otlp_metrics, "metrics")):
        with_cut, without = job(spark, base, out), job(spark, odd)
        assert with_cut.count() == without.count() > 0, signal
    bad = stored(spark, out, "quarantine").where("batch_id like 'cut-%'").collect()
    assert sorted(r["batch_id"] for r in bad) == ["cut-1", "cut-2", "cut-3"] and all(r["reason"] for r in bad)

    ingest.ingest_syslog(spark, odd, out)
    lines = spark.read.parquet(f"{odd}/raw_lines.parquet").where("file_path like '%/syslog'")
    kept = lines.where(F.col("line").rlike(r"^[A-Z][a-z]{2} +\d+ [\d:]{8} \S+ docker/[^\[\s]+\[\d+\]: ")).count()
    assert stored(spark, out, "rejected_lines").first()["rejected"] == lines.count() - kept


def test_written_rows_are_whole(spark, odd, tmp_path):
    out = str(tmp_path)
    counts = {(r["signal"], r["tier"]): r["rows"] for r in logs.apply_retention(spark, odd, out).collect()}
    for signal in ("logs", "spans"):
        tiers = {r["tier"]: r["count"] for r in stored(spark, out, signal).groupBy("tier").count().collect()}
        assert tiers == {t: counts[signal, t] for t in ("hot", "cold") if counts[signal, t]}
    decisions = traces.tail_sample(spark, odd, str(tmp_path / "sample"))
    spans = stored(spark, str(tmp_path / "sample"), "sampled_spans")
    assert spans.count() == decisions.agg(F.sum("kept_spans")).first()[0] > 0


def test_replay_skips_maintenance(spark, odd, tmp_path):
    """A made-up pod is over its limit on 7 March from 07:30 to 08:30, inside a window for all rules, and again at 12:00."""
    base = str(tmp_path)
    spark.read.parquet(f"{odd}/maintenance_windows.parquet").write.parquet(f"{base}/maintenance_windows.parquet")
    minutes = [*range(epoch_ms("2026-03-07T07:30:00"), epoch_ms("2026-03-07T08:30:00"), 60_000), epoch_ms("2026-03-07T12:00:00")]
    spark.createDataFrame([("k8s_pod_cpu_utilization", 1, t, 0.95) for t in minutes], "metric string, fingerprint long, ts_ms long, value double").write.parquet(f"{base}/metric_points.parquet")
    series = spark.createDataFrame([("k8s_pod_cpu_utilization", 1, 0, {"k8s_pod_name": "p"})], "metric string, fingerprint long, ts_ms long, labels map<string,string>")
    series.write.parquet(f"{base}/metric_series.parquet")
    noon = epoch_ms("2026-03-07T12:00:00")
    for _ in range(2):
        found = [tuple(r) for r in alerts.alert_replay(spark, base, f"{base}/out").orderBy("eval_ts").collect()]
        assert found == [(noon + 180_000, "p", "firing", 0.95), (noon + 480_000, "p", "inactive", None)]
    assert stored(spark, f"{base}/out", "alert_history").count() == 2


def test_rollups_answer_only_what_they_cover(spark, odd, tmp_path):
    folder, hour = str(tmp_path), 3_600_000
    points = spark.read.parquet(f"{odd}/metric_points.parquet")
    start, end = epoch_ms("2026-03-01"), epoch_ms("2026-03-15")

    def answer(source):
        return compare.spark_rows(rollups.range_aggregates(source, folder, start, end, 21_600))

    want = answer(points)
    rollups.roll_up(points, folder, start + 5 * hour, start + 50 * hour)
    rollups.roll_up(points, folder, start + 50 * hour, start + 100 * hour)
    rollups.roll_up(points, folder, start + 200 * hour, end)
    assert rollups.rolled_up(spark, folder) == [(start + 5 * hour, start + 100 * hour), (start + 200 * hour, end)]
    assert compare.same(answer(points), want)
    # Without the raw samples of the covered ranges the answer is the same, so the stored rows were read.
    rest = points.where(~F.col("ts_ms").between(start + 5 * hour, start + 100 * hour - 1) & (F.col("ts_ms") < start + 200 * hour))
    assert compare.same(answer(rest), want)
    with pytest.raises(ValueError):
        rollups.roll_up(points, folder, start, start + 6 * hour)
    late = points.unionByName(points.where(F.col("ts_ms").between(start + 60 * hour, start + 61 * hour)))
    rollups.roll_up(late, folder, start + 50 * hour, start + 100 * hour)
    fresh = compare.spark_rows(rollups.range_aggregates(late, str(tmp_path / "none"), start, end, 21_600))
    assert compare.same(answer(late), fresh)


def test_few_span_metrics_for_each_task_that_writes_samples(spark, tmp_path, monkeypatch):
    """Made-up spans, each in a minute of its own."""
    base, out, n = str(tmp_path / "in"), str(tmp_path / "out"), 4000
    ts = F.lit(epoch_ms("2026-03-01") * 1_000_000) + F.col("id") * 60_000_000_000
    columns = [ts.alias("ts_ns"), F.lit("shop").alias("service"), F.lit("GET /").alias("name"), F.lit(2).alias("kind"), F.lit(0).alias("status_code"), F.col("id").alias("duration_ns")]
    spark.range(n).select(*columns).write.parquet(f"{base}/spans.parquet")
    monkeypatch.setattr(traces, "METRICS_PER_TASK", 500, raising=False)
    assert traces.span_metrics(spark, base, out).count() == n
    task = F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)
    samples = [r["count"] for r in stored(spark, out, "metric_points").groupBy(task).count().collect()]
    assert sum(samples) == 21 * n
    assert max(samples) < 2 * 21 * 500
