"""Failure origins, own time, JSON conditions, latency quantiles and formulas on made-up rows with answers worked out by hand."""

import json
import random

import pytest
from skylens.operators import hotspots
from skylens.operators import metrics as mt
from skylens.plans import logs, metrics, traces

SPAN = "trace_id string, span_id string, parent_span_id string, service string, name string, has_error boolean, ts_ns long, duration_ns long"


def spans(spark, rows):
    """Made-up spans (span, parent, failed, start ms, length ms) of one trace; every span is its own service."""
    ms = 1_000_000
    return spark.createDataFrame([("t", s, p, s, "op", e, a * ms, d * ms) for s, p, e, a, d in rows], SPAN)


def origins(found):
    return sorted((r["origin_service"], r["surface_service"], r["failures"]) for r in found.collect())


def test_failures_surface_at_the_last_failed_caller(spark):
    rows = [("a", "", True, 0, 9), ("b", "a", True, 0, 9), ("c", "b", True, 0, 9), ("c", "b", True, 0, 9), ("d", "a", False, 0, 9),
            ("e", "d", True, 0, 9), ("f", "gone", True, 0, 9), ("g", "g", True, 0, 9)]
    assert origins(hotspots.error_origins(spans(spark, rows))) == [("c", "a", 1), ("e", "e", 1), ("f", "f", 1), ("g", "g", 1)]


def test_long_chains_and_circles(spark):
    chain = [(f"n{i:03d}", f"n{i - 1:03d}" if i else "", True, 0, 1) for i in range(300)]
    circle = [("x", "z", True, 0, 1), ("y", "x", True, 0, 1), ("z", "y", True, 0, 1), ("p", "x", True, 0, 1), ("q", "p", True, 0, 1)]
    # q goes up to p, x, z and y; the next would be x again.
    assert origins(hotspots.error_origins(spans(spark, chain + circle))) == [("n299", "n000", 1), ("q", "y", 1)]


def test_own_time_counts_overlapping_children_once(spark):
    rows = [("p", "", False, 0, 100), ("a", "p", False, 10, 30), ("b", "p", False, 30, 30), ("c", "p", False, 95, 50), ("d", "p", False, 200, 10), ("e", "p", False, 15, 5), ("z", "p", False, 20, 0)]
    found = {r["service"]: (r["total_ms"], r["self_ms"], r["self_pct"]) for r in hotspots.operation_self_time(spans(spark, rows)).collect()}
    assert found["p"] == (100.0, 45.0, 45.0) and found["c"] == (50.0, 50.0, 100.0) and found["z"] == (0.0, 0.0, None)


def test_exception_lookup_opens_the_newest_of_the_largest_group(spark, tmp_path):
    event = lambda t, kind: ("exception", t, {"exception.type": kind, "exception.message": "m", "exception.stacktrace": f"at {t}"})
    rows = [("t1", "s1", "x", 1, [event(5, "A"), event(9, "B")]), ("t2", "s2", "x", 1, [event(7, "A")]), ("t0", "s3", "x", 1, [event(7, "A")])]
    table = spark.createDataFrame(rows, "trace_id string, span_id string, service string, ts_ns long, events array<struct<name:string,ts_ns:long,attrs:map<string,string>>>")
    table.write.parquet(f"{tmp_path}/spans.parquet")
    found = {r["lookup"]: r for r in traces.exception_lookup(spark, str(tmp_path)).collect()}
    assert sorted(found) == ["error_id", "group_time"] and found["error_id"][1:] == found["group_time"][1:]
    assert (found["error_id"]["trace_id"], found["error_id"]["ts_ns"], found["error_id"]["type"]) == ("t0", 7, "A")
    none = tmp_path / "none"
    table.where("false").write.parquet(f"{none}/spans.parquet")
    assert traces.exception_lookup(spark, str(none)).count() == 0


DOCUMENT = {"level": "error", "status": "200", "n": 7, "on": True, "user": {"tags": ["us", 1], "scores": [[1, 2.25], 3, []], "x.y": None}, "items": [{"id": 1}, {"id": "2"}, {}]}


def test_json_conditions_are_counted_by_hour(spark, tmp_path):
    hour = 3_600_000_000_000
    bodies = [(hour, json.dumps({"level": "error", "status": 500})), (hour + 5, json.dumps({"level": "error", "user": None})), (2 * hour, "{broken"), (0, "{}"), (hour, "[1]")]
    table = spark.createDataFrame([(t, b, {"service.name": "s"}) for t, b in bodies] + [(hour, "{}", {})], "ts_ns long, body string, resource map<string,string>")
    table.write.parquet(f"{tmp_path}/logs.parquet")
    found = sorted((r["condition"], r["ts"], r["value"]) for r in logs.json_log_metrics(spark, str(tmp_path)).collect())
    assert found == [("anonymous", 3_600_000, 1.0), ("bad_status", 3_600_000, 1.0), ("error", 3_600_000, 2.0)]


def test_failed_calls_are_compared_only_where_there_are_some(spark, tmp_path):
    rows = [("s", False, 10), ("s", False, 20), ("s", True, 45)]
    table = [("t", "x", "", s, "op", e, 5, d * 1_000_000) for s, e, d in rows] + [("t", "y", "", "s", "op", False, 3_600_000_000_005, 1_000_000)]
    spark.createDataFrame(table, SPAN).write.parquet(f"{tmp_path}/spans.parquet")
    found = {(r["formula"], r["ts"]): r["value"] for r in metrics.formula_failed_calls(spark, str(tmp_path)).collect()}
    assert found == {("extra_ms", 0): 30.0, ("error_pct", 0): pytest.approx(100 / 3), ("error_pct", 3_600_000): 0.0}


def test_latency_quantiles_ignore_counter_resets(spark, tmp_path):
    """Made-up buckets of one server: 10 requests up to 100 ms and 10 up to 200 ms, then a restart."""
    labels = {1: "100", 2: "200", 3: "+Inf"}
    counts = {0: (5, 5, 5), 300: (15, 25, 25), 600: (1, 1, 1)}
    points = [("http_server_duration_bucket", f, t * 1000, float(c)) for t, row in counts.items() for f, c in zip(labels, row)]
    spark.createDataFrame(points, "metric string, fingerprint long, ts_ms long, value double").write.parquet(f"{tmp_path}/metric_points.parquet")
    series = [("http_server_duration_bucket", f, 0, {"service_name": "s", "le": le}) for f, le in labels.items()]
    spark.createDataFrame(series, "metric string, fingerprint long, ts_ms long, labels map<string,string>").write.parquet(f"{tmp_path}/metric_series.parquet")
    found = {(r["ts"], r["quantile"]): r["value"] for r in metrics.http_latency_quantiles(spark, str(tmp_path)).collect()}
    assert found == {(300_000, "p50"): 100.0, (300_000, "p90"): pytest.approx(180.0), (300_000, "p95"): pytest.approx(190.0), (300_000, "p99"): pytest.approx(198.0)}


def test_quantiles_never_fall(spark):
    rng = random.Random(2)
    rows = [(g, le, sum(rng.choice([0, 0, 1, 3]) / 300 for _ in range(i + 1)) + i / 7) for g in range(60) for i, le in enumerate(["5", "10", "50", "+Inf"])]
    qs = {f"q{i}": i / 20 for i in range(21)}
    for r in mt.bucket_quantiles(spark.createDataFrame(rows, "g int, le string, value double"), ["g"], qs, slack=1e-9).collect():
        values = [r[q] for q in qs]
        assert values == sorted(values)
