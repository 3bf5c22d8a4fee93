"""Reports without reference SQL, checked on rows built here or against exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from skylens.operators import exceptions as exc
from skylens.operators import services as svc
from skylens.operators import traces as tr
from skylens.operators.tabular import normalize_label_keys
from skylens.plans import traces as plan_traces

SPANS = (
    "trace_id string, span_id string, parent_span_id string, service string, name string, ts_ns long, duration_ns long, "
    "has_error boolean, attrs_string map<string,string>, attrs_number map<string,double>, attrs_bool map<string,boolean>, "
    "resource map<string,string>, events array<struct<name:string,ts_ns:bigint,attrs:map<string,string>>>"
)


def test_trace_detail_merges_attributes(spark):
    rows = [
        ("t", "a", "", "s", "n", 1, 2, True, {"k": "str", "only_s": "x"}, {"k": 1.0, "code": 200.0, "f": 1.5}, {"b": True, "code": False}, {"k": "res"}, []),
        ("t", "b", "a", "s", "n", 1, 2, False, {}, {}, {}, {}, []),
        ("u", "c", "", "s", "n", 1, 2, False, {}, {}, {}, {}, []),
    ]
    df = spark.createDataFrame(rows, SPANS)
    out = {r["span_id"]: r["attributes"] for r in tr.trace_detail(df, tr.error_traces(df)).collect()}
    assert set(out) == {"a", "b"}
    assert out["a"] == {"k": "res", "only_s": "x", "code": "200", "f": "1.5", "b": "true"}


def test_exceptions_group_and_escape(spark):
    def ev(t, typ, msg, esc):
        attrs = {"exception.type": typ, "exception.message": msg, "exception.escaped": esc}
        return ("exception", t, {k: v for k, v in attrs.items() if v is not None})

    rows = [
        ("t", "a", "", "pay", "n", 1, 2, True, {}, {}, {}, {}, [ev(10, "E", "m", "TRUE"), ("log", 11, {})]),
        ("t", "a", "", "pay", "n", 1, 2, True, {}, {}, {}, {}, [ev(10, "E", "m", "TRUE")]),
        ("t", "b", "", "pay", "n", 1, 2, True, {}, {}, {}, {}, [ev(20, "E", None, None)]),
        ("t", "c", "", "pay", "n", 1, 2, True, {}, {}, {}, {}, [ev(30, "E", None, "false")]),
    ]
    df = spark.createDataFrame(rows, SPANS)
    found = exc.extract_exceptions(df).collect()
    assert len(found) == 4 and len({r["error_id"] for r in found}) == 4
    by_span = {}
    for r in found:
        by_span.setdefault(r["span_id"], []).append(r)
    assert by_span["a"][0]["escaped"] is True and by_span["c"][0]["escaped"] is False
    assert by_span["a"][0]["group_id"] == by_span["a"][1]["group_id"]
    assert by_span["b"][0]["group_id"] == by_span["c"][0]["group_id"] != by_span["a"][0]["group_id"]
    groups = {(r["type"], r["message"]): r["count"] for r in exc.exception_groups(exc.extract_exceptions(df)).collect()}
    assert groups == {("E", "m"): 2, ("E", None): 2}


def test_normalize_label_keys_collisions(spark):
    df = spark.createDataFrame([({"a.b": "1", "a-b": "2", "a_b": "3", "1st-label": "x", "ok": "y"},)], "labels map<string,string>")
    got = df.select(normalize_label_keys(F.col("labels")).alias("l")).first()["l"]
    assert got == {"a_b": "2", "_1st_label": "x", "ok": "y"}


def test_span_latency_approx_within_rank_error(spark, sf001):
    spans = spark.read.parquet(f"{sf001}/spans.parquet")
    approx = {r["service"]: r for r in svc.span_latency_approx(spans).collect()}
    exact = spans.groupBy("service").agg(F.sort_array(F.collect_list(F.col("duration_ns") / 1e6)).alias("v")).collect()
    for r in exact:
        vals = r["v"]
        n = len(vals)
        for q, col in ((0.5, "p50_ms"), (0.99, "p99_ms")):
            lo = max(1, min(n, math.floor((q - 0.01) * n)))
            hi = max(1, min(n, math.ceil((q + 0.01) * n)))
            assert vals[lo - 1] <= approx[r["service"]][col] <= vals[hi - 1]
        assert approx[r["service"]]["calls"] == n


def test_distinct_users_approx_close(spark):
    rows = [("s", "2026-03-01 10:00:00", f"u-{i % 20000}") for i in range(60000)]
    df = spark.createDataFrame(rows, "service string, t string, user string").select(
        "service", F.to_timestamp("t").alias("event_time"), F.create_map(F.lit("user.id"), F.col("user")).alias("attrs_string")
    )
    r = svc.distinct_users_approx(df).first()
    assert abs(r["users"] - 20000) / 20000 <= 0.05 and r["rows"] == 60000


def test_tail_sample_share_of_remaining_traces(spark):
    rows = [(f"trace-{i:06d}", "s", False, 10) for i in range(20000)]
    df = spark.createDataFrame(rows, "trace_id string, span_id string, has_error boolean, duration_ns long")
    d = tr.tail_sample(df, percent=10.0)
    share = d.where(F.col("kept")).count() / 20000
    assert 0.09 <= share <= 0.11
    again = tr.tail_sample(df, percent=10.0)
    assert d.where("kept").select("trace_id").subtract(again.where("kept").select("trace_id")).count() == 0


def test_span_attribute_filters_on_sample(spark, sf001):
    got = {r["filter"]: r["matches"] for r in plan_traces.span_attribute_filters(spark, sf001).collect()}
    total = spark.read.parquet(f"{sf001}/spans.parquet").count()
    assert got["f4"] + got["f5"] == total and got["f2"] + got["f8"] == total


@pytest.mark.parametrize("q", [0.5, 0.99])
def test_sketch_quantile_report_is_within_one_percent(spark, sf001, q):
    from skylens.operators import metrics as mt
    from skylens.plans import metrics as plan_metrics

    out = plan_metrics.sketch_quantile(spark, sf001).collect()
    bins = mt.with_labels(spark.read.parquet(f"{sf001}/sketch_bins.parquet"), spark.read.parquet(f"{sf001}/metric_series.parquet"), ["service_name"])
    g = mt.SKETCH_GAMMA
    for r in out:
        rows = bins.where((F.col("service_name") == r["service_name"]) & (F.col("ts_ms") - F.pmod("ts_ms", F.lit(3600000)) == r["ts"])).collect()
        vals = []
        for b in rows:
            v = 0.0 if b["sign"] == 0 else (1 if b["sign"] > 0 else -1) * 2 * g ** b["bin"] / (g + 1)
            vals += [v] * b["count"]
        vals.sort()
        x = vals[max(math.ceil(q * len(vals)), 1) - 1]
        got = r["p50"] if q == 0.5 else r["p99"]
        assert abs(got - x) <= 0.01 * abs(x) + 1e-12
        assert r["n"] == len(vals)


def test_span_metrics_as_delta_samples(spark, sf001):
    spans = spark.read.parquet(f"{sf001}/spans.parquet")
    metrics = svc.span_metrics(spans)
    samples = svc.span_metrics_as_samples(metrics)
    calls = samples.where(F.col("metric") == "span_calls_total").agg(F.sum("value")).first()[0]
    inf = samples.where((F.col("metric") == "span_latency_bucket") & (F.col("labels")["le"] == "+Inf")).agg(F.sum("value")).first()[0]
    assert calls == inf == spans.count()
    les = {r[0] for r in samples.where(F.col("metric") == "span_latency_bucket").select(F.col("labels")["le"]).distinct().collect()}
    assert les == {"0.1", "1", "2", "6", "10", "50", "100", "250", "500", "1000", "1400", "2000", "5000", "10000", "20000", "50000", "60000", "+Inf"}
    per_fp = samples.groupBy("fingerprint").agg(F.countDistinct("metric", F.to_json("labels")).alias("n"))
    assert per_fp.where(F.col("n") > 1).count() == 0


def test_fingerprints_of_span_samples(spark):
    """They hash the metric and its sorted labels, also where labels are missing, but no labels are sorted row by row."""
    rows = [(60_000, "shop", "GET /", 2, 0, 3, 1.5, [1, 2, 3]), (60_000, None, None, None, None, 1, None, [0, 1]), (None, "", "é", -1, 2, 0, 0.0, None)]
    schema = "minute_ms long, service string, operation string, kind int, status_code int, calls long, duration_sum_ms double, bucket_counts array<long>"
    samples = svc.span_metrics_as_samples(spark.createDataFrame(rows, schema), [0.1, 1])
    assert "array_sort" not in samples._jdf.queryExecution().optimizedPlan().toString()
    by_labels = F.xxhash64("metric", F.array_sort(F.map_entries("labels")))
    assert samples.where(F.col("fingerprint") == by_labels).count() == samples.count() == 6 * len(rows)
    found = {(r["metric"], r["labels"].get("le")): r for r in samples.where("labels['service_name'] = 'shop'").collect()}
    labels = {"service_name": "shop", "operation": "GET /", "span_kind": "2", "status_code": "0"}
    assert {k: r["value"] for k, r in found.items()} == {
        ("span_calls_total", None): 3.0, ("span_latency_sum", None): 1.5, ("span_latency_count", None): 3.0,
        ("span_latency_bucket", "0.1"): 1.0, ("span_latency_bucket", "1"): 2.0, ("span_latency_bucket", "+Inf"): 3.0}
    assert all(r["labels"] == labels | ({"le": le} if le else {}) for (_, le), r in found.items())
