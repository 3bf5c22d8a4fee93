"""Trace neighbourhoods, alert value formatting and seasonal anomaly scores on built inputs."""

import pytest
from pyspark.sql import functions as F

from skylens.operators import alerts as al
from skylens.operators import traces as tr
from skylens.operators.anomaly import anomaly_matches, seasonal_scores
from skylens.plans.alerts import anomaly_alert

SPANS = "trace_id string, span_id string, parent_span_id string, service string, name string, ts_ns long, duration_ns long"


def test_neighbourhood_ancestors_siblings_descendants(spark):
    # root -> a -> b(target) -> c -> d ; a -> s (sibling branch of b) ; b -> e
    edges = [("root", ""), ("a", "root"), ("b", "a"), ("s", "a"), ("c", "b"), ("d", "c"), ("e", "b")]
    spans = spark.createDataFrame([("t", s, p, "svc", s, 0, 1) for s, p in edges], SPANS)
    tree = tr.trace_tree(spans)
    targets = spark.createDataFrame([("t", "b")], "trace_id string, span_id string")
    out = tr.trace_neighbourhood(spans, targets, tree, levels_up=5, levels_down=5, budget=100).collect()
    got = {r["span_id"]: r["level"] for r in out}
    assert got == {"b": 0, "a": -1, "root": -2, "s": 0, "c": 1, "e": 1, "d": 2}
    assert {r["span_id"]: r["depth"] for r in out}["d"] == 4
    small = tr.trace_neighbourhood(spans, targets, tree, budget=3).collect()
    assert sorted(r["rank"] for r in small) == [1, 2, 3]


def test_a_parent_of_very_many_targets_stays_within_the_budget(spark):
    """Made-up trace: 20,000 failed children of one span, one of which has 50 children with one child each."""
    names = [f"c{i:05d}" for i in range(20_000)]
    edges = [("top", ""), ("p", "top")] + [(c, "p") for c in names] + [(f"d{i:02d}", "c00007") for i in range(50)] + [(f"e{i:02d}", f"d{i:02d}") for i in range(50)]
    spans = spark.createDataFrame([("t", s, p, "svc", s, 0, 1) for s, p in edges], SPANS)
    targets = spark.createDataFrame([("t", c) for c in names], "trace_id string, span_id string")
    found = tr.trace_neighbourhood(spans, targets, budget=8)
    assert found.count() == 8 * len(names) and found.agg(F.max("rank")).first()[0] == 8
    rows = found.where("target_span_id = 'c19999'").orderBy("rank").collect()
    assert [r["span_id"] for r in rows] == ["c19999", "p", "top", *names[:5]]
    alone = tr.trace_neighbourhood(spans, targets.where("span_id = 'c00007'"), levels_up=1, budget=20_040).orderBy("rank").collect()
    assert [r["span_id"] for r in alone][-39:-37] == ["d00", "d01"] and len(alone) == 20_040


@pytest.mark.parametrize(
    "value,unit,text",
    [(573.0, "ms", "573 ms"), (1.2 * 1024**3, "bytes", "1.2 GiB"), (90.0, "s", "1.5 min"), (2.5, "", "2.5"), (float("nan"), "ms", "NaN"), (2048.0, "Bps", "2 KiB/s")],
)
def test_format_value(spark, value, unit, text):
    df = spark.createDataFrame([(value, unit)], "v double, u string")
    assert df.select(al.format_value(F.col("v"), F.col("u"))).first()[0] == text


def test_seasonal_scores_flag_a_spike(spark):
    hour, day = 3_600_000, 86_400_000
    start = 1772323200000 + 4 * day
    rows = []
    for h in range(5 * 24):
        ts = 1772323200000 + h * hour
        v = 10.0 + (h % 24)
        if ts == start + 12 * hour:
            v += 60.0
        rows.append(("svc", ts, v))
    s = spark.createDataFrame(rows, "service string, ts long, value double")
    scores = seasonal_scores(s, ["service"], start, start + day, 86_400, 3_600)
    got = {r["ts"]: r for r in scores.collect()}
    spike = got[start + 12 * hour]
    assert spike["score"] > 3 and abs(got[start + 5 * hour]["score"]) < 1
    assert all(r["lower"] >= 0 for r in got.values())
    fired = anomaly_matches(scores, ["service"], "1", "1", 3.0).collect()
    assert [r["ts"] for r in fired] == [start + 12 * hour]


def test_sparse_series_are_predicted_on_every_day(spark):
    hour, day, start = 3_600_000, 86_400_000, 1772323200000
    # One point a day at changing hours, none on day 2, and a spike on day 5.
    values = {0: 10.0, 1: 12.0, 3: 11.0, 4: 10.0, 5: 400.0}
    rows = [(None, start + d * day + (7 * d % 24) * hour, v) for d, v in values.items()]
    s = spark.createDataFrame(rows, "service string, ts long, value double")
    scores = seasonal_scores(s, ["service"], start, start + 6 * day, 86_400, 3_600, period_s=86_400)
    got = {(r["ts"] - start) // day: r for r in scores.collect()}
    assert sorted(got) == [0, 1, 3, 4, 5]
    assert got[0]["predicted"] is None and got[0]["score"] is None
    assert got[1]["predicted"] == pytest.approx(10.0)  # the only earlier season
    assert got[3]["predicted"] == pytest.approx(11.0)  # days 1 and 0 level at 11, as is day 3 itself
    # Day 5: base (10 + 11 + 12) / 3, level shift 205 - 11.5, deviation of 10 and 400.
    assert got[5]["predicted"] == pytest.approx(204.5) and got[5]["score"] == pytest.approx(195.5 / 195)


def test_anomaly_rules_fire_on_their_own_metric(spark, tmp_path):
    # The samples are made up: a gauge that repeats every day and jumps once on day 9.
    hour, start, jump = 3_600_000, 1772323200000, 9 * 24 + 5
    points = [("queue_depth", "f", start + h * hour, 10.0 + h % 24 + 90 * (h == jump)) for h in range(14 * 24)]
    spark.createDataFrame(points, "metric string, fingerprint string, ts_ms long, value double").write.parquet(f"{tmp_path}/metric_points.parquet")
    spark.createDataFrame([("f", "queue_depth", start, "Gauge", "Unspecified", {"queue": "orders"})], "fingerprint string, metric string, ts_ms long, type string, temporality string, labels map<string,string>").write.parquet(f"{tmp_path}/metric_series.parquet")
    rule = ("a", "queue_depth", {"queue": "orders"}, ["queue"], "avg", "max", "1", "1", 3.0, "daily", False)
    spark.createDataFrame([rule], "rule_id string, metric string, filters map<string,string>, group_by array<string>, time_agg string, space_agg string, op string, match_type string, target double, anomaly_season string, disabled boolean").write.parquet(f"{tmp_path}/alert_rules.parquet")
    fired = anomaly_alert(spark, str(tmp_path)).collect()
    assert [(r["rule_id"], r["labels"], r["ts"]) for r in fired] == [("a", {"queue": "orders"}, start + jump * hour)]
