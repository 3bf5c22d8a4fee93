"""Alert evaluation and alert-history operators on rows built here."""

import pytest
from pyspark.sql import functions as F

from skylens.operators import alerts as al

HISTORY = "rule_id string, fingerprint long, ts_ms long, state string, overall_state string, overall_state_changed boolean"


def test_stats_pair_each_firing_with_next_resolution(spark):
    rows = [
        ("r", 1, 0, "firing", "firing", True),
        ("r", 1, 60_000, "inactive", "inactive", True),
        ("r", 1, 300_000, "firing", "firing", True),
        ("r", 1, 480_000, "inactive", "inactive", True),
        ("r", 1, 900_000, "firing", "firing", True),
    ]
    h = spark.createDataFrame(rows, HISTORY)
    pairs = al.firing_resolutions(h)
    agg = pairs.agg(F.count(F.lit(1)), F.avg((F.col("resolved_ms") - F.col("fired_ms")) / 1000.0)).first()
    assert agg[0] == 3 and agg[1] == pytest.approx(120.0)


def test_notifications_firing_resend_resolved(spark):
    hour = 3_600_000
    rows = [
        ("r", 1, 0, "pending", "pending", True),
        ("r", 1, hour, "firing", "firing", True),
        ("r", 1, 2 * hour, "firing", "firing", False),
        ("r", 1, 10 * hour, "inactive", "inactive", True),
        ("r", 1, 11 * hour, "firing", "firing", True),
    ]
    h = spark.createDataFrame(rows, HISTORY)
    out = sorted((r["ts_ms"] // hour, r["kind"]) for r in al.notifications(h, end_ms=14 * hour, resend_s=4 * 3600).collect())
    assert out == [(1, "firing"), (5, "resend"), (9, "resend"), (10, "resolved"), (11, "firing")]


def test_match_types_and_min_points(spark):
    pts = spark.createDataFrame(
        [("m", 1, t, v) for t, v in enumerate([1.0, 5.0, 3.0])] + [("m", 2, 0, 9.0)],
        "metric string, fingerprint long, ts long, value double",
    )
    rules = spark.createDataFrame(
        [
            ("any", "m", "1", "1", 4.0, 0),
            ("all_below", "m", "2", "2", 6.0, 0),
            ("avg", "m", "1", "3", 2.0, 0),
            ("sum", "m", "5", "4", 9.0, 0),
            ("last", "m", "4", "5", 3.0, 0),
            ("min2", "m", "1", "1", 0.0, 2),
        ],
        "rule_id string, metric string, op string, match_type string, target double, min_points int",
    )
    out = {(r["rule_id"], r["fingerprint"]): r["value"] for r in al.window_matches(pts, ["fingerprint"], F.lit(1), rules).collect()}
    assert out[("any", 1)] == 5.0 and out[("any", 2)] == 9.0
    assert out[("all_below", 1)] == 5.0 and ("all_below", 2) not in out
    assert out[("avg", 1)] == 3.0 and out[("sum", 1)] == 9.0 and out[("sum", 2)] == 9.0
    assert ("last", 1) not in out and out[("last", 2)] == 9.0
    assert ("min2", 1) in out and ("min2", 2) not in out


def test_absent_periods(spark):
    minute = 60_000
    ts = spark.createDataFrame([(5 * minute + 10,), (40 * minute,)], "ts_ms long")
    out = sorted(tuple(r) for r in al.absent_periods(ts, 0, 60 * minute, 10).collect())
    assert out == [(0, 5 * minute, None), (16 * minute, 40 * minute, 5 * minute + 10), (51 * minute, 60 * minute, 40 * minute)]


def test_maintenance_recurring_crosses_midnight(spark):
    windows = spark.createDataFrame(
        [("w", "nightly", [], "UTC", None, None, ("2026-03-01 23:30:00", None, 3600, "daily", []))],
        "window_id string, name string, rule_ids array<string>, timezone string, start_local string, end_local string, "
        "recurrence struct<start_time:string, end_time:string, duration_s:bigint, repeat_type:string, repeat_on:array<string>>",
    )
    base = 1772323200000
    evals = spark.createDataFrame([("r", base + m * 60_000) for m in range(0, 3 * 24 * 60)], "rule_id string, t long")
    hits = al.suppressed_evaluations(evals, windows)
    # Nights of 1 and 2 March are whole (59 inside each); the third is cut at the end of the evaluations.
    assert hits.count() == 59 + 59 + 29


def test_convert_unit(spark):
    df = spark.createDataFrame([(5.0, "gbytes", "bytes"), (2.0, "s", "ms"), (10.0, "KBs", "Bps"), (3.0, "ms", "bytes"), (1.0, "", "")], "v double, a string, b string")
    got = [r[0] for r in df.select(al.convert_unit(F.col("v"), F.col("a"), F.col("b"))).collect()]
    assert got == [5 * 1024**3, 2000.0, 10_000.0, 3.0, 1.0]
