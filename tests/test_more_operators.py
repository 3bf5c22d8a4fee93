"""Grok, time layouts, severity ranges, presets, having, paging and exception lookups."""

import random

import pytest
from pyspark.sql import functions as F

from skylens.functions.fields import compare
from skylens.operators import exceptions as exc

LOGS = (
    "id string, ts_ns long, severity_text string, severity_number int, body string, "
    "attrs_string map<string,string>, attrs_number map<string,double>, attrs_bool map<string,boolean>, resource map<string,string>"
)


def logs(spark, rows):
    return spark.createDataFrame([(str(i), 0, "", 0, b, a, {}, {}, r) for i, (b, a, r) in enumerate(rows)], LOGS)


def test_server_lines_get_their_fields(spark, sf001):
    from skylens.plans.logs import log_known_formats
    from skylens.sources import tables

    # Lines that begin with a time or a process; others are banners, blank or cut off.
    lines = tables.server_logs(spark, sf001).where(r"body rlike '^[0-9]+[-/:.][0-9A-Z]+.*[0-9]:[0-9]{2}'").select("id", F.col("resource")["service.name"].alias("service")).distinct()
    fields = log_known_formats(spark, sf001).select("id", F.expr("coalesce(attrs_string['message'], attrs_string['url.path']) is not null").alias("parsed")).distinct()
    shares = dict(lines.join(fields, "id").groupBy("service").agg(F.avg(F.col("parsed").cast("int"))).collect())
    assert all(shares[s] > 0.98 for s in ("nginx", "postgresql", "redis"))


def test_starts_with_filter(spark):
    df = spark.createDataFrame([("GET /a",), ("POST /a",), (None,)], "name string")
    assert df.where(F.coalesce(compare(F.col("name"), "startswith", "GET"), F.lit(False))).count() == 1
    assert df.where(F.coalesce(compare(F.col("name"), "nstartswith", "GET"), F.lit(False))).count() == 1


def test_exception_count_and_lookup(spark):
    rows = [("e1", "g1", 10), ("e2", "g1", 20), ("e3", "g2", 30)]
    df = spark.createDataFrame(rows, "error_id string, group_id string, ts_ns long")
    assert exc.exception_group_count(df).first()["n_groups"] == 2
    assert exc.exception_lookup(df, group_id="g1", ts_ns=15).first()["error_id"] == "e1"
    assert exc.exception_lookup(df, error_id="e3").first()["ts_ns"] == 30


def test_signal_aggregate_matches_direct_answers(spark):
    from skylens.functions.fields import require_keys
    from skylens.operators.aggregate import signal_aggregate

    hour = 3_600_000_000_000
    rows = [("a", i * hour // 2, float(i), {"k": "x"} if i % 2 else {}) for i in range(8)] + [("b", 0, 10.0, {"k": "y"})]
    df = spark.createDataFrame(rows, "service string, ts_ns long, v double, attrs_string map<string,string>")
    got = {(r["service"], r["ts"]): r["value"] for r in signal_aggregate(df, ["service"], "count", step_s=3600).collect()}
    assert got[("a", 0)] == 2.0 and got[("b", 0)] == 1.0 and len(got) == 5
    rate = {r["service"]: r["value"] for r in signal_aggregate(df, ["service"], "rate", step_s=60, table=True, per_minute=True).collect()}
    assert rate == {"a": 8.0, "b": 1.0}
    p50 = {r["service"]: r["value"] for r in signal_aggregate(df, ["service"], "p50", F.col("v"), table=True).collect()}
    assert p50["a"] == 3.5
    rs = {(r["service"], r["ts"]): r["value"] for r in signal_aggregate(df, ["service"], "rate_sum", F.col("v"), step_s=3600).collect()}
    assert rs[("a", 0)] == pytest.approx(1.0 / 3600)
    assert df.where(require_keys([("attrs_string", "k")])).count() == 5
