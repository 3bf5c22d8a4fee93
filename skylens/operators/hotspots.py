"""Where failures begin and where time is spent, from the parent links of spans."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylens.operators.traces import distinct_spans
from skylens.session import store


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def tops(links: DataFrame) -> DataFrame:
    """(trace_id, span_id, top): the last span on the way up from each span that has a link.

    ``links`` has trace_id, span_id and up. Every round doubles how far a span sees, so
    a chain of n links takes log2(n) rounds, and spans that see their top are set aside.
    A way that runs into a circle ends just before the first span that it would pass again.
    """
    ways = store(links.select("trace_id", "span_id", F.col("up").alias("top")), "links")
    largest = ways.groupBy("trace_id").count().agg(F.max("count")).first()[0] or 0
    done, left = [], ways
    for _ in range(math.ceil(math.log2(largest + 1)) + 1):
        further = _union([*done, left]).select("trace_id", F.col("span_id").alias("top"), F.col("top").alias("next"))
        seen = store(left.join(further, ["trace_id", "top"], "left").select("trace_id", "span_id", "top", "next"), "steps")
        done.append(seen.where("next is null").select("trace_id", "span_id", "top"))
        left = seen.where("next is not null").select("trace_id", "span_id", F.col("next").alias("top"))
        if left.isEmpty():
            return _union(done)
    # What is left has gone round a circle, so the spans seen now are all the circles' members.
    circle = store(left.select("trace_id", F.col("top").alias("span_id")).distinct(), "circles")
    before = links.join(circle, ["trace_id", "span_id"])  # each member and the one it leads to
    entries = tops(links.join(left.select("trace_id", "span_id"), ["trace_id", "span_id"], "left_semi").join(circle, ["trace_id", "span_id"], "left_anti"))
    entries = entries.unionByName(circle.withColumn("top", F.col("span_id")))
    last = before.select("trace_id", F.col("up").alias("top"), F.col("span_id").alias("last"))
    return _union([*done, entries.join(last, ["trace_id", "top"]).select("trace_id", "span_id", F.col("last").alias("top"))])


def error_origins(spans: DataFrame) -> DataFrame:
    """Failures by the operation where they began and the one where they surfaced.

    A failure begins at a failed span without a failed child and surfaces at the last
    failed span on the unbroken way up. Columns: origin_service, origin_name,
    surface_service, surface_name, failures, traces.
    """
    failed = store(distinct_spans(spans).where("has_error").select("trace_id", "span_id", "parent_span_id", "service", "name"), "failed")
    parent = failed.select("trace_id", F.col("span_id").alias("up"))
    links = failed.where("parent_span_id <> span_id").select("trace_id", "span_id", F.col("parent_span_id").alias("up")).join(parent, ["trace_id", "up"])
    links = store(links.select("trace_id", "span_id", "up"), "failed-links")
    origins = failed.join(links.select("trace_id", F.col("up").alias("span_id")), ["trace_id", "span_id"], "left_anti")
    found = origins.join(tops(links), ["trace_id", "span_id"], "left").select(
        "trace_id", F.col("service").alias("origin_service"), F.col("name").alias("origin_name"), F.coalesce("top", "span_id").alias("span_id"))
    surface = failed.select("trace_id", "span_id", F.col("service").alias("surface_service"), F.col("name").alias("surface_name"))
    return found.join(surface, ["trace_id", "span_id"]).groupBy("origin_service", "origin_name", "surface_service", "surface_name").agg(
        F.count(F.lit(1)).alias("failures"), F.count_distinct("trace_id").alias("traces"))


def operation_self_time(spans: DataFrame) -> DataFrame:
    """Each operation's own time: what no child covers of its spans, overlapping children counted once.

    Columns: service, name, spans, total_ms, self_ms, self_pct.
    """
    one = distinct_spans(spans).select("trace_id", "span_id", "parent_span_id", "service", "name", F.col("ts_ns").alias("start"), (F.col("ts_ns") + F.col("duration_ns")).alias("end"))
    parent = one.select("trace_id", "span_id", F.col("start").alias("low"), F.col("end").alias("high"))
    child = one.where("parent_span_id <> span_id").select("trace_id", F.col("parent_span_id").alias("span_id"), "start", "end")
    inside = child.join(parent, ["trace_id", "span_id"]).select(
        "trace_id", "span_id", F.greatest("start", "low").alias("start"), F.least("end", "high").alias("end")).where("end > start")
    earlier = Window.partitionBy("trace_id", "span_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.col("start"))), F.lit(0))
    covered = inside.withColumn("new", new).groupBy("trace_id", "span_id").agg(F.sum("new").alias("covered"))
    own = one.join(covered, ["trace_id", "span_id"], "left").withColumn("total", F.col("end") - F.col("start"))
    out = own.groupBy("service", "name").agg(
        F.count(F.lit(1)).alias("spans"), (F.sum("total") / 1e6).alias("total_ms"),
        (F.sum(F.col("total") - F.coalesce("covered", F.lit(0))) / 1e6).alias("self_ms"))
    return out.withColumn("self_pct", F.try_divide(F.col("self_ms") * 100, F.col("total_ms")))
