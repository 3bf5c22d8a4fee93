"""Trace operators: summaries, lists, details, trees and sampling.

A span belongs to a trace (``trace_id``) and points at its parent through
``parent_span_id``; '' or NULL marks a root. Rows that repeat
(trace_id, span_id) are copies of one span.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylens.functions.numbers import number_text
from skylens.functions.fields import attr_num
from skylens.session import store


def is_root(parent: str = "parent_span_id") -> Column:
    return F.col(parent).isNull() | (F.col(parent) == "")


def distinct_spans(spans: DataFrame) -> DataFrame:
    """One row per (trace_id, span_id)."""
    return spans.dropDuplicates(["trace_id", "span_id"])


def trace_summary(spans: DataFrame) -> DataFrame:
    """Start, end and span counts per trace."""
    return spans.groupBy("trace_id").agg(
        F.min("ts_ns").alias("start_ns"),
        F.max(F.col("ts_ns") + F.col("duration_ns")).alias("end_ns"),
        F.count(F.lit(1)).alias("num_spans"),
        F.count_distinct("span_id").alias("distinct_spans"),
    )


def trace_list(spans: DataFrame, root_filter: Column | None = None, limit: int = 100) -> DataFrame:
    """Traces ranked by their longest root span, filters applied to that root only."""
    w = Window.partitionBy("trace_id").orderBy(F.col("duration_ns").desc(), F.col("span_id").asc())
    roots = (
        spans.where(is_root())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )
    if root_filter is not None:
        roots = roots.where(root_filter)
    top = roots.orderBy(F.col("duration_ns").desc(), F.col("trace_id").asc()).limit(limit)
    counts = spans.groupBy("trace_id").agg(F.count(F.lit(1)).alias("span_count"))
    # ``top`` holds at most ``limit`` rows, so the join side is bounded.
    return (
        F.broadcast(top.select("trace_id", "span_id", "service", "name", "duration_ns"))
        .join(counts, "trace_id", "left")
        .select("trace_id", "span_id", "service", "name", "duration_ns", F.coalesce("span_count", F.lit(0)).alias("span_count"))
    )


def merged_attributes() -> Column:
    """All span attributes as one string map; resource, string, number, bool win in that order."""
    numbers = F.transform_values("attrs_number", lambda k, v: number_text(v))
    bools = F.transform_values("attrs_bool", lambda k, v: F.when(v, F.lit("true")).otherwise(F.lit("false")))
    res = F.col("resource")
    strs = F.map_filter("attrs_string", lambda k, v: ~F.map_contains_key(res, k))
    nums = F.map_filter(numbers, lambda k, v: ~F.map_contains_key(res, k) & ~F.map_contains_key(F.col("attrs_string"), k))
    bls = F.map_filter(
        bools,
        lambda k, v: ~F.map_contains_key(res, k)
        & ~F.map_contains_key(F.col("attrs_string"), k)
        & ~F.map_contains_key(F.col("attrs_number"), k),
    )
    return F.map_concat(res, strs, nums, bls)


def trace_detail(spans: DataFrame, traces: DataFrame) -> DataFrame:
    """Every span row of the chosen traces with all attributes merged as strings."""
    chosen = spans.join(traces.select("trace_id").distinct(), "trace_id", "left_semi")
    return chosen.select(
        "trace_id",
        "span_id",
        "parent_span_id",
        "service",
        "name",
        "ts_ns",
        "duration_ns",
        merged_attributes().alias("attributes"),
    )


def error_traces(spans: DataFrame) -> DataFrame:
    return spans.where(F.col("has_error")).select("trace_id").distinct()


def trace_tree(spans: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Depth and root of every distinct span, by pointer jumping.

    Each span starts with a pointer to its parent. Every round replaces the
    pointer by the pointer's pointer and adds up the hop counts, so a chain of
    length L resolves in ceil(log2 L) rounds of one distributed join each,
    whatever the size of a trace. Each round's table is kept in the
    checkpoint folder, so the lineage stays one round long. A span whose parent is absent hangs under a
    placeholder (depth 0) for the missing id. Spans that never reach a root
    sit on or below a parent cycle and get NULL depth and root.
    """
    spark = spans.sparkSession
    nodes = distinct_spans(spans).select("trace_id", "span_id", "parent_span_id")
    present = nodes.select("trace_id", F.col("span_id").alias("parent_span_id"), F.lit(True).alias("_parent_present"))
    state = (
        nodes.join(present, ["trace_id", "parent_span_id"], "left")
        .select(
            "trace_id",
            "span_id",
            F.when(is_root(), F.lit(None)).otherwise(F.col("parent_span_id")).alias("anc"),
            F.when(is_root(), F.lit(0)).otherwise(F.lit(1)).alias("dist"),
            F.when(is_root(), F.col("span_id"))
            .when(F.col("_parent_present").isNull(), F.col("parent_span_id"))
            .alias("root"),
            (is_root() | F.col("_parent_present").isNull()).alias("done"),
        )
    )
    state = store(state)
    if max_rounds is None:
        largest = state.groupBy("trace_id").count().agg(F.max("count")).first()[0] or 1
        max_rounds = int(math.ceil(math.log2(largest + 1))) + 1
    for _ in range(max_rounds):
        if state.where(~F.col("done")).limit(1).count() == 0:
            break
        target = state.select(
            "trace_id",
            F.col("span_id").alias("anc"),
            F.col("anc").alias("t_anc"),
            F.col("dist").alias("t_dist"),
            F.col("root").alias("t_root"),
            F.col("done").alias("t_done"),
        )
        open_ = state.where(~F.col("done")).join(target, ["trace_id", "anc"], "left")
        stepped = open_.select(
            "trace_id",
            "span_id",
            F.when(F.col("t_done"), F.lit(None)).otherwise(F.col("t_anc")).alias("anc"),
            (F.col("dist") + F.coalesce(F.col("t_dist"), F.lit(0))).alias("dist"),
            F.when(F.col("t_done"), F.col("t_root")).alias("root"),
            F.coalesce(F.col("t_done"), F.lit(False)).alias("done"),
        )
        state = store(state.where(F.col("done")).unionByName(stepped))
    return state.select(
        "trace_id",
        "span_id",
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
        F.when(F.col("done"), F.col("root")).alias("root_id"),
    )


def trace_neighbourhood(
    spans: DataFrame,
    targets: DataFrame,
    tree: DataFrame | None = None,
    levels_up: int = 5,
    levels_down: int = 5,
    budget: int = 500,
) -> DataFrame:
    """Spans around target spans: ancestors with their children, then descendants.

    Ancestors are found by walking parent links up to ``levels_up`` times;
    their children are the siblings along the path. Descendants are found
    walking down up to ``levels_down`` levels. ``level`` is relative to the
    target (negative above it). Per target, rows are ranked ancestors first
    (nearest first), then siblings, then descendants (shallowest first), and
    the first ``budget`` are kept. Only the traces holding a target are
    walked; their spans are stored once for the walk. With ``tree`` (the
    output of :func:`trace_tree`) the absolute depth is added.

    Each parent's children are ranked once, and only those that fit a budget are
    joined to targets. So a parent of very many targets gives each of them a
    budget of rows at most, not all of its children.
    """
    t = targets.select("trace_id", F.col("span_id").alias("target_span_id")).distinct()
    nodes = store(
        distinct_spans(spans.join(t.select("trace_id").distinct(), "trace_id", "left_semi")).select(
            "trace_id", "span_id", "parent_span_id", "service", "name", "ts_ns", "duration_ns"
        )
    )
    links = nodes.select("trace_id", "span_id", "parent_span_id")

    # One more than the budget, as the target or an ancestor of it is among the children.
    place = F.row_number().over(Window.partitionBy("trace_id", "parent_span_id").orderBy("span_id"))
    children = store(links.withColumn("_n", place).where(F.col("_n") <= budget + 1).drop("_n"), "children")

    # Walk up: level -1 is the parent, level -k the k-th ancestor.
    up_frames = []
    frontier = t.join(links.withColumnRenamed("span_id", "target_span_id"), ["trace_id", "target_span_id"]).select(
        "trace_id", "target_span_id", F.col("parent_span_id").alias("span_id")
    )
    for level in range(1, levels_up + 1):
        found = frontier.where(~is_root("span_id")).withColumn("level", F.lit(-level))
        up_frames.append(found.select("trace_id", "target_span_id", "span_id", "level"))
        frontier = found.join(links, ["trace_id", "span_id"]).select(
            "trace_id", "target_span_id", F.col("parent_span_id").alias("span_id")
        )
    ancestors = up_frames[0]
    for f in up_frames[1:]:
        ancestors = ancestors.unionByName(f)

    # Children of every ancestor id, including a missing parent (the placeholder of the tree).
    siblings = (
        ancestors.select("trace_id", "target_span_id", F.col("span_id").alias("parent_span_id"), "level")
        .join(children, ["trace_id", "parent_span_id"])
        .select("trace_id", "target_span_id", "span_id", (F.col("level") + 1).alias("level"))
        .withColumn("kind", F.lit(1))
    )
    # Only ancestors that exist in the trace are output (a missing parent is not a span).
    ancestors = ancestors.join(links.select("trace_id", "span_id"), ["trace_id", "span_id"], "left_semi")

    down_frames = []
    within = Window.partitionBy("trace_id", "target_span_id").orderBy("span_id")
    frontier = t.select("trace_id", "target_span_id", F.col("target_span_id").alias("parent_span_id"))
    for level in range(1, levels_down + 1):
        found = frontier.join(children, ["trace_id", "parent_span_id"]).select(
            "trace_id", "target_span_id", "span_id", F.lit(level).alias("level")
        )
        # A level that fills the budget leaves no room for deeper ones.
        found = found.withColumn("_n", F.row_number().over(within)).where(F.col("_n") <= budget).drop("_n")
        down_frames.append(found)
        frontier = found.select("trace_id", "target_span_id", F.col("span_id").alias("parent_span_id"))
    descendants = down_frames[0]
    for f in down_frames[1:]:
        descendants = descendants.unionByName(f)

    picked = (
        ancestors.withColumn("kind", F.lit(0))
        .unionByName(siblings)
        .unionByName(t.select("trace_id", "target_span_id", F.col("target_span_id").alias("span_id"), F.lit(0).alias("level"), F.lit(0).alias("kind")))
        .unionByName(descendants.withColumn("kind", F.lit(2)))
    )
    w = Window.partitionBy("trace_id", "target_span_id", "span_id").orderBy("kind", F.abs("level"))
    picked = picked.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    order = Window.partitionBy("trace_id", "target_span_id").orderBy("kind", F.abs("level"), "span_id")
    ranked = picked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= budget)
    out = ranked.join(nodes, ["trace_id", "span_id"])
    cols = ["trace_id", "target_span_id", "rank", "span_id", "parent_span_id", "level", "service", "name", "ts_ns", "duration_ns"]
    if tree is not None:
        out = out.join(tree.select("trace_id", "span_id", "depth"), ["trace_id", "span_id"], "left")
        cols.insert(6, "depth")
    return out.select(*cols)


def trace_logs(spans: DataFrame, logs: DataFrame) -> DataFrame:
    """Logs carrying a trace id that fall inside the trace's time span."""
    bounds = spans.groupBy("trace_id").agg(
        F.min("ts_ns").alias("_start"), F.max(F.col("ts_ns") + F.col("duration_ns")).alias("_end")
    )
    lg = logs.where(F.col("trace_id").isNotNull() & (F.col("trace_id") != "")).select("trace_id", "id", "ts_ns", "severity_text")
    return lg.join(bounds, "trace_id").where(F.col("ts_ns").between(F.col("_start"), F.col("_end"))).select(
        "trace_id", "id", "ts_ns", "severity_text"
    )


def sampled(trace_id: str, percent: float, salt: str = "") -> Column:
    """Whether a trace is among a stable pseudo-random ``percent`` of all, chosen by its id."""
    return F.pmod(F.xxhash64(F.concat(F.lit(salt), F.col(trace_id))), F.lit(10_000)) < F.lit(int(round(percent * 100)))


def tail_sample(
    spans: DataFrame,
    latency_ns: int = 2_000_000_000,
    percent: float = 10.0,
    salt: str = "",
) -> DataFrame:
    """Whole-trace keep or drop decisions: error, then latency, then a hash-based share."""
    per_trace = spans.groupBy("trace_id").agg(
        F.bool_or(F.coalesce(F.col("has_error"), F.lit(False))).alias("_err"),
        F.bool_or(F.col("duration_ns") > F.lit(latency_ns)).alias("_slow"),
        F.count(F.lit(1)).alias("_n"),
    )
    reason = (
        F.when(F.col("_err"), F.lit("error"))
        .when(F.coalesce(F.col("_slow"), F.lit(False)), F.lit("latency"))
        .when(sampled("trace_id", percent, salt), F.lit("probabilistic"))
        .otherwise(F.lit("dropped"))
    )
    return per_trace.select(
        "trace_id",
        (reason != "dropped").alias("kept"),
        reason.alias("reason"),
        F.when(reason != "dropped", F.col("_n")).otherwise(F.lit(0)).cast("long").alias("kept_spans"),
    )


def kept_spans(spans: DataFrame, decisions: DataFrame) -> DataFrame:
    """Span rows of kept traces only, whole traces."""
    return spans.join(decisions.where(F.col("kept")).select("trace_id"), "trace_id", "left_semi")


def numeric_attr_or_zero(key: str) -> Column:
    return F.coalesce(attr_num(key), F.lit(0.0))
