"""Exceptions recorded as span events, grouped by service, type and message."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP_KEYS = ["service", "type", "message"]


def _event_attr(key: str) -> Column:
    return F.try_element_at(F.col("e.attrs"), F.lit(key))


def group_id(service: Column, type_: Column, message: Column) -> Column:
    """Group id: equal exactly when service, type and message are equal (NULL equals NULL)."""
    parts = F.array(
        F.struct(service.isNull().alias("n"), F.coalesce(service, F.lit("")).alias("v")),
        F.struct(type_.isNull().alias("n"), F.coalesce(type_, F.lit("")).alias("v")),
        F.struct(message.isNull().alias("n"), F.coalesce(message, F.lit("")).alias("v")),
    )
    return F.sha2(F.to_json(parts), 256)


def extract_exceptions(spans: DataFrame) -> DataFrame:
    """One row per ``exception`` event of every span row."""
    events = spans.select(
        "trace_id",
        "span_id",
        "service",
        "ts_ns",
        F.posexplode("events").alias("pos", "e"),
    ).where(F.col("e.name") == "exception")
    out = events.select(
        F.col("e.ts_ns").alias("ts_ns"),
        "trace_id",
        "span_id",
        "service",
        _event_attr("exception.type").alias("type"),
        _event_attr("exception.message").alias("message"),
        _event_attr("exception.stacktrace").alias("stacktrace"),
        F.coalesce(F.lower(_event_attr("exception.escaped")) == "true", F.lit(False)).alias("escaped"),
        F.col("pos"),
        F.col("ts_ns").alias("_span_ts"),
    )
    # Duplicate span rows yield duplicate exceptions, so the id also needs a
    # per-row component: a monotonically increasing id is unique per row.
    error_id = F.concat_ws(
        "-",
        F.col("trace_id"),
        F.col("span_id"),
        F.col("pos").cast("string"),
        F.monotonically_increasing_id().cast("string"),
    )
    return out.select(
        "ts_ns",
        error_id.alias("error_id"),
        group_id(F.col("service"), F.col("type"), F.col("message")).alias("group_id"),
        "trace_id",
        "span_id",
        "service",
        "type",
        "message",
        "stacktrace",
        "escaped",
    )


def exception_groups(exceptions: DataFrame, where: Column | None = None) -> DataFrame:
    """Occurrences, first and last seen per group, with the number of groups."""
    src = exceptions if where is None else exceptions.where(where)
    groups = src.groupBy(*GROUP_KEYS).agg(
        F.count(F.lit(1)).alias("count"),
        F.min("ts_ns").alias("first_seen_ns"),
        F.max("ts_ns").alias("last_seen_ns"),
    )
    total = groups.agg(F.count(F.lit(1)).alias("n_groups")).withColumn("_one", F.lit(1))
    # ``total`` is a single row: attach it to every group by a constant key.
    return groups.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one").drop("_one").orderBy(
        F.col("count").desc(), F.col("service").asc(), F.col("type").asc(), F.col("message").asc()
    )


def exception_latest(exceptions: DataFrame) -> DataFrame:
    """The most recent occurrence per group (ties: smallest trace_id, span_id)."""
    # Smallest (-ts_ns, trace_id, span_id) = newest, then smallest ids.
    newest = exceptions.groupBy(*GROUP_KEYS).agg(
        F.min_by(
            F.struct("ts_ns", "trace_id", "span_id", "stacktrace"),
            F.struct(-F.col("ts_ns"), F.col("trace_id"), F.col("span_id")),
        ).alias("_x"),
    )
    return newest.select(*GROUP_KEYS, "_x.ts_ns", "_x.trace_id", "_x.span_id", "_x.stacktrace")


def exception_neighbours(exceptions: DataFrame, bucket_ns: int = 3_600_000_000_000) -> DataFrame:
    """Previous and next occurrence of each occurrence within its group.

    Order within a group is (ts_ns, trace_id, span_id). The neighbours are
    found per (group, time bucket) with a window, so even a group holding most
    occurrences is spread over its buckets; the first and last occurrence of
    each bucket take their outer neighbour from the adjacent non-empty bucket,
    read from a summary with one row per group and bucket.
    """
    occ = exceptions.select(*GROUP_KEYS, "ts_ns", "trace_id", "span_id").dropDuplicates(
        ["service", "type", "message", "ts_ns", "trace_id", "span_id"]
    )
    occ = occ.withColumns(
        {
            "_g": F.struct(*GROUP_KEYS),
            "_tb": F.call_function("div", F.col("ts_ns"), F.lit(bucket_ns)),
            "_k": F.struct("ts_ns", "trace_id", "span_id"),
        }
    )
    w = Window.partitionBy("_g", "_tb").orderBy("_k")
    inner = occ.select(
        "_g", "_tb", "_k", F.lag("_k").over(w).alias("_prev"), F.lead("_k").over(w).alias("_next")
    )
    edges = occ.groupBy("_g", "_tb").agg(F.min("_k").alias("_first"), F.max("_k").alias("_last"))
    # One row per group and bucket: bounded by the time range, not by the rows.
    wb = Window.partitionBy("_g").orderBy("_tb")
    edges = edges.select(
        "_g", "_tb", F.lag("_last").over(wb).alias("_bucket_prev"), F.lead("_first").over(wb).alias("_bucket_next")
    )
    out = inner.join(edges, ["_g", "_tb"])
    prev = F.coalesce(F.col("_prev"), F.col("_bucket_prev"))
    nxt = F.coalesce(F.col("_next"), F.col("_bucket_next"))
    return out.select(
        F.col("_k.trace_id").alias("trace_id"),
        F.col("_k.span_id").alias("span_id"),
        F.col("_k.ts_ns").alias("ts_ns"),
        prev["span_id"].alias("prev_span_id"),
        prev["ts_ns"].alias("prev_ts_ns"),
        nxt["span_id"].alias("next_span_id"),
        nxt["ts_ns"].alias("next_ts_ns"),
    )


def exception_group_count(exceptions: DataFrame, where: Column | None = None) -> DataFrame:
    """Number of distinct exception groups (service, type, message) matching ``where``."""
    src = exceptions if where is None else exceptions.where(where)
    return src.select("group_id").distinct().agg(F.count(F.lit(1)).alias("n_groups"))


def exception_lookup(exceptions: DataFrame, group_id: str | None = None, ts_ns: int | None = None, error_id: str | None = None) -> DataFrame:
    """One occurrence: by error id, or by group id and time (the newest at or before ``ts_ns``)."""
    if error_id is not None:
        return exceptions.where(F.col("error_id") == error_id).limit(1)
    src = exceptions.where(F.col("group_id") == group_id)
    if ts_ns is not None:
        src = src.where(F.col("ts_ns") <= ts_ns)
    ties = [c for c in ("trace_id", "span_id", "stacktrace", "escaped", "error_id") if c in src.columns]
    return src.orderBy(F.col("ts_ns").desc(), *ties).limit(1)
