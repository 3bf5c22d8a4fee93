"""What many log messages or failed calls have in common."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylens.session import store

_SPACE = r" \t\r\n\x0B\f"
# From the start of a run of characters on, so that long runs without digits are read once.
_VARIABLE = rf"(?<![^{_SPACE}])[^{_SPACE}0-9]*+[0-9][^{_SPACE}]*+"


def message_pattern(body: Column) -> Column:
    """The first line of a message with every word that holds a digit as '<*>' and single spaces between words."""
    masked = F.regexp_replace(F.substring_index(body, "\n", 1), _VARIABLE, "<*>")
    return F.trim(F.regexp_replace(masked, f"[{_SPACE}]+", " "))


def log_patterns(logs: DataFrame, by: dict[str, Column], new_from_ns: int) -> DataFrame:
    """Number, first and last time of each group's message patterns; ``is_new`` if first seen at ``new_from_ns`` or later.

    Rows without a time of their own have that of their receipt; rows without a body are left out.
    """
    time = F.when(F.col("ts_ns") == 0, F.col("observed_ns")).otherwise(F.col("ts_ns"))
    rows = logs.where("body is not null").select(*[c.alias(name) for name, c in by.items()], message_pattern(F.col("body")).alias("pattern"), time.alias("_time"))
    found = rows.groupBy(*by, "pattern").agg(F.count(F.lit(1)).alias("count"), F.min("_time").alias("first_ns"), F.max("_time").alias("last_ns"))
    return found.withColumn("is_new", F.col("first_ns") >= F.lit(new_from_ns))


def failure_drivers(spans: DataFrame, least_pct: float = 1.0) -> DataFrame:
    """Attribute values that a service's failed spans carry more often than its other spans.

    Percentages are of the service's failed and of its other spans. A value counts
    once per span, and copies of a span once. Values below ``least_pct`` % of the
    failed spans are left out.
    """
    entries = lambda scope, c: F.transform(F.map_entries(c), lambda e: F.struct(F.lit(scope).alias("scope"), e["key"].alias("key"), e["value"].cast("string").alias("value")))
    carried = F.array_distinct(F.concat(entries("tag", "attrs_string"), entries("tag", "attrs_bool"), entries("resource", "resource")))
    once = spans.select("trace_id", "span_id", "service", F.coalesce("has_error", F.lit(False)).alias("bad"), carried.alias("carried")).dropDuplicates(["trace_id", "span_id"])
    # The span itself counts as one more entry, so that one pass gives the totals too.
    itself = F.array(F.struct(F.lit("").alias("scope"), F.lit("").alias("key"), F.lit("").alias("value")))
    counts = once.select("service", "bad", F.inline(F.concat(F.col("carried"), itself))).groupBy("service", "scope", "key", "value").agg(
        F.count_if("bad").alias("failed"), F.count_if(~F.col("bad")).alias("succeeded"))
    counts = store(counts, "failure-drivers")
    totals = counts.where("scope = ''").select(F.col("service").alias("_service"), F.col("failed").alias("_failed"), F.col("succeeded").alias("_succeeded"))
    found = counts.where("scope <> '' and failed > 0").join(totals, F.col("service").eqNullSafe(F.col("_service")))
    found = found.select(
        "service", "scope", "key", "value", "failed", "succeeded", (F.col("failed") * 100 / F.col("_failed")).alias("failed_pct"),
        F.coalesce(F.try_divide(F.col("succeeded") * 100, F.col("_succeeded")), F.lit(0.0)).alias("succeeded_pct"))
    return found.where((F.col("failed_pct") >= least_pct) & (F.col("failed_pct") > F.col("succeeded_pct")))
