"""Catalogs of attribute keys, values, metrics and labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylens.functions.fields import map_get

# (map column, scope, data type) of each attribute map.
ATTRIBUTE_MAPS = [
    ("attrs_string", "tag", "string"),
    ("attrs_number", "tag", "float64"),
    ("attrs_bool", "tag", "bool"),
    ("resource", "resource", "string"),
]

# Resource keys suggested first, in this order.
WELL_KNOWN_RESOURCE_KEYS = [
    "service.name",
    "deployment.environment",
    "k8s.cluster.name",
    "k8s.namespace.name",
    "host.name",
]


def _key_entries(map_col: str, scope: str, dtype: str) -> Column:
    return F.transform(
        F.map_keys(F.col(map_col)),
        lambda k: F.struct(k.alias("key"), F.lit(scope).alias("scope"), F.lit(dtype).alias("dtype")),
    )


def attribute_keys(df: DataFrame, signal: str) -> DataFrame:
    """Distinct (key, scope, dtype) of a signal table with the number of rows carrying each."""
    entries = F.concat(*[_key_entries(m, s, d) for m, s, d in ATTRIBUTE_MAPS])
    keys = df.select(F.explode(entries).alias("e")).select("e.*")
    agg = keys.groupBy("key", "scope", "dtype").agg(F.count(F.lit(1)).alias("rows"))
    return agg.select(
        F.lit(signal).alias("signal"), "key", "scope", "dtype", (F.col("dtype") == "float64").alias("aggregatable"), "rows"
    )


def attribute_values(df: DataFrame, fields: Sequence[tuple[str, str]]) -> DataFrame:
    """Distinct values of the chosen (scope, key) fields with row counts."""
    maps = {"tag": "attrs_string", "resource": "resource"}
    items = F.array(
        *[
            F.struct(F.lit(scope).alias("scope"), F.lit(key).alias("key"), map_get(maps[scope], key).alias("value"))
            for scope, key in fields
        ]
    )
    vals = df.select(F.explode(items).alias("e")).select("e.*").where(F.col("value").isNotNull())
    return vals.groupBy("scope", "key", "value").agg(F.count(F.lit(1)).alias("rows"))


def filter_suggestions(logs: DataFrame, n_keys: int = 10, n_examples: int = 3) -> DataFrame:
    """Filter keys in priority order with their most common values.

    Priority: well-known resource keys in their order, other resource keys
    alphabetically, then string attribute keys alphabetically.
    """
    res = F.transform(F.map_entries("resource"), lambda e: F.struct(F.lit("resource").alias("scope"), e["key"].alias("key"), e["value"].alias("value")))
    tags = F.transform(F.map_entries("attrs_string"), lambda e: F.struct(F.lit("tag").alias("scope"), e["key"].alias("key"), e["value"].alias("value")))
    pairs = logs.select(F.explode(F.concat(res, tags)).alias("e")).select("e.*")
    counts = pairs.groupBy("scope", "key", "value").agg(F.count(F.lit(1)).alias("n"))

    known = F.array_position(F.array(*[F.lit(k) for k in WELL_KNOWN_RESOURCE_KEYS]), F.col("key"))
    tier = (
        F.when((F.col("scope") == "resource") & (known > 0), F.lit(0))
        .when(F.col("scope") == "resource", F.lit(1))
        .otherwise(F.lit(2))
    )
    keys = counts.select("scope", "key").distinct().withColumn("_tier", tier).withColumn("_known", F.when(F.col("scope") == "resource", known))
    chosen = keys.orderBy("_tier", "_known", "key").limit(n_keys)
    # ``chosen`` holds at most n_keys rows.
    rank_w = Window.orderBy("_tier", "_known", "key")
    chosen = chosen.select("scope", "key", F.row_number().over(rank_w).cast("int").alias("rank"))

    w = Window.partitionBy("scope", "key").orderBy(F.col("n").desc(), F.col("value").asc())
    top = (
        counts.join(F.broadcast(chosen.select("scope", "key")), ["scope", "key"], "left_semi")
        .withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= n_examples)
    )
    examples = top.groupBy("scope", "key").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_r", "value"))), lambda x: x["value"]).alias("examples")
    )
    return chosen.join(examples, ["scope", "key"]).select("rank", "scope", "key", "examples")


def metric_catalog(series: DataFrame) -> DataFrame:
    """One row per metric: latest metadata, chosen temporality, le bounds and series count."""
    le = F.try_element_at(F.col("labels"), F.lit("le"))
    agg = series.groupBy("metric").agg(
        F.min_by(
            F.struct("type", "unit", "description", "is_monotonic"),
            F.struct(-F.col("ts_ms"), F.col("fingerprint")),
        ).alias("_m"),
        F.bool_or(F.col("temporality") == "Delta").alias("_d"),
        F.bool_or(F.col("temporality") == "Cumulative").alias("_c"),
        F.collect_set(le.try_cast("double")).alias("_le"),
        F.count_distinct("fingerprint").alias("n_series"),
    )
    temporality = F.when(F.col("_d"), F.lit("Delta")).when(F.col("_c"), F.lit("Cumulative")).otherwise(F.lit("Unspecified"))
    return agg.select(
        "metric",
        "_m.type",
        "_m.unit",
        "_m.description",
        "_m.is_monotonic",
        temporality.alias("temporality"),
        F.array_sort(F.col("_le")).alias("le_bounds"),
        "n_series",
    )


def metric_labels(series: DataFrame) -> DataFrame:
    """Label keys (not starting with '__') and values per metric with series counts."""
    pairs = series.select("metric", "fingerprint", F.explode("labels").alias("key", "value")).where(
        ~F.col("key").startswith("__")
    )
    return pairs.groupBy("metric", "key", "value").agg(F.count_distinct("fingerprint").alias("n_series"))


def resource_index(df: DataFrame, signal: str, bucket_s: int = 1800) -> DataFrame:
    """One row per resource label set and time bucket in which a signal table carries it.

    Maps are grouped by their sorted entries, so equal label sets in another
    entry order fall together.
    """
    secs = F.unix_seconds(F.col("event_time"))
    bucket = (secs - F.pmod(secs, F.lit(bucket_s))).alias("bucket_s")
    entries = F.array_sort(F.map_entries("resource")).alias("_e")
    agg = df.groupBy("resource_fingerprint", bucket, entries).agg(F.count(F.lit(1)).alias("n_rows"))
    return agg.select(
        F.lit(signal).alias("signal"), "resource_fingerprint", "bucket_s", F.map_from_entries("_e").alias("labels"), "n_rows"
    )


def filter_by_resources(df: DataFrame, resources: DataFrame, where: Column, group_keys: Sequence[str] = ()) -> DataFrame:
    """Rows whose resource label set matches ``where`` and carries every group key.

    ``resources`` is the resource index (resource_fingerprint, labels, ...);
    the matching fingerprints are found there and joined back with a
    semi-join, so the filter is evaluated once per label set, not per row.
    """
    ok = where
    for k in group_keys:
        ok = ok & F.map_contains_key(F.col("labels"), F.lit(k))
    fps = resources.where(ok).select("resource_fingerprint").distinct()
    return df.join(fps, "resource_fingerprint", "left_semi")


#: So many resources at most are named in the scan's own filter.
NAMED_RESOURCES = 1000


def of_resources(df: DataFrame, resources: DataFrame) -> DataFrame:
    """``df`` with the columns of ``resources`` (one row per resource_fingerprint), rows of other resources left out.

    These columns replace those of the same names. The label sets come from the resource index, so the scan needn't read the maps. If
    few resources match, it gets their fingerprints as a filter and skips row groups without them.
    """
    few = [r[0] for r in resources.select("resource_fingerprint").limit(NAMED_RESOURCES + 1).collect()]
    if len(few) <= NAMED_RESOURCES:
        df = df.where(F.col("resource_fingerprint").isin(few))
    own = [c for c in df.columns if c == "resource_fingerprint" or c not in resources.columns]
    return df.select(own).join(resources, "resource_fingerprint")


def metric_temporality(series: DataFrame) -> DataFrame:
    """Temporality chosen per metric (Delta if any registration says so, else Cumulative, else
    Unspecified) with the number of registrations of each kind, so disagreements are visible."""
    agg = series.groupBy("metric").agg(
        F.count_if(F.col("temporality") == "Delta").alias("delta_rows"),
        F.count_if(F.col("temporality") == "Cumulative").alias("cumulative_rows"),
        F.count_if(~F.col("temporality").isin("Delta", "Cumulative")).alias("other_rows"),
    )
    chosen = (
        F.when(F.col("delta_rows") > 0, F.lit("Delta"))
        .when(F.col("cumulative_rows") > 0, F.lit("Cumulative"))
        .otherwise(F.lit("Unspecified"))
    )
    mixed = ((F.col("delta_rows") > 0).cast("int") + (F.col("cumulative_rows") > 0).cast("int") + (F.col("other_rows") > 0).cast("int")) > 1
    return agg.select("metric", chosen.alias("temporality"), mixed.alias("conflicting"), "delta_rows", "cumulative_rows", "other_rows")
