"""Reshaping of tabular results and sample tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylens.operators.series import finite

NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")


def rows_to_series(df: DataFrame, time_col: str, value_col: str) -> DataFrame:
    """A table as a series frame.

    String columns become labels, other numeric columns become labels holding
    their decimal text, ``time_col`` becomes ``ts`` and ``value_col`` becomes
    ``value``. Points whose value is not finite are dropped.
    """
    labels = []
    for name, dtype in df.dtypes:
        if name in (time_col, value_col):
            continue
        if dtype == "string":
            labels.append(F.col(name))
        elif dtype in NUMERIC_TYPES or dtype.startswith("decimal"):
            labels.append(F.col(name).cast("string").alias(name))
    out = df.select(*labels, F.col(time_col).alias("ts"), F.col(value_col).cast("double").alias("value"))
    return out.where(finite(F.col("value")))


def drop_points(points: DataFrame, name_prefixes: Sequence[str] = (), drop_nan: bool = False) -> DataFrame:
    """Samples that survive name-prefix and NaN drop conditions; everything else kept unchanged."""
    dropped = F.lit(False)
    for p in name_prefixes:
        dropped = dropped | F.coalesce(F.col("metric").startswith(p), F.lit(False))
    if drop_nan:
        dropped = dropped | F.coalesce(F.isnan("value"), F.lit(False))
    return points.where(~dropped)


def normalize_key(k: Column) -> Column:
    """Characters outside [A-Za-z0-9_] become '_'; a leading digit gets a '_' prefix."""
    safe = F.regexp_replace(k, "[^A-Za-z0-9_]", "_")
    return F.when(safe.rlike("^[0-9]"), F.concat(F.lit("_"), safe)).otherwise(safe)


def normalize_label_keys(labels: Column) -> Column:
    """Label map with safe keys; on a collision the smallest original key's value wins."""
    entries = F.transform(
        F.map_entries(labels),
        lambda e: F.struct(normalize_key(e["key"]).alias("nk"), e["key"].alias("ok"), e["value"].alias("v")),
    )
    winners = F.filter(
        entries, lambda e: ~F.exists(entries, lambda o: (o["nk"] == e["nk"]) & (o["ok"] < e["ok"]))
    )
    return F.map_from_entries(F.transform(winners, lambda e: F.struct(e["nk"].alias("key"), e["v"].alias("value"))))
