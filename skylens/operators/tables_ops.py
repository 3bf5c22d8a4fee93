"""Table maintenance: attribute promotion and retention tiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylens.functions.fields import has_key, map_get, safe_name

_MAPS = {"string": "attrs_string", "number": "attrs_number", "bool": "attrs_bool"}

TIERS = ("hot", "cold", "deleted")


def promoted_column(dtype: str, key: str) -> str:
    """Column name of a promoted attribute, e.g. attribute_string_http_method."""
    return f"attribute_{dtype}_{safe_name(key)}"


def promote_attributes(df: DataFrame, fields: Sequence[tuple[str, str]]) -> DataFrame:
    """Copy map attributes into their own columns with ``_exists`` flags; maps stay."""
    cols = {}
    for dtype, key in fields:
        name = promoted_column(dtype, key)
        cols[name] = map_get(_MAPS[dtype], key)
        cols[name + "_exists"] = has_key(_MAPS[dtype], key)
    return df.withColumns(cols)


def retention_tier(df: DataFrame, now_ms: int, delete_after_s: int, cold_after_s: int) -> DataFrame:
    """Add ``tier``: 'deleted' at or past ``delete_after_s`` of age, 'cold' past ``cold_after_s``, else 'hot'."""
    age_ms = F.lit(now_ms) - F.unix_millis(F.col("event_time"))
    tier = (
        F.when(age_ms >= F.lit(delete_after_s * 1000), F.lit("deleted"))
        .when(age_ms >= F.lit(cold_after_s * 1000), F.lit("cold"))
        .otherwise(F.lit("hot"))
    )
    return df.withColumn("tier", tier)


def tier_counts(tiered: DataFrame, signal: str) -> DataFrame:
    """Rows per tier, zero for a tier without rows."""
    wide = tiered.agg(*[F.count_if(F.col("tier") == t).alias(t) for t in TIERS])
    stack = ", ".join(f"'{t}', `{t}`" for t in TIERS)
    return wide.selectExpr(f"stack({len(TIERS)}, {stack}) as (tier, rows)").select(
        F.lit(signal).alias("signal"), "tier", "rows"
    )


def write_tiers(tiered: DataFrame, hot_path: str, cold_path: str) -> None:
    """Write the hot and cold rows to their tables, partitioned by date; deleted rows are not written."""
    for tier, path in (("hot", hot_path), ("cold", cold_path)):
        tiered.where(F.col("tier") == tier).drop("tier").write.mode("overwrite").partitionBy("date").parquet(path)


def without_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row of each set of rows with equal ``keys``, whole and unchanged, whatever the order of the input.

    The earliest stays; of those, the one whose content hashes lowest. Copies meet
    before the shuffle where they can, so a row that was sent very often is no hot spot.
    """
    content = [F.to_json(F.struct(name)) if "map<" in kind else F.col(name) for name, kind in df.dtypes]
    order = F.struct("event_time", F.xxhash64(*content))
    return df.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.min_by(F.struct(*df.columns), order).alias("row")).select("row.*")


def rows_per_day(df: DataFrame, name: str) -> DataFrame:
    """(day, ``name``): number of rows per UTC day of their event."""
    return df.groupBy(F.to_date("event_time").alias("day")).agg(F.count(F.lit(1)).alias(name))
