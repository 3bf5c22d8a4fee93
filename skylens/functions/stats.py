"""Aggregate expressions shared by many reports, and exact percentiles at scale.

Exact percentiles use linear interpolation between closest ranks (the
``quantile_cont`` definition: position q * (n - 1) in the sorted values).
Spark's ``percentile`` keeps every distinct value of a group in one task,
which a very large group cannot afford. :func:`exact_percentiles` finds the
same values by selection in two passes over the input:

1. The first counts each group's values in narrow bins (0.5% wide on a log
   scale). Only these counts are shuffled, a few thousand for the largest
   group, and running sums over them tell which bins hold the needed ranks.
   Additive per-group totals can ride along (``sums``).
2. The second keeps only the rows of those bins. They are divided again into
   ``PARTS`` parts of a bin, and only a part that holds a rank is put in order,
   so no task ranks a whole bin.

The wanted bins are stored between the passes. Spark then knows their size and
sends them to the rows if they are few (``spark.sql.autoBroadcastJoinThreshold``).
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylens.session import store

# Bins per factor e of value: bin width is about 1 / BINS_PER_E relative.
BINS_PER_E = 200

# Parts of a bin, from which the one with a needed rank is put in order.
PARTS = 4096


def approx_pct(value: Column, qs: Sequence[float], accuracy: int = 10_000) -> Column:
    """Array of approximate percentiles; rank error about 1/accuracy."""
    return F.percentile_approx(value, list(qs), accuracy)


def count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def safe_div(a: Column, b: Column) -> Column:
    """a / b as DOUBLE, NULL when b is 0 or NULL (no ANSI error)."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def value_bin(v: Column) -> Column:
    """A monotone integer bin of a double: log-spaced for both signs, 0 for zero, top bin for NaN."""
    finite = F.least(F.abs(v), F.lit(sys.float_info.max))
    mag = F.floor(F.log(finite) * F.lit(BINS_PER_E)).cast("long") + F.when(F.abs(v) > finite, F.lit(1)).otherwise(F.lit(0))
    offset = F.lit(1 << 40)
    return (
        F.when(F.isnan(v), F.lit((1 << 62)))
        .when(v > 0, offset + mag)
        .when(v < 0, -(offset + mag))
        .otherwise(F.lit(0))
    )


def bin_part(v: Column) -> Column:
    """Which part of its :func:`value_bin` a double lies in, in ascending order."""
    place = F.log(F.abs(v)) * F.lit(BINS_PER_E)
    part = F.floor((place - F.floor(place)) * PARTS).cast("int")
    return F.when(F.isnan(v) | (v == 0) | (F.abs(v) == float("inf")), F.lit(0)).when(v > 0, part).otherwise(-part)


def _places(counts: DataFrame, within: Sequence[str], order: str, ranks: Column, carried: Sequence[str] = ()) -> DataFrame:
    """The rows of ``counts`` that hold one of ``ranks`` (structs with ``rank``), and the rank inside each.

    ``counts`` has ``n`` values for each ``order`` within a group; they are summed up in that order.
    """
    run = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = counts.withColumn("_before", F.sum("n").over(run) - F.col("n"))
    found = before.select(*within, order, *carried, "_before", "n", F.explode(ranks).alias("w"))
    found = found.where((F.col("w.rank") >= F.col("_before")) & (F.col("w.rank") < F.col("_before") + F.col("n")))
    return found.select(*within, order, *carried, F.struct(F.col("w.i").alias("i"), (F.col("w.rank") - F.col("_before")).alias("rank")).alias("w"))


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    qs: Sequence[float],
    names: Sequence[str],
    sums: dict[str, Column] | None = None,
) -> DataFrame:
    """Exact percentiles of ``value`` per group of ``keys``: one row per group, one column per name.

    ``sums`` adds per-group totals (name -> column summed over the rows) from
    the first pass. Rows with a NULL value are ignored everywhere; a group with
    no value gets no row.
    """
    keys, sums = list(keys), dict(sums or {})
    totals = [f"_s_{n}" for n in sums]
    # The group travels as one non-null struct, so NULL keys still join.
    group = F.struct(*keys).alias("_g")
    src = df.select(group, value.cast("double").alias("_v"), *[c.alias(t) for c, t in zip(sums.values(), totals)]).where("_v is not null")
    src = src.withColumn("_b", value_bin(F.col("_v")))
    bins = src.groupBy("_g", "_b").agg(F.count(F.lit(1)).alias("n"), *[F.sum(t).alias(t) for t in totals])
    whole = Window.partitionBy("_g")
    bins = bins.select("_g", "_b", "n", F.sum("n").over(whole).alias("_rows"), *[F.sum(t).over(whole).alias(t) for t in totals])
    # Needed ranks from 0: number 2i is the floor and 2i + 1 the ceiling of the position of qs[i].
    position = [F.lit(float(q)) * (F.col("_rows") - 1) for q in qs]
    ranks = [F.struct(F.lit(i).alias("i"), r.cast("long").alias("rank")) for i, r in enumerate(f(p) for p in position for f in (F.floor, F.ceil))]
    wanted = store(_places(bins, ["_g"], "_b", F.array(*ranks), ["_rows", *totals]), "percentile-bins")

    near = src.select("_g", "_b", "_v").join(wanted.select("_g", "_b").distinct(), ["_g", "_b"], "left_semi")
    near = near.groupBy("_g", "_b", "_v").agg(F.count(F.lit(1)).alias("n")).withColumn("_part", bin_part(F.col("_v")))
    here = wanted.groupBy("_g", "_b").agg(F.collect_list("w").alias("_w"))  # two for each percentile at most
    parts = near.groupBy("_g", "_b", "_part").agg(F.sum("n").alias("n")).join(here, ["_g", "_b"])
    parts = _places(parts, ["_g", "_b"], "_part", F.col("_w")).groupBy("_g", "_b", "_part").agg(F.collect_list("w").alias("_w"))
    picked = _places(near.join(parts, ["_g", "_b", "_part"]), ["_g", "_b", "_part"], "_v", F.col("_w"))

    found = picked.groupBy("_g").agg(*[F.max(F.when(F.col("w.i") == i, F.col("_v"))).alias(f"_r{i}") for i in range(len(ranks))])
    about = wanted.groupBy("_g").agg(F.max("_rows").alias("_rows"), *[F.max(t).alias(t) for t in totals])
    out = []
    for i, (at, name) in enumerate(zip(position, names)):
        low, high = F.col(f"_r{2 * i}"), F.col(f"_r{2 * i + 1}")
        out.append(F.when(high == low, low).otherwise(low + (high - low) * (at - F.floor(at))).alias(name))
    return found.join(about, "_g").select(*[F.col("_g")[k].alias(k) for k in keys], *out, *[F.col(t).alias(n) for n, t in zip(sums, totals)])


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join two per-group frames on their keys, NULL keys matching each other."""
    cond = [left[k].eqNullSafe(right[k]) for k in keys]
    right_cols = [c for c in right.columns if c not in keys]
    return left.join(right, cond, how).select(*[left[k] for k in keys], *[c for c in left.columns if c not in keys], *[right[c] for c in right_cols])
