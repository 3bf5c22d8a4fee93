"""Generic time-series aggregation of log or span rows, as a query builder would ask for it.

``signal_aggregate`` groups rows by label columns and, optionally, by an
epoch-aligned step, and computes one aggregate: ``count``, ``count_distinct``,
``sum``, ``avg``, ``min``, ``max``, a percentile ``pNN`` (exact), ``rate``
(rows per second of the step, or per minute), or ``rate_sum`` /
``rate_avg`` / ``rate_min`` / ``rate_max`` (the aggregate divided by the
step). Without a step the result is a table over the whole range; rates still
divide by the step length given. The output is a series frame: the label
columns, ``ts`` (bucket start in ms; omitted for tables) and ``value``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylens.functions.stats import exact_percentiles
from skylens.functions.timefn import bucket_ms_of_ns

_BASIC = {"sum": F.sum, "avg": F.avg, "min": F.min, "max": F.max}


def signal_aggregate(
    df: DataFrame,
    by: Sequence[str],
    fn: str,
    value: Column | None = None,
    step_s: int | None = None,
    table: bool = False,
    per_minute: bool = False,
    ts_col: str = "ts_ns",
) -> DataFrame:
    """One aggregate per group (and per step bucket unless ``table``)."""
    keys = list(by)
    src = df
    if not table:
        src = src.withColumn("ts", bucket_ms_of_ns(ts_col, step_s))
        keys = keys + ["ts"]
    step = float(step_s or 1)
    divisor = step / 60.0 if per_minute else step
    if fn.startswith("p") and fn[1:].isdigit():
        q = int(fn[1:]) / 100.0
        return exact_percentiles(src, keys, value, [q], ["value"])
    if fn == "count":
        agg = F.count(value if value is not None else F.lit(1)).cast("double")
    elif fn == "count_distinct":
        agg = F.count_distinct(value).cast("double")
    elif fn in _BASIC:
        agg = _BASIC[fn](value).cast("double")
    elif fn == "rate":
        agg = F.count(F.lit(1)) / F.lit(divisor)
    elif fn.startswith("rate_") and fn[5:] in _BASIC:
        agg = _BASIC[fn[5:]](value) / F.lit(divisor)
    else:
        raise ValueError(f"unknown aggregate {fn!r}")
    return src.groupBy(*keys).agg(agg.alias("value"))
