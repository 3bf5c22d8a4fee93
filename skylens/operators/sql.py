"""User-written Spark SQL over the signal tables with dashboard variables.

Variables are bound as named parameters (``:name``), never pasted into the
text, so values cannot change the statement. The reserved time bounds are
offered in seconds, milliseconds and nanoseconds: ``:start_s``, ``:end_s``,
``:start_ms``, ``:end_ms``, ``:start_ns`` and ``:end_ns``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def time_variables(start_ms: int, end_ms: int) -> dict[str, int]:
    return {
        "start_s": start_ms // 1000,
        "end_s": end_ms // 1000,
        "start_ms": start_ms,
        "end_ms": end_ms,
        "start_ns": start_ms * 1_000_000,
        "end_ns": end_ms * 1_000_000,
    }


def _arg(value) -> object:
    if isinstance(value, (list, tuple)):
        return F.array(*[F.lit(v) for v in value])
    return value


def sql_query(
    spark: SparkSession,
    views: Mapping[str, DataFrame],
    text: str,
    variables: Mapping[str, object],
    start_ms: int,
    end_ms: int,
) -> DataFrame:
    """Run ``text`` with the given DataFrames as temporary views and variables bound as parameters."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    args: dict[str, object | Column] = {k: _arg(v) for k, v in variables.items()}
    args.update(time_variables(start_ms, end_ms))
    return spark.sql(text, args=args)
