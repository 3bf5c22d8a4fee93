"""Stored rollups of metric samples, and aggregates answered from them where they exist.

Each job rolls up one time range and records it. A query takes rollup rows inside the
recorded ranges and raw samples elsewhere, so it never misses what isn't rolled up yet.
Rolling up a range again, for example after late samples, replaces its rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from skylens.functions.timefn import MS_PER_S, bucket_ms_of_ms
from skylens.operators import metrics as mt
from skylens.sources.stored import in_range, publish, read_runs

#: Length in seconds and table of each rollup.
GRAINS = {300: "samples_5m", 1800: "samples_30m"}

_RANGES = StructType([StructField("start_ms", LongType()), StructField("end_ms", LongType())])


def _day(ms: str) -> Column:
    return F.to_date(F.timestamp_millis(ms))


def rolled_up(spark: SparkSession, folder: str) -> list[tuple[int, int]]:
    """The recorded ranges [start, end) in ms, in order, those that touch made one."""
    found: list[tuple[int, int]] = []
    for start, end in sorted(tuple(r) for r in read_runs(spark, f"{folder}/rollup_ranges", _RANGES).collect()):  # one row for each job
        if found and found[-1][1] == start:
            found[-1] = (found[-1][0], end)
        else:
            found.append((start, end))
    return found


def roll_up(points: DataFrame, folder: str, start_ms: int, end_ms: int) -> tuple[DataFrame, DataFrame]:
    """Rolls the samples of a range up to 5 and 30 minutes and returns both tables, all ranges included.

    The range begins and ends on a half-hour and may not overlap another one.
    """
    spark, run = points.sparkSession, f"{start_ms}-{end_ms}"
    if start_ms % (1800 * MS_PER_S) or end_ms % (1800 * MS_PER_S):
        raise ValueError("a rolled-up range begins and ends on a half-hour")
    others = [tuple(r) for r in read_runs(spark, f"{folder}/rollup_ranges", _RANGES).collect()]
    if any(a < end_ms and start_ms < b and (a, b) != (start_ms, end_ms) for a, b in others):
        raise ValueError(f"another rolled-up range overlaps {run}")
    rows = in_range(points, "ts_ms", start_ms, end_ms).where(~F.isnan("value"))
    five = publish(mt.rollup(rows, 300), GRAINS[300], folder, run, day=_day("ts_ms"))
    own = in_range(five.withColumn("date", _day("ts_ms")), "ts_ms", start_ms, end_ms).drop("date")
    thirty = publish(mt.merge_rollups(own, 1800), GRAINS[1800], folder, run, day=_day("ts_ms"))
    publish(spark.createDataFrame([(start_ms, end_ms)], _RANGES), "rollup_ranges", folder, run)
    return five, thirty


def range_aggregates(points: DataFrame, folder: str, start_ms: int, end_ms: int, step_s: int) -> DataFrame:
    """avg, sum, min, max and count of each series and step over [start, end), NaN left out.

    The coarsest rollup that divides the step, the start and the end answers what is
    rolled up; ``points`` answers the rest. Filter ``points`` and the result alike:
    columns are metric, fingerprint, ts, avg, sum, min, max, count.
    """
    spark = points.sparkSession
    grain = next((g for g in sorted(GRAINS, reverse=True) if step_s % g == 0 and start_ms % (g * MS_PER_S) == 0 and end_ms % (g * MS_PER_S) == 0), None)
    ranges = [(max(a, start_ms), min(b, end_ms)) for a, b in (rolled_up(spark, folder) if grain else []) if a < end_ms and start_ms < b]
    within = reduce(lambda x, y: x | y, [F.col("ts_ms").between(a, b - 1) for a, b in ranges], F.lit(False))
    columns = ["metric", "fingerprint", "ts_ms", "min", "max", "sum", "count"]
    raw = in_range(points, "ts_ms", start_ms, end_ms).where(~within & ~F.isnan("value"))
    parts = mt.rollup(raw, step_s).select(columns)
    if ranges:
        schema = mt.rollup(points, grain).withColumn("date", _day("ts_ms")).schema
        stored = in_range(read_runs(spark, f"{folder}/{GRAINS[grain]}", schema), "ts_ms", ranges[0][0], ranges[-1][1])
        parts = parts.unionByName(stored.where(within).select(columns))
    total = parts.groupBy("metric", "fingerprint", bucket_ms_of_ms("ts_ms", step_s).alias("ts")).agg(
        F.sum("sum").alias("sum"), F.min("min").alias("min"), F.max("max").alias("max"), F.sum("count").alias("count"))
    return total.select("metric", "fingerprint", "ts", (F.col("sum") / F.col("count")).alias("avg"), "sum", "min", "max", "count")
