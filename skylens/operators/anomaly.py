"""Seasonal anomaly detection on series frames.

Time is cut into periods (a day, say). With a season P (an hour, a day or a
week), each point t of a period [start, end) gets:

- ``base``: the mean of the points from t - P on, seven steps long; if that
  stretch holds none, the mean of the earlier seasons;
- ``predicted``: base + (mean of [start - P, end)) - (mean of the means of the
  seasons two to four back); a negative prediction falls back to ``base``;
- ``upper`` / ``lower``: the 7-point mean of the prediction around t, plus or
  minus z times the population deviation of the evaluated period (lower at
  least 0);
- ``score``: (value - base - level shift) / population deviation of
  [start - P, end), signed.

Seasons are aligned by time, not by position, so gaps in a series do not
shift the comparison, and a season without points has no part in a mean. A
point without any earlier season has no prediction. Windows are partitioned by
series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEASONS = {"hourly": 3_600, "daily": 86_400, "weekly": 604_800}


def seasonal_scores(
    s: DataFrame,
    labels: Sequence[str],
    start_ms: int,
    end_ms: int,
    season_s: int,
    step_s: int,
    z: float = 3.0,
    period_s: int | None = None,
) -> DataFrame:
    """Scores of the points in [start_ms, end_ms), in periods of ``period_s`` (by default one period)."""
    p, step = season_s * 1000, step_s * 1000
    length = period_s * 1000 if period_s else end_ms - start_ms
    series = F.struct(*labels) if labels else F.lit(0)  # structs with null labels are equal, too
    number = lambda ts: F.floor((ts - start_ms) / F.lit(length))
    hist = s.where(F.col("ts") < end_ms).withColumns({"_series": series, "_period": number(F.col("ts"))})

    # Every point counts for its own period, for those that look back on it as recent and for up to four later seasons.
    ts = F.col("ts")
    roles = F.concat(
        F.array(F.struct(F.col("_period").alias("n"), F.lit("own").alias("role"))),
        F.transform(F.sequence("_period", number(ts + p)), lambda n: F.struct(n.alias("n"), F.lit("recent").alias("role"))),
        F.array(*[F.struct(number(ts + k * p).alias("n"), F.lit(f"back{k}").alias("role")) for k in (1, 2, 3, 4)]),
    )
    of = lambda role: F.when(F.col("_r.role") == role, F.col("value"))
    stats = hist.select("_series", "value", F.explode(roles).alias("_r")).where(F.col("_r.n") >= 0).groupBy("_series", F.col("_r.n").alias("_period")).agg(
        F.avg(of("recent")).alias("_recent_mean"), F.stddev_pop(of("recent")).alias("_recent_dev"), F.stddev_pop(of("own")).alias("_own_dev"),
        *[F.avg(of(f"back{k}")).alias(f"_m{k}") for k in (1, 2, 3, 4)],
    )
    mean = lambda *names: F.try_divide(
        sum((F.coalesce(F.col(n), F.lit(0.0)) for n in names), F.lit(0.0)), sum((F.col(n).isNotNull().cast("int") for n in names), F.lit(0)))

    # The season before, moved forward by one season, lies beside the points that it predicts.
    moved = hist.select("_series", (ts + p).alias("ts"), F.col("value").alias("_before"))
    ahead = Window.partitionBy("_series").orderBy("ts").rangeBetween(0, 6 * step)
    both = hist.unionByName(moved, allowMissingColumns=True).withColumn("_m7", F.avg("_before").over(ahead))
    points = both.where((ts >= start_ms) & F.col("_period").isNotNull()).join(stats, ["_series", "_period"])
    base = F.coalesce("_m7", mean("_m1", "_m2", "_m3", "_m4"))
    shift = F.coalesce(F.col("_recent_mean") - mean("_m2", "_m3", "_m4"), F.lit(0.0))
    points = points.withColumn("_base", base).withColumn("_raw", F.col("_base") + shift)
    points = points.withColumn("predicted", F.when(F.col("_raw") < 0, F.col("_base")).otherwise(F.col("_raw")))
    around = Window.partitionBy("_series", "_period").orderBy("ts").rowsBetween(-3, 3)
    points = points.withColumn("_pm", F.avg("predicted").over(around))
    dev = F.coalesce(F.col("_own_dev"), F.lit(0.0))
    return points.select(
        *labels,
        "ts",
        "value",
        "predicted",
        (F.col("_pm") + F.lit(z) * dev).alias("upper"),
        F.when(F.col("_pm").isNotNull(), F.greatest(F.col("_pm") - F.lit(z) * dev, F.lit(0.0))).alias("lower"),
        F.try_divide(F.col("value") - F.col("_raw"), F.col("_recent_dev")).alias("score"),
    )


def anomaly_matches(scores: DataFrame, labels: Sequence[str], op: str, match_type: str, z: float) -> DataFrame:
    """Match types on anomaly scores: 'below' negates the target (score < -z)."""
    target = -z if op == "2" else z
    cond = {
        "1": F.col("score") > target,
        "2": F.col("score") < target,
        "3": F.col("score") == target,
        "4": F.col("score") != target,
        "5": F.col("score") >= target,
        "6": F.col("score") <= target,
        "7": F.abs(F.col("score")) >= abs(target),
    }[op]
    hit = F.coalesce(cond, F.lit(False))
    agg = scores.where(F.col("score").isNotNull()).groupBy(*labels).agg(
        F.bool_or(hit).alias("_any"),
        F.bool_and(hit).alias("_all"),
        F.min_by("score", F.when(hit, F.col("ts"))).alias("_first"),
        F.min_by("ts", F.when(hit, F.col("ts"))).alias("_first_ts"),
        F.avg("score").alias("_avg"),
        F.sum("score").alias("_sum"),
        F.max_by("score", "ts").alias("_last"),
        F.max("ts").alias("_last_ts"),
    )
    reduced = {"3": F.col("_avg"), "4": F.col("_sum"), "5": F.col("_last")}
    if match_type == "1":
        fires, value, ts = F.col("_any"), F.col("_first"), F.col("_first_ts")
    elif match_type == "2":
        fires, value, ts = F.col("_all"), F.col("_first"), F.col("_first_ts")
    else:
        v = reduced[match_type]
        fires = {
            "1": v > target, "2": v < target, "3": v == target, "4": v != target,
            "5": v >= target, "6": v <= target, "7": F.abs(v) >= abs(target),
        }[op]
        value, ts = v, F.col("_last_ts")
    return agg.where(F.coalesce(fires, F.lit(False))).select(*labels, ts.alias("ts"), value.alias("score"))
