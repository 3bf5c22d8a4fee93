"""Metric operators: label resolution, time and space aggregation, counter
rates, histogram and sketch quantiles, rollups and series indexes.

Samples are ``(metric, fingerprint, ts_ms, value)``; a fingerprint names one
series, whose labels live in ``metric_series`` (one to many registrations).
Aggregation runs in two stages: per series and time bucket first (time
aggregation), then across series (space aggregation). Series functions
that need order (rates) use windows partitioned by series, after bucketing,
so no window ever holds more than one series' buckets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylens.functions.timefn import DAY_S, bucket_ms_of_ms

AGG_FNS = ("avg", "sum", "min", "max", "count", "count_distinct", "latest")


def samples(points: DataFrame, metric: str | Sequence[str], drop_nan: bool = True) -> DataFrame:
    """Samples of one or several metrics; NaN values removed unless asked."""
    names = [metric] if isinstance(metric, str) else list(metric)
    out = points.where(F.col("metric").isin(*names))
    if drop_nan:
        out = out.where(~F.isnan("value"))
    return out


def latest_labels(series: DataFrame) -> DataFrame:
    """Labels of each fingerprint's newest registration: fingerprint, metric, labels."""
    # Newest registration; ties broken by metric, then label text, so reruns agree.
    order = F.struct(-F.col("ts_ms"), F.col("metric"), F.to_json(F.array_sort(F.map_entries("labels"))))
    return series.groupBy("fingerprint").agg(F.min_by(F.struct("metric", "labels"), order).alias("_x")).select(
        "fingerprint", "_x.metric", "_x.labels"
    )


def series_labels(series: DataFrame, keys: Sequence[str], missing: str | None = None) -> DataFrame:
    """fingerprint plus one column per label key, from the newest registration."""
    latest = latest_labels(series)
    cols = []
    for k in keys:
        v = F.try_element_at(F.col("labels"), F.lit(k))
        cols.append((F.coalesce(v, F.lit(missing)) if missing is not None else v).alias(k))
    return latest.select("fingerprint", *cols)


def with_labels(df: DataFrame, series: DataFrame, keys: Sequence[str], missing: str | None = None) -> DataFrame:
    """Attach label columns; fingerprints without a registration are left out."""
    return df.join(series_labels(series, keys, missing), "fingerprint")


def time_agg(
    smp: DataFrame,
    fn: str,
    step_s: int,
    keys: Sequence[str] = ("fingerprint",),
) -> DataFrame:
    """Per series and epoch-aligned bucket: one of :data:`AGG_FNS`. Columns keys, ts, value."""
    ts = bucket_ms_of_ms("ts_ms", step_s).alias("ts")
    v = F.col("value")
    exprs = {
        "avg": F.avg(v),
        "sum": F.sum(v),
        "min": F.min(v),
        "max": F.max(v),
        "count": F.count(v).cast("double"),
        "count_distinct": F.count_distinct(v).cast("double"),
        # Newest sample; ties broken by the greatest value.
        "latest": F.max_by(v, F.struct("ts_ms", "value")),
    }
    return smp.groupBy(*keys, ts).agg(exprs[fn].alias("value"))


def space_agg(df: DataFrame, by: Sequence[str], fn: str, value: str = "value") -> DataFrame:
    """Across series per group and ``ts``: sum, avg, min, max or count."""
    v = F.col(value)
    exprs = {"sum": F.sum(v), "avg": F.avg(v), "min": F.min(v), "max": F.max(v), "count": F.count(v).cast("double")}
    return df.groupBy(*by, "ts").agg(exprs[fn].alias("value"))


def counter_rate(
    bucketed: DataFrame,
    step_s: int,
    keys: Sequence[str] = ("fingerprint",),
    divide: bool = True,
    max_gap_s: int | None = DAY_S,
) -> DataFrame:
    """Rate (or increase) between consecutive buckets of each series.

    The first bucket, a decrease (counter reset) and a gap of ``max_gap_s`` or
    more give no row. Input columns: keys, ts, value (the bucket maximum).
    """
    w = Window.partitionBy(*keys).orderBy("ts")
    prev_v = F.lag("value").over(w)
    prev_ts = F.lag("ts").over(w)
    out = bucketed.select(*keys, "ts", "value", prev_v.alias("_pv"), prev_ts.alias("_pt"))
    gap_s = (F.col("ts") - F.col("_pt")) / 1000.0
    delta = F.col("value") - F.col("_pv")
    ok = F.col("_pv").isNotNull() & (delta >= 0)
    if max_gap_s is not None:
        ok = ok & (gap_s < F.lit(float(max_gap_s)))
    val = delta / gap_s if divide else delta
    return out.where(ok).select(*keys, "ts", val.alias("value"))


def counter_rate_column(
    value: str = "value", ts: str = "ts", keys: Sequence[str] = ("fingerprint",), divide: bool = True, max_gap_s: int | None = DAY_S
) -> Column:
    """The counter rate of :func:`counter_rate` as a column (NULL where it gives no value)."""
    w = Window.partitionBy(*keys).orderBy(ts)
    prev_v, prev_ts = F.lag(value).over(w), F.lag(ts).over(w)
    gap_s = (F.col(ts) - prev_ts) / 1000.0
    delta = F.col(value) - prev_v
    ok = prev_v.isNotNull() & (delta >= 0)
    if max_gap_s is not None:
        ok = ok & (gap_s < F.lit(float(max_gap_s)))
    return F.when(ok, delta / gap_s if divide else delta)


def reset_aware_rate(bucketed: DataFrame, start_ms: int, keys: Sequence[str] = ("fingerprint",), divide: bool = True) -> DataFrame:
    """Counter rate where a reset yields the new value and the first point starts from 0 at ``start_ms``."""
    w = Window.partitionBy(*keys).orderBy("ts")
    prev_v = F.coalesce(F.lag("value").over(w), F.lit(0.0))
    prev_ts = F.coalesce(F.lag("ts").over(w), F.lit(start_ms))
    out = bucketed.select(*keys, "ts", "value", prev_v.alias("_pv"), prev_ts.alias("_pt"))
    delta = F.col("value") - F.col("_pv")
    secs = (F.col("ts") - F.col("_pt")) / 1000.0
    val = F.when(delta < 0, F.col("value")).otherwise(F.try_divide(delta, secs) if divide else delta)
    return out.select(*keys, "ts", val.alias("value"))


def parse_le(le: Column) -> Column:
    """Histogram bound text as a number; '+Inf' is infinity."""
    return le.try_cast("double")


def bucket_quantile(buckets: DataFrame, group: Sequence[str], q: float, le: str = "le", count: str = "value") -> DataFrame:
    """One quantile of :func:`bucket_quantiles`, as ``value``."""
    return bucket_quantiles(buckets, group, {"value": q}, le, count).select(*group, "value")


def bucket_quantiles(buckets: DataFrame, group: Sequence[str], qs: Mapping[str, float], le: str = "le", count: str = "value", slack: float = 0.0) -> DataFrame:
    """Quantiles from cumulative histogram buckets, per group, in a column for each name in ``qs``.

    Bounds are parsed and sorted, equal bounds merged, counts made
    non-decreasing; the quantile interpolates linearly inside the first bucket
    whose count reaches q * total (the +Inf count). A hit in +Inf returns the
    previous bound. Groups without +Inf, with under two buckets or with total
    0 give no row. A count that lacks no more than the share ``slack`` reaches
    q * total, so that sums of rates aren't judged by their last digits.
    """
    merged = buckets.select(*group, parse_le(F.col(le)).alias("_le"), F.col(count).alias("_c")).where(
        F.col("_le").isNotNull()
    )
    merged = merged.groupBy(*group, "_le").agg(F.sum("_c").alias("_c"))
    w = Window.partitionBy(*group).orderBy("_le").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    mono = merged.withColumn("_cm", F.max("_c").over(w))
    arr = mono.groupBy(*group).agg(F.array_sort(F.collect_list(F.struct("_le", "_cm"))).alias("_a"))
    a = F.col("_a")
    n = F.size(a)
    last = F.element_at(a, -1)
    total = last["_cm"]
    bounded = (n >= 2) & (last["_le"] == F.lit(float("inf"))) & (total > 0)

    def quantile(q: float) -> Column:
        if not 0 <= q <= 1:
            return F.lit(float("-inf" if q < 0 else "inf"))
        rank = F.lit(float(q)) * total
        idx = F.array_position(F.transform(a, lambda x: x["_cm"] >= rank * (1 - slack)), True).cast("int")
        cur = F.element_at(a, F.greatest(idx, F.lit(1)))
        prev = F.element_at(a, F.greatest(idx - 1, F.lit(1)))
        start_le = F.when(idx == 1, F.lit(0.0)).otherwise(prev["_le"])
        start_c = F.when(idx == 1, F.lit(0.0)).otherwise(prev["_cm"])
        interp = start_le + (cur["_le"] - start_le) * F.least(F.try_divide(rank - start_c, cur["_cm"] - start_c), F.lit(1.0))
        return (
            F.when(idx == n, F.element_at(a, F.greatest(n - 1, F.lit(1)))["_le"])
            .when((idx == 1) & (cur["_le"] <= 0), cur["_le"])
            .otherwise(interp)
        )

    return arr.where(bounded).select(*group, *(quantile(q).alias(name) for name, q in qs.items()))


# Exponential-histogram bin ratio: bin i covers (G^(i-1), G^i].
SKETCH_GAMMA = 1.01 / 0.99


def sketch_bin_value(sign: Column, bin_: Column) -> Column:
    """Representative value of a bin: 2 g^i / (g + 1), signed; 0 for the zero bin."""
    mag = F.lit(2.0) * F.pow(F.lit(SKETCH_GAMMA), bin_.cast("double")) / F.lit(SKETCH_GAMMA + 1)
    return F.when(sign == 0, F.lit(0.0)).otherwise(F.when(sign < 0, -mag).otherwise(mag))


def sketch_quantiles(bins: DataFrame, group: Sequence[str], qs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Lower quantiles (rank ceil(q n), at least 1) of merged exponential-histogram bins.

    Bins are merged by adding counts per (sign, bin); the answer is within
    the sketch's 1% relative error. Columns: group, one per name, n.
    """
    merged = bins.groupBy(*group, "sign", "bin").agg(F.sum("count").alias("_c"))
    # Order of represented values: negatives by descending bin, zero, positives by ascending bin.
    okey = F.struct(
        F.when(F.col("sign") < 0, F.lit(0)).when(F.col("sign") == 0, F.lit(1)).otherwise(F.lit(2)).alias("s"),
        F.when(F.col("sign") < 0, -F.col("bin")).when(F.col("sign") == 0, F.lit(0)).otherwise(F.col("bin")).alias("b"),
    )
    merged = merged.withColumn("_k", okey)
    run = Window.partitionBy(*group).orderBy("_k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*group)
    cum = merged.select(
        *group,
        "_k",
        sketch_bin_value(F.col("sign"), F.col("bin")).alias("_v"),
        F.sum("_c").over(run).alias("_cum"),
        F.sum("_c").over(whole).alias("n"),
    )
    aggs = []
    for q, name in zip(qs, names):
        rank = F.greatest(F.ceil(F.lit(float(q)) * F.col("n")), F.lit(1))
        aggs.append(F.min_by(F.col("_v"), F.when(F.col("_cum") >= rank, F.col("_k"))).alias(name))
    return cum.groupBy(*group).agg(*aggs, F.max("n").cast("long").alias("n")).select(*group, *names, "n")


def rollup(smp: DataFrame, grain_s: int) -> DataFrame:
    """last, last_ts_ms, min, max, sum and count per metric, series and bucket."""
    ts = bucket_ms_of_ms("ts_ms", grain_s).alias("ts_ms")
    last = F.max_by(F.struct(F.col("ts_ms").alias("t"), F.col("value").alias("v")), F.struct("ts_ms", "value"))
    agg = smp.groupBy("metric", "fingerprint", ts).agg(
        last.alias("_l"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.sum("value").alias("sum"),
        F.count(F.lit(1)).alias("count"),
    )
    return agg.select(
        F.lit(grain_s).alias("grain_s"),
        "metric",
        "fingerprint",
        "ts_ms",
        F.col("_l.v").alias("last"),
        F.col("_l.t").alias("last_ts_ms"),
        "min",
        "max",
        "sum",
        "count",
    )


def merge_rollups(rows: DataFrame, grain_s: int) -> DataFrame:
    """Roll finer rollup rows up to a coarser grain (rollups merge)."""
    ts = bucket_ms_of_ms("ts_ms", grain_s).alias("ts_ms")
    last = F.max_by(F.struct(F.col("last_ts_ms").alias("t"), F.col("last").alias("v")), F.struct("last_ts_ms", "last"))
    agg = rows.groupBy("metric", "fingerprint", ts).agg(
        last.alias("_l"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        F.sum("sum").alias("sum"),
        F.sum("count").alias("count"),
    )
    return agg.select(
        F.lit(grain_s).alias("grain_s"),
        "metric",
        "fingerprint",
        "ts_ms",
        F.col("_l.v").alias("last"),
        F.col("_l.t").alias("last_ts_ms"),
        "min",
        "max",
        "sum",
        "count",
    )


def choose_rollup_grain(range_s: int, step_s: int, fn: str) -> int:
    """Table for a query: raw below a day, 5 min below a week, else 30 min.

    A grain is only used when it divides the step; count_distinct and latest
    always read raw samples.
    """
    if fn in ("count_distinct", "latest"):
        return 0
    if range_s >= 7 * DAY_S and step_s % 1800 == 0:
        return 1800
    if range_s >= DAY_S and step_s % 300 == 0:
        return 300
    return 0


def time_agg_from_rollup(rows: DataFrame, fn: str, step_s: int) -> DataFrame:
    """Time aggregation answered from rollup rows (avg = sum / count)."""
    ts = bucket_ms_of_ms("ts_ms", step_s).alias("ts")
    agg = rows.groupBy("fingerprint", ts).agg(
        F.sum("sum").alias("_s"), F.sum("count").alias("_n"), F.min("min").alias("_mn"), F.max("max").alias("_mx")
    )
    expr = {
        "avg": F.col("_s") / F.col("_n"),
        "sum": F.col("_s"),
        "min": F.col("_mn"),
        "max": F.col("_mx"),
        "count": F.col("_n").cast("double"),
    }[fn]
    return agg.select("fingerprint", "ts", expr.alias("value"))


# Grains of the series index: name and length in seconds.
INDEX_GRAINS = [("1h", 3_600), ("6h", 21_600), ("1d", 86_400), ("1w", 604_800)]


def series_index(points: DataFrame, series: DataFrame, grain: str, grain_s: int) -> DataFrame:
    """One row per fingerprint and bucket with samples, with the series metric and labels."""
    counted = points.groupBy("fingerprint", bucket_ms_of_ms("ts_ms", grain_s).alias("bucket_ms")).agg(
        F.count(F.lit(1)).alias("n_samples")
    )
    latest = latest_labels(series)
    return counted.join(latest, "fingerprint").select(
        F.lit(grain).alias("grain"), "fingerprint", "bucket_ms", "metric", "labels", "n_samples"
    )


def coarser_index(index: DataFrame, grain: str, grain_s: int) -> DataFrame:
    """The index of a longer grain, added up from that of a grain which divides it."""
    bucket = bucket_ms_of_ms("bucket_ms", grain_s).alias("bucket_ms")
    return index.groupBy("fingerprint", bucket).agg(F.first("metric").alias("metric"), F.first("labels").alias("labels"), F.sum("n_samples").alias("n_samples")).select(
        F.lit(grain).alias("grain"), "fingerprint", "bucket_ms", "metric", "labels", "n_samples"
    )


def labels_fingerprint(metric: Column, labels: Column) -> Column:
    """Stable 64-bit id of a metric and label set (entry order ignored)."""
    return F.xxhash64(metric, F.array_sort(F.map_entries(labels)))


def newest_values(smp: DataFrame) -> DataFrame:
    """The newest sample of each series (ties: the greatest value): metric, fingerprint, ts_ms, value."""
    newest = F.max(F.struct("ts_ms", "value")).alias("newest")
    return smp.groupBy("metric", "fingerprint").agg(newest).select("metric", "fingerprint", "newest.*")


def label_cardinality(series: DataFrame, points: DataFrame) -> DataFrame:
    """How many series each label of a metric makes: metric, label, series, label_values, series_without, samples.

    A series is a distinct label set. ``series_without`` counts the sets that are left
    once the label is gone from all of them: what the sets with the label become, and
    the sets without it that none of those turns into. Labels that start with '__' have no row.
    """
    sets = series.select("metric", F.array_sort(F.map_entries("labels")).alias("labels")).distinct()
    label = F.explode("labels").alias("label")
    rest = F.filter("labels", lambda e: e["key"] != F.col("label.key"))
    carried = sets.select("metric", "labels", label).where("not startswith(label.key, '__')").select("metric", "label", rest.alias("labels"))
    left = carried.groupBy("metric", F.col("label.key").alias("label"), "labels").agg(F.count(F.lit(1)).alias("carriers"))
    merged = left.join(sets.withColumn("exists", F.lit(1)), ["metric", "labels"], "left")
    without = merged.groupBy("metric", "label").agg(F.sum("carriers").alias("carriers"), F.count_if(F.col("exists").isNull()).alias("new"))
    values = carried.select("metric", F.col("label.key").alias("label"), F.col("label.value").alias("value")).distinct().groupBy("metric", "label").agg(F.count(F.lit(1)).alias("label_values"))
    total = sets.groupBy("metric").agg(F.count(F.lit(1)).alias("series"))
    samples_of = points.groupBy("metric").agg(F.count(F.lit(1)).alias("samples"))
    return without.join(values, ["metric", "label"]).join(total, "metric").join(samples_of, "metric", "left").select(
        "metric", "label", "series", "label_values", (F.col("series") - F.col("carriers") + F.col("new")).alias("series_without"), F.coalesce("samples", F.lit(0)).alias("samples"))


def time_left(smp: DataFrame, keys: Sequence[str], last_s: int = DAY_S) -> DataFrame:
    """When what is free runs out, from the straight line through each group's last ``last_s`` seconds of samples.

    Columns: keys, last_ms, free (the line at last_ms), per_day (its slope) and
    days_left, which is 0 if nothing is free and NULL if free falls by less than 1 a
    day. Samples of one time only have a mean and no slope.
    """
    last = smp.groupBy(*keys).agg(F.max("ts_ms").alias("last_ms"))
    # Days before the last sample keep the sums small, so that no digits are lost.
    days = (F.col("ts_ms") - F.col("last_ms")) / (DAY_S * 1000)
    recent = smp.join(last, list(keys)).where(F.col("ts_ms") > F.col("last_ms") - last_s * 1000).withColumn("_days", days)
    one_time = F.min("_days") == 0
    line = recent.groupBy(*keys, "last_ms").agg(
        F.when(one_time, F.avg("value")).otherwise(F.regr_intercept("value", "_days")).alias("free"),
        F.when(~one_time, F.regr_slope("value", "_days")).alias("per_day"))
    left = F.when(F.col("per_day").isNull(), None).when(F.col("free") <= 0, 0.0).when(F.col("per_day") <= -1, F.col("free") / -F.col("per_day"))
    return line.withColumn("days_left", left)
