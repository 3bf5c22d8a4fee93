"""Alert evaluation and alert-history analytics.

Rules and evaluation times are rows, so one job can replay many rules over
months of stored data. Evaluation times form a grid derived from the rule
parameters (its size grows with the time range, not with the data); data
points are mapped to the evaluations whose window holds them, so no
rule x series x time product is ever built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MINUTE_MS = 60_000

# Threshold operators by code: 1 above, 2 below, 3 equal, 4 not equal, 5 >=, 6 <=, 7 outside bounds.
OP_CODES = {"1": ">", "2": "<", "3": "==", "4": "!=", "5": ">=", "6": "<=", "7": "abs>="}


def compare_op(op: Column, v: Column, target: Column) -> Column:
    """Apply a rule operator code (a column) to value and target."""
    return (
        F.when(op == "1", v > target)
        .when(op == "2", v < target)
        .when(op == "3", v == target)
        .when(op == "4", v != target)
        .when(op == "5", v >= target)
        .when(op == "6", v <= target)
        .when(op == "7", F.abs(v) >= target)
        .otherwise(F.lit(False))
    )


def evaluation_grid(spark: SparkSession, start_ms: int, end_ms: int, every_s: int, inclusive_end: bool = True) -> DataFrame:
    """Evaluation times start, start + every, ... up to end."""
    step = every_s * 1000
    last = end_ms if inclusive_end else end_ms - 1
    return spark.range(1).select(F.explode(F.sequence(F.lit(start_ms), F.lit(last), F.lit(step))).alias("t"))


def match_windows(
    points: DataFrame,
    keys: Sequence[str],
    evals: DataFrame,
    window_s: int,
    delay_s: int,
    step_s: int,
) -> DataFrame:
    """Map each point (keys, ts, value) to the evaluations t whose window [t-delay-window, t-delay) holds it.

    Points sit on a ``step_s`` grid and evaluations on the same or a coarser
    one, so each point belongs to window_s / step_s evaluations at most.
    """
    step = F.lit(step_s * 1000)
    lo = F.col("ts") + F.lit(delay_s * 1000)
    hi = lo + F.lit(window_s * 1000)
    # Evaluations t with lo < t <= hi on the step grid.
    first = lo - F.pmod(lo, step) + step
    last = hi - F.pmod(hi, step)
    exploded = points.select(*keys, "ts", "value", F.explode(F.sequence(first, last, step)).alias("t"))
    return exploded.join(evals, "t", "left_semi")


def replay_any_above(
    series: DataFrame,
    keys: Sequence[str],
    evals: DataFrame,
    target: float,
    window_s: int,
    delay_s: int,
    step_s: int,
) -> DataFrame:
    """State changes of a rule that fires when any point in the window is above ``target`` (hold 0).

    ``evals`` lists the evaluation times that are not suppressed; they get a
    running index so that runs of consecutive firing evaluations are found
    with the gaps-and-islands method. Output: eval_ts, keys, state, value.
    """
    idx_w = Window.orderBy("t")
    # The grid holds one row per evaluation time, bounded by range / every.
    indexed = evals.select("t", F.row_number().over(idx_w).alias("idx"))
    hot = series.where(F.col("value") > target)
    hits = match_windows(hot, keys, evals, window_s, delay_s, step_s)
    per_eval = hits.groupBy(*keys, "t").agg(F.min_by("value", "ts").alias("value"))
    per_eval = per_eval.join(indexed, "t")
    run_w = Window.partitionBy(*keys).orderBy("idx")
    runs = per_eval.withColumn("_run", F.col("idx") - F.row_number().over(run_w))
    spans = runs.groupBy(*keys, "_run").agg(
        F.min("idx").alias("_s"), F.max("idx").alias("_e"), F.min_by("value", "idx").alias("value")
    )
    firing = spans.join(indexed.withColumnRenamed("idx", "_s"), "_s").select(
        F.col("t").alias("eval_ts"), *keys, F.lit("firing").alias("state"), "value"
    )
    resolved = spans.withColumn("_n", F.col("_e") + 1).join(indexed.withColumnRenamed("idx", "_n"), "_n").select(
        F.col("t").alias("eval_ts"), *keys, F.lit("inactive").alias("state"), F.lit(None).cast("double").alias("value")
    )
    return firing.unionByName(resolved)


def window_matches(points: DataFrame, keys: Sequence[str], window_col: Column, rule: DataFrame) -> DataFrame:
    """Match types of threshold rules per series and window.

    ``points``: keys, ts, value; ``rule``: one row per rule with rule_id,
    metric, op, match_type, target, min_points (joined on metric). Match
    types: 1 any point (value = first match), 2 all points (min for above,
    max for below, else first), 3 mean, 4 sum, 5 last point.
    """
    j = points.withColumn("window", window_col).join(rule, "metric")
    cond = F.coalesce(compare_op(F.col("op"), F.col("value"), F.col("target")), F.lit(False))
    agg = j.groupBy("rule_id", "op", "match_type", "target", "min_points", *keys, "window").agg(
        F.count(F.lit(1)).alias("_n"),
        F.bool_or(cond).alias("_any"),
        F.bool_and(cond).alias("_all"),
        F.min_by("value", F.when(cond, F.col("ts"))).alias("_first_match"),
        F.min_by("value", "ts").alias("_first"),
        F.max_by("value", "ts").alias("_last"),
        F.min("value").alias("_min"),
        F.max("value").alias("_max"),
        F.avg("value").alias("_avg"),
        F.sum("value").alias("_sum"),
    )
    op, mt, tg = F.col("op"), F.col("match_type"), F.col("target")
    all_value = F.when(op == "1", F.col("_min")).when(op == "2", F.col("_max")).otherwise(F.col("_first"))
    fires = (
        F.when(mt == "1", F.col("_any"))
        .when(mt == "2", F.col("_all"))
        .when(mt == "3", compare_op(op, F.col("_avg"), tg))
        .when(mt == "4", compare_op(op, F.col("_sum"), tg))
        .when(mt == "5", compare_op(op, F.col("_last"), tg))
        .otherwise(F.lit(False))
    )
    value = (
        F.when(mt == "1", F.col("_first_match"))
        .when(mt == "2", all_value)
        .when(mt == "3", F.col("_avg"))
        .when(mt == "4", F.col("_sum"))
        .when(mt == "5", F.col("_last"))
    )
    enough = (F.col("min_points") <= 0) | (F.col("_n") >= F.col("min_points"))
    return agg.where(F.coalesce(fires, F.lit(False)) & enough).select("rule_id", *keys, "window", value.alias("value"))


def absent_periods(sample_ts: DataFrame, start_ms: int, end_ms: int, absent_min: int) -> DataFrame:
    """Maximal runs of whole minutes t in [start, end] with no sample in [t - absent_min, t).

    Works on the minutes that hold samples (at most one row per minute), so
    its size depends on the time range only.
    """
    lim = absent_min * MINUTE_MS
    minutes = sample_ts.groupBy((F.col("ts_ms") - F.pmod("ts_ms", F.lit(MINUTE_MS))).alias("m")).agg(
        F.max("ts_ms").alias("last_ts")
    )
    w = Window.orderBy("m")
    # One row per occupied minute: bounded by the time range.
    gaps = minutes.select(
        F.lag("m").over(w).alias("a"), F.lag("last_ts").over(w).alias("a_last"), F.col("m").alias("b")
    )
    inner = gaps.where(F.col("a").isNotNull()).select(
        (F.col("a") + F.lit(lim + MINUTE_MS)).alias("first_ts"), F.col("b").alias("last_ts"), F.col("a_last").alias("last_seen_ms")
    )
    edges = minutes.agg(F.min("m").alias("f"), F.max("m").alias("l"), F.max("last_ts").alias("l_last"))
    before = edges.select(F.lit(start_ms).cast("long").alias("first_ts"), F.coalesce("f", F.lit(end_ms)).alias("last_ts"), F.lit(None).cast("long").alias("last_seen_ms"))
    after = edges.where(F.col("l").isNotNull()).select(
        (F.col("l") + F.lit(lim + MINUTE_MS)).alias("first_ts"), F.lit(end_ms).cast("long").alias("last_ts"), F.col("l_last").alias("last_seen_ms")
    )
    runs = inner.unionByName(before).unionByName(after)
    clamped = runs.select(
        F.greatest(F.col("first_ts"), F.lit(start_ms)).alias("first_ts"),
        F.least(F.col("last_ts"), F.lit(end_ms)).alias("last_ts"),
        "last_seen_ms",
    )
    return clamped.where(F.col("first_ts") <= F.col("last_ts"))


def dedupe_history(history: DataFrame) -> DataFrame:
    """Exact duplicate history rows count once (maps compared by sorted entries)."""
    key = F.array_sort(F.map_entries("labels"))
    return history.withColumn("_lk", key).dropDuplicates(
        ["rule_id", "rule_name", "fingerprint", "_lk", "ts_ms", "state", "state_changed", "overall_state", "overall_state_changed", "value"]
    ).drop("_lk")


def notifications(history: DataFrame, end_ms: int, resend_s: int) -> DataFrame:
    """Notifications due: 'firing' at a run start, 'resend' every resend_s within it, 'resolved' at its end."""
    h = history.select("rule_id", "fingerprint", "ts_ms", "state")
    w = Window.partitionBy("rule_id", "fingerprint").orderBy("ts_ms", "state")
    # Later rows are the preceding ones in descending order: a running frame, linear in the rows.
    later = Window.partitionBy("rule_id", "fingerprint").orderBy(F.col("ts_ms").desc(), F.col("state").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    marked = h.select(
        "*",
        F.lag("state").over(w).alias("_prev"),
        F.min(F.when(F.col("state") != "firing", F.struct("ts_ms", "state"))).over(later).alias("_next"),
    )
    starts = marked.where((F.col("state") == "firing") & (F.col("_prev").isNull() | (F.col("_prev") != "firing")))
    starts = starts.select(
        "rule_id",
        "fingerprint",
        F.col("ts_ms").alias("_start"),
        F.coalesce(F.col("_next.ts_ms"), F.lit(end_ms)).alias("_end"),
        F.col("_next.state").alias("_end_state"),
    )
    step = resend_s * 1000
    firing = starts.select("rule_id", "fingerprint", F.col("_start").alias("ts_ms"), F.lit("firing").alias("kind"))
    resend = starts.where(F.col("_start") + step < F.col("_end")).select(
        "rule_id",
        "fingerprint",
        F.explode(F.sequence(F.col("_start") + step, F.col("_end") - 1, F.lit(step))).alias("ts_ms"),
        F.lit("resend").alias("kind"),
    )
    resolved = starts.where(F.col("_end_state") == "inactive").select(
        "rule_id", "fingerprint", F.col("_end").alias("ts_ms"), F.lit("resolved").alias("kind")
    )
    return firing.unionByName(resend).unionByName(resolved)


def overall_changes(history: DataFrame) -> DataFrame:
    return (
        history.where(F.col("overall_state_changed") & F.col("overall_state").isin("firing", "inactive"))
        .select("rule_id", "ts_ms", "overall_state")
        .distinct()
    )


def state_intervals(history: DataFrame, end_ms: int) -> DataFrame:
    """Alternating firing / inactive intervals of each rule's overall state."""
    ch = overall_changes(history)
    w = Window.partitionBy("rule_id").orderBy("ts_ms", "overall_state")
    merged = ch.withColumn("_prev", F.lag("overall_state").over(w)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("overall_state"))
    )
    w2 = Window.partitionBy("rule_id").orderBy("ts_ms", "overall_state")
    return merged.select(
        "rule_id",
        F.col("overall_state").alias("state"),
        F.col("ts_ms").alias("start_ms"),
        F.coalesce(F.lead("ts_ms").over(w2), F.lit(end_ms)).alias("end_ms"),
    )


def firing_resolutions(history: DataFrame) -> DataFrame:
    """Each firing time of a rule with the earliest later resolution (NULL if none)."""
    ch = overall_changes(history)
    marked = ch.groupBy("rule_id", "ts_ms").agg(
        F.bool_or(F.col("overall_state") == "firing").alias("_fire"),
        F.bool_or(F.col("overall_state") == "inactive").alias("_res"),
    )
    # One row per time, so the rows before the current one in descending order
    # are exactly the later times: a running frame, linear in the rows.
    w = Window.partitionBy("rule_id").orderBy(F.col("ts_ms").desc()).rowsBetween(Window.unboundedPreceding, -1)
    marked = marked.withColumn("resolved_ms", F.min(F.when(F.col("_res"), F.col("ts_ms"))).over(w))
    return marked.where(F.col("_fire")).select("rule_id", F.col("ts_ms").alias("fired_ms"), "resolved_ms")


def firing_trends(history: DataFrame, start_ms: int, days: int) -> DataFrame:
    """Firings and mean seconds to resolve per rule and UTC day, next to those ``days`` days earlier.

    Covers ``days`` days from ``start_ms`` (a midnight) on. A day appears if it or the
    earlier one has a firing.
    """
    length = days * 86_400_000
    fired = firing_resolutions(history).where((F.col("fired_ms") >= start_ms - length) & (F.col("fired_ms") < start_ms + length))
    before = F.col("fired_ms") < start_ms
    day = F.to_date(F.timestamp_millis(F.col("fired_ms") + F.when(before, length).otherwise(0)))
    seconds = (F.col("resolved_ms") - F.col("fired_ms")) / 1000.0
    return fired.groupBy("rule_id", day.alias("day")).agg(
        F.count_if(~before).alias("firings"), F.avg(F.when(~before, seconds)).alias("avg_resolve_s"),
        F.count_if(before).alias("prev_firings"), F.avg(F.when(before, seconds)).alias("prev_avg_resolve_s"))


def related_logs(alerts: DataFrame, logs: DataFrame, window_s: int, label_key: str, where: Column) -> DataFrame:
    """Log rows behind each firing of a log-count rule.

    ``alerts``: fingerprint, alert_ts_ms, service. A log matches when its
    service equals the alert's and ts_ns lies in [alert - window, alert]. Both
    sides are keyed by (service, window bucket) so a busy service spreads over
    many join keys.
    """
    step_ms = window_s * 1000
    a = alerts.select(
        "fingerprint",
        "alert_ts_ms",
        "service",
        F.explode(
            F.sequence(
                F.col("alert_ts_ms") - step_ms - F.pmod(F.col("alert_ts_ms") - step_ms, F.lit(step_ms)),
                F.col("alert_ts_ms") - F.pmod(F.col("alert_ts_ms"), F.lit(step_ms)),
                F.lit(step_ms),
            )
        ).alias("_b"),
    )
    svc = F.try_element_at(F.col("resource"), F.lit(label_key))
    ms = F.call_function("div", F.col("ts_ns"), F.lit(1_000_000))
    lg = logs.where(where & svc.isNotNull()).select(
        "id", "ts_ns", svc.alias("service"), (ms - F.pmod(ms, F.lit(step_ms))).alias("_b")
    )
    j = lg.join(a, ["service", "_b"])
    lo = (F.col("alert_ts_ms") - step_ms) * F.lit(1_000_000)
    hi = F.col("alert_ts_ms") * F.lit(1_000_000)
    return j.where((F.col("ts_ns") >= lo) & (F.col("ts_ns") <= hi)).select("fingerprint", "alert_ts_ms", "id", "ts_ns")


# Unit families and factors (relative to the family's base unit).
TIME_UNITS = {"ns": 1e-9, "us": 1e-6, "ms": 1e-3, "s": 1.0, "m": 60.0, "h": 3600.0, "d": 86400.0, "w": 604800.0}
DATA_UNITS = {
    "bytes": 1.0,
    "decbytes": 1.0,
    "kbytes": 1024.0,
    "mbytes": 1024.0**2,
    "gbytes": 1024.0**3,
    "tbytes": 1024.0**4,
    "deckbytes": 1e3,
    "decmbytes": 1e6,
    "decgbytes": 1e9,
    "dectbytes": 1e12,
}
DATA_RATE_UNITS = {
    "Bps": 1.0,
    "KBs": 1e3,
    "MBs": 1e6,
    "GBs": 1e9,
    "KiBs": 1024.0,
    "MiBs": 1024.0**2,
    "GiBs": 1024.0**3,
}
UNIT_FAMILIES = {"time": TIME_UNITS, "data": DATA_UNITS, "data_rate": DATA_RATE_UNITS}

# Units of displayed values. Those of the last two families differ in how a number is written only.
DISPLAY_FAMILIES = UNIT_FAMILIES | {
    "percent": {"percent": 1.0, "percentunit": 100.0},
    "bool": dict.fromkeys(("bool", "bool_yes_no", "bool_true_false", "bool_1_0"), 1.0),
    "throughput": dict.fromkeys(("cps", "ops", "reqps", "rps", "wps", "iops", "cpm", "opm", "rpm", "wpm"), 1.0),
}


def _unit_map(kind: str, families: dict[str, dict[str, float]] = UNIT_FAMILIES) -> Column:
    pairs = []
    for family, units in families.items():
        for unit, factor in units.items():
            pairs += [F.lit(unit), F.lit(family if kind == "family" else factor)]
    return F.create_map(*pairs)


def convert_unit(value: Column, src_unit: Column, dst_unit: Column, families: dict[str, dict[str, float]] = UNIT_FAMILIES) -> Column:
    """value * factor(src) / factor(dst) within one family; otherwise unchanged."""
    fam, fac = _unit_map("family", families), _unit_map("factor", families)
    fs, fd = F.try_element_at(fam, src_unit), F.try_element_at(fam, dst_unit)
    same = F.coalesce(fs == fd, F.lit(False))
    return F.when(same, value * F.try_element_at(fac, src_unit) / F.try_element_at(fac, dst_unit)).otherwise(value)


def _fmt(v: Column, unit: str) -> Column:
    return F.concat(F.regexp_replace(F.format_string("%.2f", v), r"\.?0+$", ""), F.lit(" " + unit))


def format_value(value: Column, unit: Column) -> Column:
    """Readable text of a value in a unit: durations and sizes scaled to a fitting unit."""
    fam, fac = _unit_map("family"), _unit_map("factor")
    family = F.try_element_at(fam, unit)
    base = value * F.try_element_at(fac, unit)
    a = F.abs(base)
    duration = (
        F.when(a < 1e-6, _fmt(base / 1e-9, "ns"))
        .when(a < 1e-3, _fmt(base / 1e-6, "µs"))
        .when(a < 1, _fmt(base / 1e-3, "ms"))
        .when(a < 60, _fmt(base, "s"))
        .when(a < 3600, _fmt(base / 60, "min"))
        .when(a < 86400, _fmt(base / 3600, "hour"))
        .otherwise(_fmt(base / 86400, "day"))
    )
    steps = [("B", 1.0), ("KiB", 1024.0), ("MiB", 1024.0**2), ("GiB", 1024.0**3), ("TiB", 1024.0**4)]
    size = _fmt(base / steps[-1][1], steps[-1][0])
    for name, f in reversed(steps[:-1]):
        size = F.when(a < f * 1024, _fmt(base / f, name)).otherwise(size)
    rate = F.concat(size, F.lit("/s"))
    plain = F.regexp_replace(F.format_string("%.2f", value), r"\.?0+$", "")
    plain = F.when((unit.isNull()) | (unit == ""), plain).otherwise(F.concat(plain, F.lit(" "), unit))
    return (
        F.when(F.isnan(value), F.lit("NaN"))
        .when(family == "time", duration)
        .when(family == "data", size)
        .when(family == "data_rate", rate)
        .otherwise(plain)
    )


def window_pairs(windows: DataFrame, rule_ids: DataFrame) -> DataFrame:
    """(rule_id, window) pairs: a window applies to its listed rules, or to every rule when the list is empty."""
    listed = windows.where(F.size("rule_ids") > 0).select("*", F.explode("rule_ids").alias("rule_id"))
    every = windows.where(F.size("rule_ids") == 0).withColumn("_k", F.lit(1))
    # Maintenance windows and rules are small configuration tables.
    every = every.join(rule_ids.select("rule_id").distinct().withColumn("_k", F.lit(1)), "_k").drop("_k")
    return listed.unionByName(every)


def _utc_ms(local: Column, tz: Column) -> Column:
    return F.unix_millis(F.to_utc_timestamp(local, tz))


def suppressed_evaluations(evals: DataFrame, windows: DataFrame) -> DataFrame:
    """Evaluations (rule_id, t) strictly inside a maintenance occurrence, with the window id.

    Fixed windows run from start_local to end_local; recurring ones start at
    the clock time of their start_time and last duration_s (possibly past
    midnight): daily, weekly on the listed weekdays, or monthly on the start's
    day of month, from the start date until end_time when set. All local
    times are read in the window's time zone.
    """
    pairs = window_pairs(windows, evals.select("rule_id").distinct())
    j = evals.join(pairs, "rule_id")
    tz = F.col("timezone")
    t = F.col("t")
    fixed = j.where(F.col("recurrence").isNull() & F.col("start_local").isNotNull()).where(
        (t > _utc_ms(F.to_timestamp("start_local"), tz)) & (t < _utc_ms(F.to_timestamp("end_local"), tz))
    )
    rec = j.where(F.col("recurrence").isNotNull())
    start = F.to_timestamp(F.col("recurrence.start_time"))
    end = F.to_timestamp(F.col("recurrence.end_time"))
    dur = F.col("recurrence.duration_s")
    local_day = F.to_date(F.from_utc_timestamp(F.timestamp_millis(t), tz))
    days_back = F.sequence(F.lit(0), F.ceil(dur / F.lit(86400)).cast("int"))
    cand = rec.select("*", F.explode(days_back).alias("_k")).withColumn("_d", F.date_sub(local_day, F.col("_k")))
    clock = F.date_format(start, "HH:mm:ss")
    occ_local = F.to_timestamp(F.concat(F.date_format("_d", "yyyy-MM-dd"), F.lit(" "), clock))
    occ_start = _utc_ms(occ_local, tz)
    weekday = F.lower(F.date_format("_d", "EEEE"))
    repeat_on = F.transform(F.col("recurrence.repeat_on"), lambda x: F.lower(x))
    on_day = (
        F.when(F.col("recurrence.repeat_type") == "daily", F.lit(True))
        .when(
            F.col("recurrence.repeat_type") == "weekly",
            F.when(F.size(repeat_on) > 0, F.array_contains(repeat_on, weekday)).otherwise(
                weekday == F.lower(F.date_format(start, "EEEE"))
            ),
        )
        .when(F.col("recurrence.repeat_type") == "monthly", F.dayofmonth("_d") == F.dayofmonth(start))
        .otherwise(F.lit(False))
    )
    valid = on_day & (F.col("_d") >= F.to_date(start)) & (end.isNull() | (occ_local <= end))
    recurring = cand.where(valid & (t > occ_start) & (t < occ_start + dur * F.lit(1000)))
    cols = ["rule_id", "window_id", "t"]
    return fixed.select(*cols).unionByName(recurring.select(*cols)).distinct()


def rule_evaluations(rules: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """Evaluation times of every rule: start + k * every_s within [start, end)."""
    seq = F.sequence(F.lit(start_ms), F.lit(end_ms - 1), F.col("every_s").cast("long") * F.lit(1000))
    return rules.select("rule_id", F.explode(seq).alias("t"))


def window_occurrences(windows: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """Maintenance occurrences (window_id, rule_ids, occ_start_ms, occ_end_ms) that touch [start, end).

    Fixed windows give one occurrence; recurring ones one per local day that
    their repeat rule selects, starting at the clock time of start_time and
    lasting duration_s. Rows grow with the calendar range, not with the data.
    """
    tz = F.col("timezone")
    fixed = windows.where(F.col("recurrence").isNull() & F.col("start_local").isNotNull()).select(
        "window_id",
        "rule_ids",
        _utc_ms(F.to_timestamp("start_local"), tz).alias("occ_start_ms"),
        _utc_ms(F.to_timestamp("end_local"), tz).alias("occ_end_ms"),
    )
    rec = windows.where(F.col("recurrence").isNotNull())
    start = F.to_timestamp(F.col("recurrence.start_time"))
    end = F.to_timestamp(F.col("recurrence.end_time"))
    dur = F.col("recurrence.duration_s")
    back_days = F.ceil(dur / F.lit(86400)).cast("int") + 1
    lo = F.greatest(F.to_date(start), F.date_sub(F.to_date(F.timestamp_millis(F.lit(start_ms))), back_days))
    hi = F.date_add(F.to_date(F.timestamp_millis(F.lit(end_ms))), 1)
    days = rec.select("*", F.explode(F.sequence(lo, hi)).alias("_d"))
    clock = F.date_format(start, "HH:mm:ss")
    occ_local = F.to_timestamp(F.concat(F.date_format("_d", "yyyy-MM-dd"), F.lit(" "), clock))
    weekday = F.lower(F.date_format("_d", "EEEE"))
    repeat_on = F.transform(F.col("recurrence.repeat_on"), lambda x: F.lower(x))
    on_day = (
        F.when(F.col("recurrence.repeat_type") == "daily", F.lit(True))
        .when(
            F.col("recurrence.repeat_type") == "weekly",
            F.when(F.size(repeat_on) > 0, F.array_contains(repeat_on, weekday)).otherwise(weekday == F.lower(F.date_format(start, "EEEE"))),
        )
        .when(F.col("recurrence.repeat_type") == "monthly", F.dayofmonth("_d") == F.dayofmonth(start))
        .otherwise(F.lit(False))
    )
    valid = on_day & (end.isNull() | (occ_local <= end))
    recurring = days.where(valid).select(
        "window_id",
        "rule_ids",
        _utc_ms(occ_local, tz).alias("occ_start_ms"),
        (_utc_ms(occ_local, tz) + dur * F.lit(1000)).alias("occ_end_ms"),
    )
    occ = fixed.unionByName(recurring)
    return occ.where((F.col("occ_end_ms") > start_ms) & (F.col("occ_start_ms") < end_ms))


def suppressed_counts(rules: DataFrame, windows: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """Per rule and window, the evaluations (start + k * every_s in [start, end)) strictly inside an occurrence.

    Only the suppressed evaluation times are generated, inside each
    occurrence, so the work is proportional to what is skipped.
    """
    occ = window_occurrences(windows, start_ms, end_ms)
    pairs = window_pairs(occ, rules.select("rule_id"))
    # Maintenance windows and rules are small configuration tables.
    j = pairs.join(rules.select("rule_id", "every_s"), "rule_id")
    step = F.col("every_s").cast("long") * F.lit(1000)
    base = F.lit(start_ms)
    lo = F.greatest(F.col("occ_start_ms"), F.lit(start_ms - 1))
    first = base + (F.floor((lo - base) / step).cast("long") + 1) * step
    upper = F.least(F.col("occ_end_ms"), F.lit(end_ms)) - 1
    last = base + F.floor((upper - base) / step).cast("long") * step
    times = j.where(first <= last).select("rule_id", "window_id", F.explode(F.sequence(first, last, step)).alias("t"))
    return times.distinct().groupBy("rule_id", "window_id").agg(F.count(F.lit(1)).alias("skipped"))
