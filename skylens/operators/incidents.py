"""An incident next to a quiet period: what changed for services and hosts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylens.functions.fields import log_service
from skylens.functions.stats import exact_percentiles
from skylens.functions.timefn import HOUR_S
from skylens.operators import metrics as mt
from skylens.sources.stored import in_range

#: Measures that are 0 where nothing was counted; others are unknown then.
COUNTED = ("calls", "error_logs")


def compare_periods(spans: DataFrame, logs: DataFrame, points: DataFrame, series: DataFrame, incident_ms: int, before_ms: int, length_s: int) -> DataFrame:
    """(measure, source, incident, before) for two periods of ``length_s`` seconds that begin at the given times.

    Per service: calls, error_pct, p99_ms and error_logs. Per host: busy_cpu_s, the
    seconds its processors weren't idle, from hourly counter values; resets are left
    out. A measure has a row for each source with a value in either period.
    """
    starts = {"incident": incident_ms, "before": before_ms}
    within = lambda df, time, early_s=0: [
        in_range(df, time, start - early_s * 1000, start + length_s * 1000).withColumn("period", F.lit(name)) for name, start in starts.items()]
    both = lambda parts: parts[0].unionByName(parts[1])
    measure = lambda name, source, value: F.struct(F.lit(name).alias("measure"), source.cast("string").alias("source"), value.cast("double").alias("value"))

    failed = F.coalesce("has_error", F.lit(False)).cast("long")
    calls = exact_percentiles(both(within(spans.where("service is not null"), "ts_ns")), ["service", "period"], F.col("duration_ns") / 1e6, [0.99], ["p99"], {"calls": F.lit(1), "failed": failed})
    service = F.col("service")
    found = calls.select("period", F.inline(F.array(
        measure("calls", service, F.col("calls")), measure("error_pct", service, F.col("failed") * 100 / F.col("calls")), measure("p99_ms", service, F.col("p99")))))

    errors = both(within(logs.where((F.col("severity_number") >= 17) & log_service().isNotNull()), "ts_ns"))
    found = found.unionByName(_one(errors.groupBy("period", log_service().alias("source")).agg(F.count(F.lit(1)).alias("value")), measure, "error_logs"))

    # The hour before a period gives the first counter value to subtract.
    hours = mt.time_agg(both(within(mt.samples(points, "system_cpu_time"), "ts_ms", HOUR_S)), "max", HOUR_S, ["fingerprint", "period"])
    used = mt.with_labels(mt.counter_rate(hours, HOUR_S, ["fingerprint", "period"], divide=False, max_gap_s=None), series, ["host_name", "state"])
    inside = F.col("ts") >= F.when(F.col("period") == "incident", incident_ms).otherwise(before_ms)
    used = used.where(inside & F.col("host_name").isNotNull() & (F.coalesce("state", F.lit("")) != "idle"))
    found = found.unionByName(_one(used.groupBy("period", F.col("host_name").alias("source")).agg(F.sum("value").alias("value")), measure, "busy_cpu_s"))

    of = lambda period: F.max(F.when(F.col("period") == period, F.col("value")))
    known = lambda value: F.coalesce(value, F.when(F.col("measure").isin(*COUNTED), 0.0))
    rows = found.groupBy("measure", "source").agg(of("incident").alias("incident"), of("before").alias("before"))
    return rows.withColumns({period: known(F.col(period)) for period in starts})


def _one(df: DataFrame, measure, name: str) -> DataFrame:
    row: Column = measure(name, F.col("source"), F.col("value"))
    return df.select("period", row.alias("row")).select("period", "row.*")
