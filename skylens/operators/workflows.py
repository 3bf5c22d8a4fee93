"""Workflow-scheduler analytics: DAG runs and task runs recorded as spans.

DAG runs carry attrs_string ``category`` = 'DAG runs'; scheduler task runs
carry 'scheduler'. Dates arrive as text in several formats; only ISO 8601
date-times parse, anything else leaves the row out where a date is required.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylens.functions.dates import parse_iso_datetime
from skylens.functions.fields import attr_str


def dag_runs(spans: DataFrame) -> DataFrame:
    return spans.where(attr_str("category") == "DAG runs")


def task_spans(spans: DataFrame) -> DataFrame:
    dag = attr_str("dag_id")
    return spans.where((attr_str("category") == "scheduler") & dag.isNotNull() & (dag != ""))


def since(ts: Column, since_ms: int) -> Column:
    return F.coalesce(ts >= F.timestamp_millis(F.lit(since_ms)), F.lit(False))


def workflow_failure_rate(spans: DataFrame, since_ms: int) -> DataFrame:
    """Failed share of DAG runs per DAG, plus one all-DAG row (dag_id NULL)."""
    runs = dag_runs(spans).where(since(parse_iso_datetime(attr_str("run_start_date")), since_ms))
    runs = runs.select(attr_str("dag_id").alias("dag_id"), (F.coalesce(attr_str("state"), F.lit("")) == "failed").alias("_f"))
    per = runs.groupBy("dag_id").agg(F.count_if("_f").alias("failed"), F.count(F.lit(1)).alias("runs"))
    per = per.select("dag_id", "failed", "runs", (F.col("failed") * 100.0 / F.col("runs")).alias("percent_failed"))
    total = runs.agg(F.count_if("_f").alias("failed"), F.count(F.lit(1)).alias("runs"))
    total = total.select(
        F.lit(None).cast("string").alias("dag_id"),
        "failed",
        "runs",
        F.coalesce(F.try_divide(F.col("failed") * 100.0, F.col("runs")), F.lit(0.0)).alias("percent_failed"),
    )
    return per.unionByName(total)


def task_failure_rate(spans: DataFrame, since_ms: int) -> DataFrame:
    """Failed share of scheduler task runs; NULL percentage when there are none."""
    tasks = task_spans(spans).where(since(parse_iso_datetime(attr_str("execution_date")), since_ms))
    agg = tasks.agg(
        F.count_if(F.coalesce(attr_str("state"), F.lit("")) == "failed").alias("failed"), F.count(F.lit(1)).alias("tasks")
    )
    return agg.select("failed", "tasks", F.try_divide(F.col("failed") * 100.0, F.col("tasks")).alias("error_rate_pct"))


def workflow_runs(spans: DataFrame, since_ms: int) -> DataFrame:
    """DAG runs since a time with a positive duration."""
    start = parse_iso_datetime(attr_str("run_start_date"))
    duration = attr_str("run_duration").try_cast("double")
    runs = dag_runs(spans).where(since(start, since_ms) & F.coalesce(duration > 0, F.lit(False)))
    return runs.select(
        attr_str("dag_id").alias("dag_id"),
        duration.alias("run_duration"),
        start.alias("run_start"),
        parse_iso_datetime(attr_str("run_end_date")).alias("run_end"),
        attr_str("state").alias("state"),
    )


def task_runs(spans: DataFrame, since_ms: int) -> DataFrame:
    """Scheduler task runs since a time, with parsed start and end."""
    tasks = task_spans(spans).where(since(parse_iso_datetime(attr_str("execution_date")), since_ms))
    return tasks.select(
        "name",
        attr_str("dag_id").alias("dag_id"),
        parse_iso_datetime(attr_str("start_date")).alias("run_start"),
        parse_iso_datetime(attr_str("end_date")).alias("run_end"),
        attr_str("state").alias("state"),
    )
