"""Readers for the stored signal tables.

Every table is one Parquet dataset below a base folder (``<base>/<name>.parquet``).
Readers return lazy DataFrames; Catalyst prunes columns and pushes filters
into the scan, so callers select and filter as early or as late as they like.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylens.session import prepare

SIGNAL_TABLES = (
    "logs",
    "spans",
    "metric_points",
    "metric_series",
    "sketch_bins",
    "raw_lines",
    "otlp_batches",
    "alert_rules",
    "maintenance_windows",
    "alert_history",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(table_path(base, name))


def logs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "logs")


def server_logs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "server_logs")


def spans(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "spans")


def metric_points(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "metric_points")


def metric_series(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "metric_series")


def sketch_bins(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sketch_bins")


def raw_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "raw_lines")


def otlp_batches(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "otlp_batches")


def alert_rules(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "alert_rules")


def maintenance_windows(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "maintenance_windows")


def alert_history(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "alert_history")
