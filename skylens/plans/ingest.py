"""Ready-made ingest jobs: OTLP batches, application log files and node syslog.

Each writes its tables below ``out`` (by default below the checkpoint folder) and
returns the rows of the main one. A repeated run replaces its own rows. Batches that
can't be parsed go to the table ``quarantine`` with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylens.session import scratch_dir, store
from skylens.sources import files, otlp, tables
from skylens.sources.stored import publish


def ingest_otlp_logs(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    out = out or scratch_dir(spark, "tables")
    rows, unreadable = otlp.logs_from_batches(tables.otlp_batches(spark, base))
    publish(unreadable, "quarantine", out, "otlp-logs")
    return publish(rows, "logs", out, "otlp", balance=False)


def ingest_otlp_spans(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    out = out or scratch_dir(spark, "tables")
    rows, unreadable = otlp.spans_from_batches(tables.otlp_batches(spark, base))
    publish(unreadable, "quarantine", out, "otlp-spans")
    return publish(rows, "spans", out, "otlp", balance=False)


def ingest_otlp_metrics(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes samples and, once for each series, its labels and metadata; returns the samples with both."""
    out = out or scratch_dir(spark, "tables")
    rows, unreadable = otlp.metrics_from_batches(tables.otlp_batches(spark, base))
    publish(unreadable, "quarantine", out, "otlp-metrics")
    rows = store(rows, "samples")
    publish(rows.select("metric", "fingerprint", "ts_ms", "value"), "metric_points", out, "otlp", day=F.to_date(F.timestamp_millis("ts_ms")), balance=False)
    publish(otlp.series_from_samples(rows), "metric_series", out, "otlp")
    return rows


def ingest_log_files(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Multi-line application log records from files under /var/log/app/, also added to the log table."""
    out = out or scratch_dir(spark, "tables")
    lines = tables.raw_lines(spark, base).where(F.col("file_path").startswith("/var/log/app/"))
    records = publish(files.assemble_records(lines, files.APP_RECORD_START), "log_records", out, "app-files")
    publish(files.records_as_logs(records), "logs", out, "app-files")
    return records


def ingest_syslog(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Node syslog lines of containers other than the collector agent and kube-proxy.

    The number of lines that aren't of the expected form goes to the table ``rejected_lines``.
    """
    out = out or scratch_dir(spark, "tables")
    lines = tables.raw_lines(spark, base).where(F.col("file_path").endswith("/syslog"))
    parsed, rejected = files.parse_syslog(lines, year=2026, tz="UTC", exclude=["otel-agent", "kube-proxy"])
    publish(rejected, "rejected_lines", out, "syslog")
    return publish(parsed, "syslog", out)
