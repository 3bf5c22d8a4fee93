"""Writers and table jobs: retention tiers, signal tables and resource filtering."""

import os

from pyspark.sql import functions as F

from skylens.functions.timefn import epoch_ms
from skylens.operators import catalog, tables_ops
from skylens.sources import sinks


def test_retention_tiers_written_by_date(spark, odd, tmp_path):
    logs = spark.read.parquet(f"{odd}/logs.parquet")
    tiered = tables_ops.retention_tier(logs, epoch_ms("2026-03-15"), 10 * 86400, 3 * 86400)
    hot, cold = str(tmp_path / "hot"), str(tmp_path / "cold")
    tables_ops.write_tiers(tiered, hot, cold)
    counts = {r["tier"]: r["rows"] for r in tables_ops.tier_counts(tiered, "logs").collect()}
    assert spark.read.parquet(hot).count() == counts["hot"]
    assert spark.read.parquet(cold).count() == counts["cold"]
    assert sum(counts.values()) == logs.count()
    assert any(name.startswith("date=") for name in os.listdir(cold))


def test_write_signal_appends_partitions(spark, odd, tmp_path):
    spans = spark.read.parquet(f"{odd}/spans.parquet")
    out = str(tmp_path / "spans")
    sinks.write_signal(spans, out, sort_by=("service", "ts_ns"))
    sinks.write_signal(spans.limit(0), out)
    assert spark.read.parquet(out).count() == spans.count()


def test_filter_by_resources(spark, odd):
    logs = spark.read.parquet(f"{odd}/logs.parquet")
    index = catalog.resource_index(logs, "logs")
    where = F.try_element_at(F.col("labels"), F.lit("service.name")) == "checkout"
    got = catalog.filter_by_resources(logs, index, where, ["host.name"]).count()
    want = logs.where(
        (F.try_element_at("resource", F.lit("service.name")) == "checkout") & F.map_contains_key("resource", F.lit("host.name"))
    ).count()
    assert got == want > 0
