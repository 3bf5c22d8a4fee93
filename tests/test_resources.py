"""Scans narrowed by resources that were chosen in the stored index."""

import pytest

from skylens.operators import catalog


@pytest.mark.parametrize("named", [1000, 1])
def test_only_rows_of_chosen_resources(spark, tmp_path, monkeypatch, named):
    """Made-up rows of three resources; with few chosen ones the scan itself filters by them."""
    monkeypatch.setattr(catalog, "NAMED_RESOURCES", named)
    spark.createDataFrame([(i % 3, i, "old") for i in range(30)], "resource_fingerprint long, v long, service string").write.parquet(f"{tmp_path}/logs")
    chosen = spark.createDataFrame([(1, "a"), (2, "b")], "resource_fingerprint long, service string")
    found = catalog.of_resources(spark.read.parquet(f"{tmp_path}/logs"), chosen)
    assert sorted((r["v"], r["service"]) for r in found.collect()) == [(i, "ab"[i % 3 - 1]) for i in range(30) if i % 3]
    filters = found._jdf.queryExecution().executedPlan().toString().split("PushedFilters: ")[1].split("]")[0]
    assert ("In(resource_fingerprint" in filters) == (named == 1000)
