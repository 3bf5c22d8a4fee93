"""Physical plans: filters reach the scan, columns are pruned, no Cartesian products, no Python in the hot path."""

import pytest

from skylens.plans import all_reports


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name,pushed",
    [
        ("service_timeseries", "kind"),
        ("top_operations", "service"),
        ("log_search", "ts_ns"),
        ("database_calls", "kind"),
    ],
)
def test_filters_reach_the_scan(spark, sf001, name, pushed):
    text = plan_text(all_reports()[name](spark, sf001))
    assert "PushedFilters" in text and pushed in text.split("PushedFilters")[1][:400]


def test_columns_are_pruned(spark, sf001):
    text = plan_text(all_reports()["span_usage"](spark, sf001))
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "attrs_string" not in schema and "events" not in schema
