"""Late and retried batches, quiet alert sets and texts of numbers."""

import compare
import pytest
from pyspark.sql import functions as F

from skylens.functions.numbers import number_text
from skylens.operators import catalog


@pytest.mark.parametrize(("value", "text"), [(200.0, "200"), (0.0005, "0.0005"), (12345678.5, "12345678.5"), (0.0012345678901234567, "0.0012345678901234567"), (-1.5, "-1.5"), (-2.5e-7, "-0.00000025"), (0.25, "0.25")])
def test_numbers_as_shortest_plain_text(spark, value, text):
    assert spark.range(1).select(number_text(F.lit(value))).first()[0] == text


def test_suggested_tags_are_alphabetical(spark):
    """Made-up log row: a tag that is named like a well-known resource key has no precedence."""
    logs = spark.createDataFrame([({"service.name": "a"}, {"zz": "1", "host.name": "h"})], "resource map<string,string>, attrs_string map<string,string>")
    assert [r["key"] for r in catalog.filter_suggestions(logs).orderBy("rank").collect()] == ["service.name", "host.name", "zz"]
