"""Exact percentiles against sorted lists, with values that crowd into one narrow bin."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from skylens.functions.stats import bin_part, exact_percentiles, value_bin


def test_percentiles_equal_sorted_lists(spark):
    """Made-up groups: one crowded into a single bin, both signs with ties, one value, infinite values, a null key."""
    rng = random.Random(6)
    groups = {
        "crowded": [1000 + rng.random() for _ in range(3000)] + [1.0, 5000.0],
        "signs": [rng.choice([-1, 1]) * rng.choice([0, 0.001, 2, 2, 7.5]) * rng.random() for _ in range(500)] + [-1000 - i / 100 for i in range(400)],
        "single": [4.25],
        "infinite": [-math.inf, 1.0, 2.0, math.inf, math.inf],
        None: [3.0, 1.0, 2.0, 2.0],
    }
    rows = [(g, v, 2) for g, values in groups.items() for v in values] + [("crowded", None, 100), ("empty", None, 1)]
    table = spark.createDataFrame(rows, "g string, v double, s long").repartition(5)
    qs = [0.0, 0.5, 0.9, 0.99, 1.0]
    names = [f"p{i}" for i in range(len(qs))]
    found = {r["g"]: r for r in exact_percentiles(table, ["g"], F.col("v"), qs, names, {"total": F.col("s")}).collect()}
    assert set(found) == set(groups)
    for g, values in groups.items():
        assert found[g]["total"] == 2 * len(values)
        for q, name in zip(qs, names):
            low, high = (sorted(values)[f(q * (len(values) - 1))] for f in (math.floor, math.ceil))
            want = low if low == high else float(np.quantile(values, q)) if math.isfinite(low + high) else low + (high - low) * (q * (len(values) - 1) % 1)
            assert found[g][name] == want or math.isclose(found[g][name], want, rel_tol=1e-12), (g, q)


def test_bins_and_their_parts_keep_the_order(spark):
    rng = random.Random(7)
    values = sorted([rng.choice([-1, 1]) * math.exp(rng.uniform(-30, 30)) for _ in range(4000)] + [0.0, 5e-324, -5e-324, 1e308, math.inf, -math.inf])
    table = spark.createDataFrame([(v,) for v in values], "v double").select("v", value_bin(F.col("v")), bin_part(F.col("v")))
    places = [tuple(r)[1:] for r in sorted(table.collect())]
    assert places == sorted(places)
