"""Series functions on small frames built here, with expected values worked by hand."""

import math

import pytest

from skylens.operators import metrics as mt


def frame(spark, values, step=1000, fp=1):
    rows = [(fp, i * step, None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "fingerprint long, ts long, value double")


def values(df):
    return [r["value"] for r in df.orderBy("ts").collect()]


def test_counter_rate_and_increase(spark):
    b = frame(spark, [10.0, 70.0, 5.0, 35.0], step=60_000)
    rate = mt.counter_rate(b, 60, keys=["fingerprint"])
    inc = mt.counter_rate(b, 60, keys=["fingerprint"], divide=False)
    assert [(r["ts"], r["value"]) for r in rate.orderBy("ts").collect()] == [(60_000, 1.0), (180_000, 0.5)]
    assert [r["value"] for r in inc.orderBy("ts").collect()] == [60.0, 30.0]


def test_counter_rate_gap_of_a_day_gives_nothing(spark):
    b = spark.createDataFrame([(1, 0, 1.0), (1, 86_400_000, 5.0)], "fingerprint long, ts long, value double")
    assert mt.counter_rate(b, 60).count() == 0


def test_bucket_quantile(spark):
    rows = [("s", le, c) for le, c in (("1", 2.0), ("2", 6.0), ("4", 8.0), ("+Inf", 10.0))]
    b = spark.createDataFrame(rows, "g string, le string, value double")
    got = {q: mt.bucket_quantile(b, ["g"], q).first()["value"] for q in (0.1, 0.5, 0.99)}
    assert got[0.1] == pytest.approx(0.5)
    assert got[0.5] == pytest.approx(1.75)
    assert got[0.99] == pytest.approx(4.0)


def test_bucket_quantile_needs_inf(spark):
    b = spark.createDataFrame([("s", "1", 2.0), ("s", "2", 6.0)], "g string, le string, value double")
    assert mt.bucket_quantile(b, ["g"], 0.5).count() == 0


def test_sketch_quantile_within_one_percent(spark):
    import random

    rnd = random.Random(7)
    xs = [rnd.lognormvariate(3, 1.2) for _ in range(3000)]
    g = mt.SKETCH_GAMMA
    bins = {}
    for x in xs:
        i = math.ceil(math.log(x) / math.log(g))
        bins[i] = bins.get(i, 0) + 1
    rows = [("svc", 0, 1, i, c) for i, c in bins.items()]
    df = spark.createDataFrame(rows, "service_name string, ts long, sign int, bin int, count long")
    out = mt.sketch_quantiles(df, ["service_name", "ts"], [0.5, 0.99], ["p50", "p99"]).first()
    xs.sort()
    for q, name in ((0.5, "p50"), (0.99, "p99")):
        exact = xs[max(math.ceil(q * len(xs)), 1) - 1]
        assert abs(out[name] - exact) / exact <= 0.01
    assert out["n"] == 3000
