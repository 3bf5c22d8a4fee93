"""Trace trees against a brute-force walk, on spans built here with odd shapes."""

import random

from pyspark.sql import functions as F

from skylens.operators import traces as tr


def brute_force(spans):
    by_trace = {}
    for t, s, p in spans:
        by_trace.setdefault(t, {})[s] = p
    out = {}
    for t, nodes in by_trace.items():
        for s in nodes:
            seen, cur, depth = set(), s, 0
            while True:
                if cur in seen:
                    out[(t, s)] = (None, None)
                    break
                seen.add(cur)
                p = nodes[cur]
                if p is None or p == "":
                    out[(t, s)] = (depth, cur)
                    break
                if p not in nodes:
                    out[(t, s)] = (depth + 1, p)
                    break
                cur, depth = p, depth + 1
    return out


def build(rnd):
    spans = []
    # A deep chain (depth 300) with a duplicate row.
    spans += [("deep", f"s{i}", "" if i == 0 else f"s{i-1}") for i in range(300)]
    spans.append(("deep", "s5", "s4"))
    # Orphans hanging under missing parents, and NULL roots.
    spans += [("orph", "a", "missing-1"), ("orph", "b", "a"), ("orph", "c", None), ("orph", "d", "c")]
    # A two-span cycle with a child, and a self loop.
    spans += [("cyc", "x", "y"), ("cyc", "y", "x"), ("cyc", "z", "x"), ("cyc", "r", ""), ("cyc", "self", "self")]
    # Random forests.
    for t in range(20):
        n = rnd.randint(1, 40)
        for i in range(n):
            parent = "" if i == 0 else f"n{rnd.randrange(i)}"
            spans.append((f"rand{t}", f"n{i}", parent))
    return spans


def test_trace_tree_matches_brute_force(spark):
    spans = build(random.Random(3))
    df = spark.createDataFrame(spans, "trace_id string, span_id string, parent_span_id string")
    got = {(r["trace_id"], r["span_id"]): (r["depth"], r["root_id"]) for r in tr.trace_tree(df).collect()}
    want = brute_force([s for s in dict(((t, s), (t, s, p)) for t, s, p in spans).values()])
    assert got == want


def test_trace_summary_counts_duplicates(spark):
    rows = [("t", "a", 10, 5), ("t", "a", 10, 5), ("t", "b", 12, 10)]
    df = spark.createDataFrame(rows, "trace_id string, span_id string, ts_ns long, duration_ns long")
    r = tr.trace_summary(df).first()
    assert (r["start_ns"], r["end_ns"], r["num_spans"], r["distinct_spans"]) == (10, 22, 3, 2)


def test_tail_sample_keeps_whole_traces(spark):
    rows = [(f"t{i}", f"s{j}", bool(i % 7 == 0 and j == 0), 1000) for i in range(200) for j in range(3)]
    df = spark.createDataFrame(rows, "trace_id string, span_id string, has_error boolean, duration_ns long")
    decisions = tr.tail_sample(df, percent=10.0)
    kept = tr.kept_spans(df, decisions)
    per_trace = kept.groupBy("trace_id").count().select("count").distinct().collect()
    assert [r[0] for r in per_trace] in ([3], [])
    errors = decisions.where(F.col("reason") == "error").count()
    assert errors == len([i for i in range(200) if i % 7 == 0])
