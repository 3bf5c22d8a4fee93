import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from skylens.llm import ranked_search
from skylens.llm.ranked_search import ranked


def terms(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def brute_force(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 75 + 25 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c)
            if score:
                scores.append((-score, i))
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(out)


@pytest.mark.parametrize("queries", [2000, 7])
def test_ranks_equal_brute_force(spark, monkeypatch, queries):
    """Made-up texts with common and rare words, many copies and ties."""
    monkeypatch.setattr(ranked_search, "QUERIES", queries)
    rng = random.Random(1)
    vocabulary = ["Über", "the", "OF", "x1", "naïve"] + [f"w{i}" for i in range(300)]
    text = lambda n: rng.choice([" ", "-", "\n, "]).join(rng.choices(vocabulary, [1 / (i + 1) for i in range(len(vocabulary))], k=n))
    docs = [(i, text(rng.randint(1, 60))) for i in range(900)]
    docs += [(1000 + i, docs[i % 3][1]) for i in range(90)] + [(2000, ""), (2001, None), (2002, "?!"), (2003, text(20000))]
    items = [(i, text(rng.randint(1, 25))) for i in range(30)] + [(50, "nowhere"), (51, None), (52, docs[0][1])]
    table = spark.createDataFrame([(i, t, 0, "x") for i, t in docs], "doc_id long, text string, score int, item_id string").repartition(3)
    found = ranked(table, spark.createDataFrame(items, "item_id long, text string"), k=10).collect()
    assert sorted(tuple(r) for r in found) == brute_force(docs, items, 10)


def test_odd_queries_and_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a c"), (2, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (2, "")], "item_id long, text string")
    assert [tuple(r)[:3] for r in ranked(docs, items).orderBy("rank").collect()] == [(1, 1, 1), (1, 2, 1)]
    assert ranked(docs.where("false"), items).count() == 0 and ranked(docs, items.where("false")).count() == 0


def test_no_sums_are_started_that_cannot_win():
    """Made-up postings: once two documents lead by more than the common term can give, it starts no sum."""
    rare, common = (np.array([3, 5]), np.array([100, 90])), (np.arange(10), np.full(10, 7))
    assert ranked_search._sums(10, [rare, common], 2, 1).tolist() == [0, 0, 0, 107, 0, 97, 0, 0, 0, 0]
    assert (ranked_search._sums(10, [rare, common], 3, 1) > 0).all()
