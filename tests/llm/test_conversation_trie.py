import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from skylens.llm import conversation_trie
from skylens.llm.conversation_trie import DoubleArray, prefix_nodes


def brute_force(conversations):
    """Every prefix as a tuple of turns; ``conversations`` maps ids to tuples of (role, text)."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    out = []
    for node, inside in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in inside if len(conversations[c]) == len(node))))
        out.append((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("shard", [6, 500_000])
def test_nodes_equal_brute_force(spark, monkeypatch, shard):
    """Made-up chat turns: many copies, shared starts, one long conversation and some without turns."""
    monkeypatch.setattr(conversation_trie, "SHARD", shard)
    monkeypatch.setattr(conversation_trie, "IDS", 10)
    rng = random.Random(3)
    talks = {i - 5: tuple((rng.choice("ua"), "x" * rng.randint(0, 2) + rng.choice("äb")) for _ in range(rng.choice([0, 1, 2, 3, 5]))) for i in range(60)}
    talks |= {i: (("u", "hello"), ("a", "hi")) for i in range(100, 140)}
    talks |= {200: (("u", "hello"), ("a", "hi")) + (("u", "again"),) * 40, 201: (("u", "hello"),)}
    rows = [(c, t, role, text, 1) for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    table = spark.createDataFrame([*rows, (None, 1, "u", "no id", 1)], "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    found = prefix_nodes(table, ids).collect()
    assert sorted((tuple(r) for r in found), key=str) == brute_force(talks)


def test_odd_turns(spark):
    """Made-up turns: a null turn comes first, null role and text count as empty, repeated rows are turns of their own."""
    rows = [(1, 3, "u", "b"), (1, None, None, None), (1, 3, "u", "b")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["depth"]: r for r in prefix_nodes(table).collect()}
    assert sorted(found) == [0, 1, 2, 3] and found[0]["parent_conv_id"] is None and found[3]["n_leaves"] == 1
    assert prefix_nodes(table.where("false")).count() == 0


def test_double_array_follows_only_its_own_sequences():
    sequences = sorted({tuple(random.Random(i).choices(range(7), k=i % 6)) for i in range(300)})
    bounds = np.r_[0, np.cumsum([len(s) for s in sequences])]
    trie = DoubleArray(np.array([t for s in sequences for t in s]), bounds)
    prefixes = {s[:d] for s in sequences for d in range(len(s) + 1)}
    assert (trie.check >= 0).sum() == len(prefixes) - 1
    for s in [*prefixes, *(p + (t,) for p in prefixes for t in range(8))]:
        node = np.array([0])
        for t in s:
            node = trie.step(node, np.array([t])) if node[0] >= 0 else node
        assert (node[0] >= 0) == (s in prefixes)
