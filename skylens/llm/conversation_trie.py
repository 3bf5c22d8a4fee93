"""A prefix trie of conversations: what many of them begin with, and what storing it once saves.

Equal conversations become one sequence of turns. The sequences are sorted and cut
into shards, so that each shard holds a range of prefixes. A shard numbers its turns
densely and packs its part of the trie into a double array: from node ``s``, turn ``c``
leads to node ``t = base[s] + c`` if ``check[t] == s``. Only nodes at the edges of a
shard can have a part in another; their sums are merged by key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylens.session import store

#: Turns in a shard, about.
SHARD = 500_000

#: Ids of equal conversations are joined to texts of so many at most before they are hashed in order.
IDS = 10_000

#: After so many free places that don't fit, a node's children go behind all others.
TRIES = 64

_NODE = "key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends string"


class DoubleArray:
    """A trie of the sequences ``ids[bounds[i]:bounds[i + 1]]``, sorted so that equal prefixes lie together. Node 0 is the root."""

    def __init__(self, ids: np.ndarray, bounds: np.ndarray):
        self.base, self.check, self._free = [0], [-1], 1
        length = np.diff(bounds)
        live = np.arange(len(length))
        at = np.zeros(len(length), np.int64)
        for depth in range(int(length.max(initial=0))):
            live = live[length[live] > depth]
            turn, node = ids[bounds[live] + depth], at[live]
            new = np.r_[True, (turn[1:] != turn[:-1]) | (node[1:] != node[:-1])]
            parents, turns = node[new], turn[new].tolist()
            cuts = np.r_[np.flatnonzero(np.r_[True, parents[1:] != parents[:-1]]), len(parents)].tolist()
            for low, high in zip(cuts, cuts[1:]):
                self._place(int(parents[low]), turns[low:high])
            at[live] = [self.base[p] for p in node.tolist()] + turn
        self.base, self.check = np.array(self.base), np.array(self.check)

    def _place(self, parent: int, turns: list[int]) -> None:
        """Puts a node's children on free places that lie as far apart as their turns."""
        check, least = self.check, min(turns)
        while self._free < len(check) and check[self._free] >= 0:
            self._free += 1
        place = self._free
        for _ in range(TRIES):
            if all(place + t - least >= len(check) or check[place + t - least] < 0 for t in turns):
                break
            place += 1
        else:
            place = len(check)
        more = place + max(turns) - least + 1 - len(check)
        if more > 0:
            check.extend([-1] * more)
            self.base.extend([0] * more)
        self.base[parent] = place - least
        for t in turns:
            check[place + t - least] = parent

    def step(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The node that each turn leads to from each node, -1 if there is none."""
        place = self.base[nodes] + turns
        inside = (place > 0) & (place < len(self.check))
        place = np.where(inside, place, 0)
        return np.where(inside & (self.check[place] == nodes), place, -1)


def _common(a: list[bytes] | None, b: list[bytes]) -> int:
    """How many turns two sequences share at their start; -1 if there is no ``a``."""
    if a is None:
        return -1
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _nodes(shard: pa.Table) -> pa.Table:
    """All nodes of a shard, with sums over what the shard holds of their subtrees."""
    rows = shard.to_pylist()
    edge = {r["side"]: r["turns"] for r in rows if r["side"]}
    rows = sorted((r for r in rows if not r["side"]), key=lambda r: r["turns"])
    length = np.array([len(r["turns"]) for r in rows])
    bounds = np.r_[0, np.cumsum(length)]
    depth = np.arange(bounds[-1]) - np.repeat(bounds[:-1], length)
    by_depth = np.argsort(depth, kind="stable")  # siblings get neighbouring ids, so their places lie close together
    ids = np.empty(len(depth), np.int64)
    turns = pd.Series([t for r in rows for t in r["turns"]], dtype=object)
    ids[by_depth] = pd.factorize(turns.to_numpy()[by_depth])[0]
    chars = np.array([c for r in rows for c in r["chars"]], np.int64)
    copies, conv = np.array([r["n"] for r in rows]), np.array([r["conv_id"] for r in rows])

    trie = DoubleArray(ids, bounds)
    size = len(trie.check)
    n_convs, text, first, ends = np.zeros(size, np.int64), np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max), np.full(size, None, object)
    at, live, levels, path = np.zeros(len(rows), np.int64), np.arange(len(rows)), [], {0: [], len(rows) - 1: []}
    for d in range(int(length.max()) + 1):
        live = live[length[live] >= d]
        if d:
            at[live] = trie.step(at[live], ids[bounds[live] + d - 1])
            text[at[live]] = chars[bounds[live] + d - 1]
        np.add.at(n_convs, at[live], copies[live])
        np.minimum.at(first, at[live], conv[live])
        levels.append(np.unique(at[live]))
        for i in path:
            if length[i] >= d:
                path[i].append(at[i])
    ends[at] = [r["ends"] for r in rows]

    # What other shards have too: the starts of the first and the last sequence.
    key, owned = np.full(size, None, object), np.ones(size, bool)
    before, after = _common(edge.get(-1), rows[0]["turns"]), _common(edge.get(1), rows[-1]["turns"])
    owned[path[0][: before + 1]] = False
    for i, shared in ((0, before), (len(rows) - 1, after)):
        digest = hashlib.md5()
        for d, node in enumerate(path[i][: shared + 1]):
            if d:
                digest.update(rows[i]["turns"][d - 1])
            key[node] = digest.digest()
    children, leaves, saved = np.zeros(size, np.int64), np.zeros(size, np.int64), n_convs * text - owned * text
    parent = trie.check
    has_children = np.zeros(size, bool)
    has_children[parent[parent >= 0]] = True
    if after == length[-1]:
        has_children[at[-1]] = True
    for level in reversed(levels):
        leaves[level] += ~has_children[level]
        if level[0]:
            for total, part in ((children, owned), (leaves, leaves), (saved, saved)):
                np.add.at(total, parent[level], part[level])

    node = np.concatenate(levels)
    above, root = parent[node], node == 0
    binary = lambda values: pa.array(values, pa.binary())
    return pa.table({
        "key": binary(key[node]), "parent_key": binary(np.where(root, None, key[above])), "conv_id": first[node],
        "depth": np.repeat(np.arange(len(levels)), [len(x) for x in levels]),
        "parent_conv_id": pa.array(first[above], mask=root | pd.notna(key[above])),
        "n_convs": n_convs[node], "n_children": children[node], "n_leaves": leaves[node], "saved_tokens": saved[node], "ends": pa.array(ends[node], pa.string())})


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each sequence of turns, from sorted rows with the ids of parts of its conversations."""
    names, now, digest = ["turns", "chars", "n", "conv_id", "ends"], None, None

    def done() -> dict:
        return now | {"ends": digest.hexdigest()}

    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if now and row["turns"] == now["turns"]:
                digest.update(b"," + row["ids"].encode())
                now["n"] += row["n"]
                continue
            if now:
                out.append(done())
            now, digest = {k: row[k] for k in names[:-1]}, hashlib.sha256(row["ids"].encode())
        yield _batch(out)
    if now:
        yield _batch([done()])


_SEQUENCE = pa.schema([("turns", pa.list_(pa.binary())), ("chars", pa.list_(pa.int32())), ("n", pa.int64()), ("conv_id", pa.int64()), ("ends", pa.string())])


def _batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, _SEQUENCE)


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct start of a conversation, the empty one included.

    ``turns`` has conv_id, turn, role and text; a null role or text counts as empty.
    Turns are ordered by ``turn``, a null first, and equal ones by role and a hash of
    the text, so that repeated rows are turns of their own. ``conversations`` may name
    further conv_ids, which have no turns. Rows without conv_id take no part.

    A node's members are the conversations that begin with it. Columns: conv_id (the
    smallest member), depth (turns), parent_conv_id (the parent's conv_id), n_convs
    (members), n_children, n_leaves (nodes without children in its subtree, itself
    included), saved_tokens (code points that are stored once instead of once for each
    member, over the subtree) and ends_sha256 (SHA-256 of the ids of members that end
    here, ascending and joined by commas).

    All turns of one conversation pass through one task, with some 50 bytes for each.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", role.alias("role"), F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("hash"), F.length(text).alias("chars"))
    rows = turns.where("conv_id is not null").select("conv_id", turn.alias("x"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select("conv_id", F.lit(None).cast(rows.schema["x"].dataType).alias("x")))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("x")).alias("x")).select("conv_id", F.col("x.hash").alias("turns"), F.col("x.chars").alias("chars"))
    block = F.col("conv_id") - F.pmod("conv_id", F.lit(IDS))
    parts = whole.groupBy("turns", block.alias("block")).agg(
        F.first("chars").alias("chars"), F.count("*").alias("n"), F.min("conv_id").alias("conv_id"),
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))
    ordered = parts.repartition("turns").sortWithinPartitions("turns", "block")
    schema = "turns array<binary>, chars array<int>, n long, conv_id long, ends string"
    sequences = store(ordered.mapInArrow(_hashed, schema), "sequences")

    shards = 1 + (sequences.agg(F.sum(F.size("turns") + 1)).first()[0] or 0) // SHARD
    sequences = store(sequences.repartitionByRange(shards, "turns").withColumn("shard", F.spark_partition_id()), "shards")
    order = Window.orderBy("shard")  # one row for each shard
    ends = sequences.groupBy("shard").agg(F.min("turns").alias("low"), F.max("turns").alias("high"))
    ends = ends.select("shard", F.lag("high").over(order).alias("before"), F.lead("low").over(order).alias("after"))
    side = lambda i, turns: F.struct(F.lit(i).alias("side"), F.col(turns).alias("turns"))
    edges = ends.select("shard", F.explode(F.array(side(-1, "before"), side(1, "after"))).alias("x")).select("shard", "x.*").where("turns is not null")
    nodes = sequences.withColumn("side", F.lit(0)).unionByName(edges, allowMissingColumns=True).groupBy("shard").applyInArrow(_nodes, _NODE)
    nodes = store(nodes, "nodes")

    total = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    upper = nodes.where("key is not null").groupBy("key", "parent_key", "depth").agg(F.min("conv_id").alias("conv_id"), *total, F.max("ends").alias("ends"))
    upper = store(upper, "upper")
    inner = nodes.where("key is null")
    below = inner.where("parent_key is not null").unionByName(upper, allowMissingColumns=True).drop("parent_conv_id")
    below = below.join(upper.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id")), "parent_key", "left")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256")]
    return inner.where("parent_key is null").select(columns).unionByName(below.select(columns))
