"""Groups of similar vectors, found by cross-polytope hashing.

A hash turns a vector by fast Hadamard transforms with random signs and takes the
nearest axis. A table's bucket is named by several such axes. Each vector also looks
into the buckets where one axis is the second nearest. How many axes and tables there
are follows from the number of vectors and from a trial on random pairs that are just
similar enough. Candidates are confirmed by their cosine.

Close groups never become pairs: vectors within half the greatest angle of a leader
are all linked with each other, so such a cluster only needs its size. Only different
clusters that share a bucket are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylens.llm.components import components
from skylens.session import store

#: A bucket with at most so many vectors outside clusters needs no further leaders.
FEW = 1000


def hadamard(x: np.ndarray) -> np.ndarray:
    """Each row times the Hadamard matrix, in steps of sums and differences; the row length is a power of two."""
    n, wide, half = *x.shape, 1
    while half < wide:
        pairs = x.reshape(n, wide // (2 * half), 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(n, wide)
        half *= 2
    return x / math.sqrt(wide)


def buckets(x: np.ndarray, tables: int, axes: int) -> np.ndarray:
    """[row, table, i]: each row's own bucket (i = 0) and the ``axes`` buckets next to it."""
    n, wide = len(x), 1 << max(1, (x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, wide - x.shape[1])))
    signs = np.random.default_rng(1).choice([-1.0, 1.0], (tables, axes, 3, wide))
    out = np.empty((n, tables, 1 + axes), np.int64)
    rows = np.arange(n)
    for table in range(tables):
        out[:, table] = table * (2 * wide) ** axes
        for axis in range(axes):
            y = x
            for sign in signs[table, axis]:
                y = hadamard(y * sign)
            size = np.abs(y)
            first = size.argmax(1)
            size[rows, first] = -1
            second = size.argmax(1)
            named = [(2 * i + (y[rows, i] > 0)) * (2 * wide) ** axis for i in (first, second)]
            out[:, table] += named[0][:, None]
            out[:, table, 1 + axis] += named[1] - named[0]
    return out


def tables_needed(wide: int, axes: int, least: float, recall: float) -> int:
    """How many tables find the share ``recall`` of pairs whose cosine is ``least``, judged by 2000 random pairs."""
    a, b = np.random.default_rng(2).normal(size=(2, 2000, max(wide, 2)))
    a /= np.linalg.norm(a, axis=1)[:, None]
    b -= (a * b).sum(1)[:, None] * a
    b = least * a + math.sqrt(1 - least**2) * b / np.linalg.norm(b, axis=1)[:, None]
    x, y = buckets(a, 4, axes), buckets(b, 4, axes)
    met = ((x == y[:, :, :1]) | (y == x[:, :, :1])).any(2).mean()
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - min(max(met, 0.01), 0.999))))


def _hashed(batches: Iterator[pa.RecordBatch], wide: int, tables: int, axes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = np.zeros((len(batch), wide))
        for row, v in zip(x, batch.column("v").to_pylist()):
            row[: len(v)] = v
        x /= np.abs(x).max(1, initial=0)[:, None]  # so that no square is too large or small
        x /= np.sqrt((x**2).sum(1))[:, None]
        keys = buckets(x, tables, axes).reshape(len(x), -1)
        yield pa.record_batch([batch.column("id"), batch.column("copies"), pa.array(list(x), pa.list_(pa.float64())), pa.array(list(keys), pa.list_(pa.int64()))], ["id", "copies", "v", "keys"])


def _cosine(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def _clusters(table: DataFrame, tables: int, axes: int, angle: float) -> DataFrame:
    """(id, cluster): vectors that lie within half the angle of the first of their bucket; ``cluster`` is its id.

    Each table gives the vectors left over one more leader, until no bucket has many.
    """
    left, found = table.select("id", "v", "keys"), None
    for i in range(tables):
        left = left.withColumn("key", F.col("keys")[i * (1 + axes)])
        leaders = store(left.groupBy("key").agg(F.min_by(F.struct("id", "v"), "id").alias("lead"), F.count("*").alias("n")).where("n > 1"), "leaders")
        near = left.join(leaders, "key").where(_cosine("v", "lead.v") >= math.cos(angle / 2) + 1e-9).select("id", F.col("lead.id").alias("cluster"))
        near = store(near, "clusters")
        found = near if found is None else found.unionByName(near)
        if (leaders.agg(F.max("n")).first()[0] or 0) <= FEW:
            break
        left = store(left.join(near, "id", "left_anti"), "left")
    return found


def similar_vectors(vectors: DataFrame, least: float = 0.95, recall: float = 0.995) -> DataFrame:
    """(vec_id, n_links, component_id, kept): how many others each ``embedding`` is similar to, and its group.

    Two vectors are linked if their cosine is at least ``least`` (above 0), and
    ``recall`` is the share of such pairs found where the cosine is only just
    reached; nearer ones are found more surely. ``component_id`` is the smallest
    vec_id that links reach, ``kept`` whether it is the vector's own. Null, empty
    and zero vectors and those with a null or non-finite component have no links.
    Rows that repeat a vec_id count once, with the greatest of their vectors. Rows
    without vec_id are returned without links or a component. A shorter vector
    counts as followed by zeros.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    usable = (F.size("v") > 0) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = store(rows.where("vec_id is not null").groupBy("vec_id").agg(F.max(F.when(usable, F.col("v"))).alias("v")), "vectors")
    same = rows.where("v is not null").groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    n, wide = rows.agg(F.count("v"), F.max(F.size("v"))).first()
    nameless = vectors.where("vec_id is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if not n:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")).unionByName(nameless)

    axes = max(1, math.ceil(math.log(n) / math.log(2 * max(wide, 2))))  # as many buckets as vectors, at least
    tables = tables_needed(wide, axes, least, recall)
    table = store(same.mapInArrow(partial(_hashed, wide=wide, tables=tables, axes=axes), "id long, copies long, v array<double>, keys array<long>"), "hashed")
    angle = math.acos(least)
    clusters = _clusters(table, tables, axes, angle)
    table = store(table.join(clusters, "id", "left").withColumn("cluster", F.coalesce("cluster", "id")), "clustered")
    sizes = table.groupBy("cluster").agg(F.sum("copies").alias("size"), F.count("*").alias("different"))

    # Clusters that meet in a bucket and are near enough for a link between any of their members.
    entries = table.select("cluster", F.posexplode("keys").alias("i", "key")).groupBy("key", "cluster").agg(F.min(F.col("i") % (1 + axes)).alias("i"))
    busy = entries.groupBy("key").agg(F.min("cluster").alias("low"), F.max("cluster").alias("high")).where("low < high").select("key")
    entries = store(entries.join(busy, "key"), "entries")
    met = entries.where("i = 0").alias("x").join(entries.alias("y"), "key").where("x.cluster <> y.cluster")
    met = met.select(F.least("x.cluster", "y.cluster").alias("a"), F.greatest("x.cluster", "y.cluster").alias("b")).distinct()
    leads = table.where("id = cluster").join(sizes, "cluster").select("cluster", "v", (F.col("different") > 1).cast("int").alias("wide"))
    lead = lambda name: leads.select(F.col("cluster").alias(name), F.col("v").alias(f"v_{name}"), F.col("wide").alias(f"wide_{name}"))
    reach = F.element_at(F.array(*[F.lit(math.cos(min(math.pi, angle * (1 + i / 2))) - 1e-9) for i in range(3)]), F.col("wide_a") + F.col("wide_b") + 1)
    near = store(met.join(lead("a"), "a").join(lead("b"), "b").where(_cosine("v_a", "v_b") >= reach).select("a", "b"), "near")

    member = lambda name: table.select(F.col("cluster").alias(name), F.struct("id", "copies", "v").alias(f"of_{name}"))
    links = near.join(member("a"), "a").join(member("b"), "b").where(_cosine("of_a.v", "of_b.v") >= least)
    links = store(links.select("a", "b", "of_a.id", "of_a.copies", F.col("of_b.id").alias("other_id"), F.col("of_b.copies").alias("other_copies")), "links")
    ways = F.explode(F.array(F.struct("id", F.col("other_copies").alias("n")), F.struct(F.col("other_id").alias("id"), F.col("copies").alias("n"))))
    outside = links.select(ways.alias("x")).groupBy("x.id").agg(F.sum("x.n").alias("outside"))
    groups = components(links, "a", "b").withColumnRenamed("id", "cluster")
    found = table.select("id", "cluster").join(sizes, "cluster").join(outside, "id", "left").join(groups, "cluster", "left")
    found = found.select("id", (F.col("size") - 1 + F.coalesce("outside", F.lit(0))).alias("n_links"), F.coalesce("component", "cluster").alias("component_id"))
    first = same.select("v", "id").join(found, "id").drop("id")
    out = rows.join(first, "v", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id")).unionByName(nameless)
