"""Near-duplicate documents by MinHash with tensored banding.

Each document gets two small collections of sub-keys, each sub-key made of
``rows`` minimum hashes. A table key is a sub-key of the first collection
together with one of the second, so that ``size`` * ``size`` tables need only
2 * ``size`` * ``rows`` minimum hashes instead of ``size``² * 2 * ``rows``. Two
documents of similarity s meet in some table with the chance
(1 - (1 - s**rows)**size)²: 0.9999 for the defaults at s = 0.85, and nearly 1
above. Candidates are confirmed on their whole shingle sets.

Groups of copies cost what they hold, not its square. Equal sets count as one
document. In a table, each document is first held against one leader; then only
documents that are still in different groups are held against each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylens.llm import texts
from skylens.llm.components import components
from skylens.session import store

ROWS, SIZE = 3, 11

#: Numbers of 64 bits that tell how far two sets differ at least.
BITS = 32

_SKETCH = "row long, n_shingles long, same string, u array<long>, v array<long>, bits array<long>"


def _shingles(part: texts.Slice, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words, and where each document's begin; a shorter document has one of all its words."""
    w = texts.words(part, fold=True)
    count = np.diff(w.bounds)
    n = np.where(count >= k, count - k + 1, np.minimum(count, 1))
    bounds = np.concatenate([[0], np.cumsum(n)])
    document = np.repeat(np.arange(len(part)), n)
    start = w.bounds[document] + np.arange(bounds[-1]) - bounds[document]
    return texts.run_hashes(w.hash, start, np.minimum(start + k, w.bounds[document + 1])), bounds


def _sketch(batches: Iterator[pa.RecordBatch], k: int, rows: int, size: int) -> Iterator[pa.RecordBatch]:
    n = 2 * size * rows
    factors = texts.mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        for part in texts.slices(batch.column("text")):
            hashes, bounds = _shingles(part, k)
            full = np.flatnonzero(np.diff(bounds))
            least = np.empty((len(full), n), np.uint64)
            for i, factor in enumerate(factors if len(full) else []):
                least[:, i] = np.minimum.reduceat(hashes * factor, bounds[full])
            least = texts.mix(least)
            keys = texts.mix((least.reshape(-1, 2 * size, rows) * factors[:rows]).sum(2, dtype=np.uint64) + np.arange(2 * size, dtype=np.uint64)).view(np.int64)
            u, v, bits, same, count = ([None] * len(part) for _ in range(5))
            for j, d in enumerate(full):
                own = np.unique(hashes[bounds[d] : bounds[d + 1]])
                count[d] = len(own)
                same[d] = f"{int(own.sum()):x}.{int(texts.mix(own).sum()):x}"
                u[d], v[d] = keys[j, :size], keys[j, size:]
                odd = np.bincount((own % np.uint64(64 * BITS)).astype(np.int64), minlength=64 * BITS) & 1
                bits[d] = np.packbits(odd.astype(np.uint8)).view(np.int64)
            yield pa.record_batch(
                [batch.column("row").slice(part.first, len(part)), pa.array([c or 0 for c in count], pa.int64()), pa.array(same, pa.string()), pa.array(u, pa.list_(pa.int64())), pa.array(v, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))],
                ["row", "n_shingles", "same", "u", "v", "bits"],
            )


def _sets(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in texts.slices(batch.column("text")):
            hashes, bounds = _shingles(part, k)
            sets = [np.unique(hashes[bounds[d] : bounds[d + 1]]).view(np.int64) for d in range(len(part))]
            yield pa.record_batch([batch.column("row").slice(part.first, len(part)), pa.array(sets, pa.list_(pa.int64()))], ["row", "shingles"])


def _confirmed(pairs: DataFrame, docs: DataFrame, k: int, percent: int) -> DataFrame:
    """The pairs (a, b) with 100 * shared shingles >= percent * all shingles."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct()
    sets = store(docs.join(wanted, "row", "left_semi").mapInArrow(partial(_sets, k=k), "row long, shingles array<long>"), "shingles")
    both = pairs.join(sets.select(F.col("row").alias("a"), F.col("shingles").alias("x")), "a").join(sets.select(F.col("row").alias("b"), F.col("shingles").alias("y")), "b")
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b")


def near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80, rows: int = ROWS, size: int = SIZE) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Two documents are linked if they share at least ``percent`` % of all their
    distinct ``k``-word shingles, A-Z counting as a-z. ``component_id`` is the
    smallest doc_id that links reach, ``kept`` whether it is the document's own.
    A text without words, or a null, has no shingle and no link. Rows that repeat
    a doc_id count as one document for each text; a row without doc_id has no
    link, no component and is kept.
    """
    docs = docs.select("doc_id", "text")
    keyed = docs.where("doc_id is not null").withColumnRenamed("doc_id", "row")
    sketch = store(keyed.mapInArrow(partial(_sketch, k=k, rows=rows, size=size), _SKETCH), "minhash")
    full = sketch.where("same is not null")
    leads = full.groupBy("same").agg(F.min("row").alias("lead"))
    one = full.groupBy("same").agg(F.min_by(F.struct("row", "n_shingles", "u", "v", "bits"), "row").alias("x")).select("x.*")

    # Only sub-keys that two documents have can be part of a shared table key.
    parts = one.select("row", F.explode(F.concat("u", "v")).alias("key"))
    shared = parts.groupBy("key").agg(F.min("row").alias("low"), F.max("row").alias("high")).where("low < high").select("key")
    own = parts.join(shared, "key").groupBy("row").agg(F.collect_set("key").alias("keys"))
    found = one.join(own, "row").select("row", "n_shingles", "bits", F.array_intersect("u", "keys").alias("u"), F.array_intersect("v", "keys").alias("v"))
    tables = found.select("row", F.explode("u").alias("first"), "v").select("row", "first", F.explode("v").alias("second"))
    tables = store(tables.select(F.xxhash64("first", "second").alias("key"), "row"), "tables")
    about = store(found.select("row", "n_shingles", "bits"), "sizes")

    leaders = tables.groupBy("key").agg(F.min("row").alias("a"), F.max("row").alias("high")).where("a < high").select("key", "a")
    met = tables.join(leaders, "key").where("a < row").select("a", F.col("row").alias("b")).distinct()
    links = store(_confirmed(_alike(met, about, percent), keyed, k, percent), "links")

    # Documents that share a table but not yet a group; most tables have one group.
    group = components(links, "a", "b")
    grouped = tables.join(group.withColumnRenamed("id", "row"), "row", "left").select("key", "row", F.coalesce("component", "row").alias("component"))
    mixed = grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    rest = grouped.join(mixed, "key")
    rest = rest.join(about, "row")
    across = rest.alias("x").join(rest.alias("y"), (F.col("x.key") == F.col("y.key")) & F.expr("x.row < y.row and x.component <> y.component") & _near("x.n_shingles", "y.n_shingles", "x.bits", "y.bits", percent))
    across = across.select(F.col("x.row").alias("a"), F.col("y.row").alias("b")).distinct()
    links = links.unionByName(_confirmed(store(across, "pairs"), keyed, k, percent))

    group = components(links, "a", "b").select(F.col("id").alias("lead"), "component")
    members = sketch.join(leads, "same", "left").join(group, "lead", "left").select(
        F.col("row").alias("doc_id"), "n_shingles", F.coalesce("component", "lead", "row").alias("component_id"))
    none = docs.where("doc_id is null").select("doc_id", F.lit(None).cast("long").alias("n_shingles"), F.lit(None).cast("long").alias("component_id"))
    return members.unionByName(none).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _near(m: str, n: str, x: str, y: str, percent: int) -> Column:
    """Whether two sets of ``m`` and ``n`` shingles can be as similar as asked for.

    Each shingle turns one bit of its set's ``bits`` over, so sets differ in as many
    shingles as their bits at least. No similar pair is ruled out.
    """
    differ = F.aggregate(F.zip_with(x, y, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, bits: total + bits)
    m, n = F.col(m), F.col(n)
    return (100 * F.least(m, n) >= percent * F.greatest(m, n)) & (differ * (100 + percent) <= (m + n) * (100 - percent))


def _alike(pairs: DataFrame, about: DataFrame, percent: int) -> DataFrame:
    side = lambda name, n, s: about.select(F.col("row").alias(name), F.col("n_shingles").alias(n), F.col("bits").alias(s))
    both = pairs.join(side("a", "m", "x"), "a").join(side("b", "n", "y"), "b")
    return both.where(_near("m", "n", "x", "y", percent)).select("a", "b")
