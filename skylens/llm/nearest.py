"""Exact search for the highest inner products, by a Voronoi join.

Pivots divide all vectors into cells. From each cell's size and radius follow the
least score that a query of a group is sure to find ``k`` times and the highest
that a cell can offer, so queries are sent only to cells that can matter. Every
vector stays in one block of its cell; large cells and groups have several, so no
task grows with the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylens.session import store

#: Vectors in a block of data, queries in a block of queries, and the most pivots.
BLOCK, QUERIES, PIVOTS = 8192, 8192, 1024


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), float).reshape(len(column), -1)


def _celled(batches: Iterator[pa.RecordBatch], pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = _matrix(batch.column("v"))
        if not len(x):
            continue
        away = np.maximum((x**2).sum(1)[:, None] - 2 * x @ pivots.T + (pivots**2).sum(1), 0)
        cell = away.argmin(1)
        yield pa.record_batch([batch.column("vec_id"), batch.column("v"), pa.array(cell.astype(np.int32)), pa.array(np.sqrt(away[np.arange(len(x)), cell]))], ["vec_id", "v", "cell", "away"])


def needed(pivots: np.ndarray, counts: np.ndarray, radii: np.ndarray, reach: np.ndarray, k: int) -> np.ndarray:
    """Whether a query group (row) can find one of its ``k`` best in a cell (column).

    ``reach`` and ``radii`` are the greatest distances to the pivot among a cell's
    queries and data. One vector more than ``k`` is asked for, as a query doesn't find itself.
    """
    norms = np.sqrt((pivots**2).sum(1))
    middle = pivots @ pivots.T
    slack = norms[:, None] * radii + reach[:, None] * norms + reach[:, None] * radii
    slack = slack * (1 + 1e-9) + 1e-6
    out = np.zeros(middle.shape, bool)
    for i in range(len(pivots)):
        order = np.argsort(slack[i] - middle[i])
        enough = np.searchsorted(np.cumsum(counts[order]), k + 1)
        least = (middle[i] - slack[i])[order[enough]] if enough < len(order) else -np.inf
        out[i] = (middle[i] + slack[i] >= least) & (counts > 0)
    return out


def _best(queries: pd.DataFrame, data: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best of one block for each query, ties to the smaller id."""
    if not len(queries) or not len(data):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
    data = data.sort_values("vec_id", kind="stable")
    ids, x, own = data["vec_id"].to_numpy(), np.stack(data["v"]), queries["vec_id"].to_numpy()
    out = []
    for low in range(0, len(queries), 256):
        scores = np.stack(queries["v"].iloc[low : low + 256]) @ x.T
        scores[own[low : low + 256, None] == ids] = -np.inf
        if k < len(ids):
            least = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k, None]
            above = scores > least
            level = scores == least
            chosen = above | level & (np.cumsum(level, axis=1) <= k - above.sum(1)[:, None])
        else:
            chosen = np.ones(scores.shape, bool)
        q, j = np.nonzero(chosen & np.isfinite(scores))
        out.append(pd.DataFrame({"query_id": own[low + q], "vec_id": ids[j], "score": scores[q, j].astype(np.int64)}))
    return pd.concat(out)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``k`` vectors with the highest inner product, ties to the smaller id.

    Both tables have vec_id and ``v``, an array of whole numbers; a vector isn't a
    candidate for a query of its own id. Rows with a null id, a null or empty vector
    or a null or non-finite component take no part; a shorter vector counts as
    followed by zeros. Scores are exact below 2**53.
    """
    fine = lambda v: F.col("vec_id").isNotNull() & (F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", F.col("v").cast("array<double>").alias("v")).where(fine("v"))
    asked = queries.select("vec_id", F.col("v").cast("array<double>").alias("v")).where(fine("v"))
    n, wide = rows.agg(F.count("*"), F.max(F.size("v"))).first()
    wide = max(wide or 0, asked.agg(F.max(F.size("v"))).first()[0] or 0)
    if not n or not wide:
        return asked.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0).cast("long").alias("score")).where("false")
    padded = F.slice(F.concat("v", F.array_repeat(F.lit(0.0), wide)), 1, wide).alias("v")
    rows, asked = rows.select("vec_id", padded), asked.select("vec_id", padded)
    few = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(PIVOTS, max(4, n // BLOCK))).select("v")
    pivots = np.array([r[0] for r in few.collect()], float)
    schema = "vec_id long, v array<double>, cell int, away double"
    rows = store(rows.mapInArrow(partial(_celled, pivots=pivots), schema), "vectors")
    asked = store(asked.mapInArrow(partial(_celled, pivots=pivots), schema), "queries")

    def summary(table: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        counts, radii = np.zeros(len(pivots), np.int64), np.zeros(len(pivots))
        for cell, count, radius in table.groupBy("cell").agg(F.count("*"), F.max("away")).collect():  # a row for each pivot
            counts[cell], radii[cell] = count, radius
        return counts, radii

    (counts, radii), (groups, reach) = summary(rows), summary(asked)
    matter = needed(pivots, counts, radii, reach, k)
    of_cell = np.maximum(1, -(-counts // BLOCK)).tolist()
    # Blocks of queries go to all blocks of the cells that matter, blocks of data stay single unless there are many queries.
    blocks = int(-(-groups.sum() // QUERIES)) or 1
    sent = [[(j, b) for j in np.flatnonzero(matter[i]).tolist() for b in range(of_cell[j])] if groups[i] else [] for i in range(len(pivots))]
    places = rows.sparkSession.createDataFrame([(i, j, b) for i, cells in enumerate(sent) for j, b in cells] or [(-1, 0, 0)], "cell int, to int, block int")
    asked = asked.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).join(places, "cell").select("vec_id", "v", "to", "block", "part")
    data = rows.select("vec_id", "v", F.col("cell").alias("to"), F.pmod(F.xxhash64("vec_id"), F.element_at(F.array(*map(F.lit, of_cell)), F.col("cell") + 1)).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("part"))
    keys = ["to", "block", "part"]
    found = asked.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInPandas(lambda a, b: _best(a, b, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
