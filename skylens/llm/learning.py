"""What the text classifiers share: labelled samples, a logistic fit and scoring of whole tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str | Column, folds: int) -> Column:
    """The fold of a document, from 0: a checksum of its id, so that it never changes."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def labelled(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(doc_id, text, label) of at most ``most`` labelled documents, picked by a hash of the id.

    Null labels don't count; of several labels of a document the greatest does.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
    few = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(few), "doc_id")  # ``most`` rows of two numbers


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression, the constant last (Newton steps with a small ridge)."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(50 if len(x) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * len(x) * np.eye(len(w)), x.T @ (y - p) - ridge * len(x) * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def probability(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -500, 500)))


def _added(batches: Iterator[pa.RecordBatch], make: Callable[[pa.Array], list[pa.Array]], names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = [n for n in batch.schema.names if n not in names]
        yield pa.record_batch([*(batch.column(n) for n in kept), *make(batch.column("text"))], [*kept, *names])


def with_results(docs: DataFrame, make: Callable[[pa.Array], list[pa.Array]], columns: str) -> DataFrame:
    """``docs`` with the columns that ``make`` gives for its whole texts; they replace columns of the same names."""
    names = [c.split()[0] for c in columns.split(",")]
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name not in names)
    return docs.mapInArrow(partial(_added, make=make, names=names), f"{kept}, {columns}")
