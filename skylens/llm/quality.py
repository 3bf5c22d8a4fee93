"""Document quality by a regularised quadratic discriminant over text statistics."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skylens.llm import texts
from skylens.llm.learning import labelled, logistic, probability, with_results

#: At most so many labelled documents are learned from.
SAMPLE = 20_000

_KIND = np.zeros(256, np.int8)  # 0 symbol, 1 small letter or part of a non-ASCII one, 2 capital, 3 digit, 4 white space, 5 usual punctuation
_KIND[97:123] = _KIND[128:] = 1
_KIND[65:91], _KIND[48:58], _KIND[texts.SPACE] = 2, 3, 4
_KIND[list(b".,;:?'\"()-")] = 5


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def statistics(column: pa.Array) -> np.ndarray:
    """A row of transformed statistics for each text: shares as log-odds, counts as logarithms."""
    rows = [np.empty((0, 13))]
    for part in texts.slices(column):
        w, size = texts.words(part, fold=True), np.diff(part.bounds)
        kind = _KIND[part.data]
        small, capital, digit, space, usual = (_sums(kind == k, part.bounds) for k in range(1, 6))
        n, document = np.diff(w.bounds), w.document
        long = w.end - w.start
        last, before = part.data[w.end - 1], part.data[np.maximum(w.end - 2, 0)]
        odd_end = (_KIND[last] == 0) & (_KIND[before] == 0) & (long > 2)
        follows = np.concatenate([[False], document[1:] == document[:-1]]) if len(document) else np.zeros(0, bool)
        previous = np.roll(w.hash, 1)
        pairs = texts.mix(w.hash + previous * np.uint64(3))
        different = lambda h: np.bincount(document[np.unique(texts.mix(h ^ document.astype(np.uint64)), return_index=True)[1]], minlength=len(part))
        lines = _sums(part.data == 10, part.bounds) + 1
        share = lambda a, b: np.log((a + 0.5) / (np.maximum(b - a, 0) + 0.5 + 0.01 * b))
        rows.append(np.column_stack([
            np.log1p(n), np.log1p((size - space) / np.maximum(n, 1)), share(capital, small + capital), share(digit, size),
            share(size - small - capital - digit - space - usual, size), share(usual, size), share(_sums(odd_end, w.bounds), n),
            share(_sums(follows & (w.hash == previous), w.bounds), n), share(different(w.hash), n), share(different(pairs), n),
            np.log(np.maximum(n, 1) / lines), share(_sums(long <= 3, w.bounds), n), share(_sums(long == 1, w.bounds), n),
        ]))
    return np.vstack(rows)


class Discriminant(NamedTuple):
    """For class 0 and 1: the mean, the inverse of the covariance's Cholesky factor and its log-determinant; the last weights turn a log-density difference into a probability."""

    means: np.ndarray
    factors: np.ndarray
    log_determinants: np.ndarray
    weights: np.ndarray

    def difference(self, x: np.ndarray) -> np.ndarray:
        """Half the difference of both classes' squared Mahalanobis distances and log-determinants, signed root."""
        away = [((x - m) @ f.T) ** 2 for m, f in zip(self.means, self.factors, strict=True)]
        d = (away[0].sum(1) - away[1].sum(1) + self.log_determinants[0] - self.log_determinants[1]) / 2
        return np.sign(d) * np.sqrt(np.abs(d))

    def __call__(self, column: pa.Array) -> list[pa.Array]:
        return [pa.array(probability(self.difference(statistics(column))[:, None], self.weights))]


def fit(x: np.ndarray, y: np.ndarray, shrinkage: float = 0.1) -> Discriminant:
    """A discriminant whose class covariances are shrunk towards the diagonal of all rows' covariance.

    With a class of fewer than two rows nothing tells the classes apart, and every
    text gets the share of label 1 (a half without labels).
    """
    d = x.shape[1]
    both = min((y == 0).sum(), (y == 1).sum()) > 1
    spread = np.diag(x.var(0) + 1e-3) if len(x) else np.eye(d)
    means, factors, logs = [], [], []
    for k in (0, 1):
        own = x[y == k] if both else x[:0]
        few = d / (d + len(own))  # small classes are shrunk more
        part = max(shrinkage, few)
        covariance = (1 - part) * np.cov(own.T) + part * spread if both else spread
        root = np.linalg.cholesky(covariance)
        means.append(own.mean(0) if both else np.zeros(d))
        factors.append(np.linalg.inv(root))
        logs.append(2 * np.log(np.diag(root)).sum())
    model = Discriminant(np.array(means), np.array(factors), np.array(logs), np.zeros(2))
    if both:
        return model._replace(weights=logistic(model.difference(x)[:, None], y))
    share = (y.sum() + 0.5) / (len(y) + 1)
    return model._replace(weights=np.array([0, np.log(share / (1 - share))]))


def learn(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = SAMPLE) -> Discriminant:
    """Learns from at most ``most`` labelled documents; only their statistics reach the driver."""
    known = labelled(docs, labels, label, most)
    rows = with_results(known, _listed, "x array<double>").select("x", "label").toPandas()
    return fit(np.array(rows["x"].tolist()).reshape(len(rows), -1) if len(rows) else np.empty((0, 13)), rows["label"].to_numpy(float))


def _listed(column: pa.Array) -> list[pa.Array]:
    return [pa.array(list(statistics(column)), pa.list_(pa.float64()))]


def with_quality(docs: DataFrame, model: Discriminant) -> DataFrame:
    """``docs`` with ``score``, the chance of label 1 from 0 to 1. A null text counts as empty; a column ``score`` is replaced."""
    return with_results(docs, model, "score double")
