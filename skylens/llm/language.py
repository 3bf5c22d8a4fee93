"""Language of whole texts by error-correcting output codes.

Each language has a codeword, and for each bit a binary classifier over hashed
character n-grams says how likely the language's bit is 1. The language whose
codeword loses least against all bits' answers is chosen.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylens.llm import texts
from skylens.llm.learning import with_results

#: Hashed n-grams of one to ``LONGEST`` bytes fall into so many cells.
CELLS, LONGEST = 1 << 14, 4
UNKNOWN = "und"

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[[*range(65), *range(91, 97), *range(123, 128)]] = 32  # all but letters counts as a space


def codewords(n: int) -> np.ndarray:
    """-1 or 1 for each of ``n`` languages and each bit.

    Up to six languages have every split into two groups as a bit. More have 15
    random bits per doubling of their number, at least 31, drawn by a fixed rule
    so that rows differ in about half of the bits.
    """
    if n <= 6:
        splits = np.arange(1, max(2, 2 ** (n - 1)))
        return np.where(splits[None, :] >> np.arange(n)[:, None] & 1, 1, -1)
    return np.where(np.random.default_rng(n).random((n, max(31, 15 * int(np.ceil(np.log2(n)))))) < 0.5, -1, 1)


def _cells(data: np.ndarray, length: int) -> np.ndarray:
    """The cell of each n-gram of ``length`` bytes."""
    code = np.zeros(max(0, len(data) - length + 1), np.uint32)
    for i in range(length):
        code = code * np.uint32(257) + data[i : len(data) - length + 1 + i]
    return (code * np.uint32(2654435761) >> np.uint32(18)).astype(np.int64)


def _profile(text: bytes) -> np.ndarray:
    """How often each cell occurs in a text."""
    data = _FOLD[np.frombuffer(b" " + text + b" ", np.uint8)]
    data = data[np.concatenate([[True], (data[1:] != 32) | (data[:-1] != 32)])]
    total = np.zeros(CELLS, np.int64)
    for length in range(1, LONGEST + 1):
        total += np.bincount(_cells(data, length), minlength=CELLS)
    return total


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the profiles of each language in a partition."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
            own = _profile((text.as_py() or "").encode())
            sums[lang] = sums[lang] + own if lang in sums else own
    for lang, total in sums.items():
        cell = np.flatnonzero(total)
        yield pa.record_batch([pa.array([lang] * len(cell), pa.string()), pa.array(cell), pa.array(total[cell])], ["lang", "cell", "n"])


class Codes(NamedTuple):
    """The languages, their codewords and each bit's weight for each cell."""

    languages: list[str]
    words: np.ndarray
    weights: np.ndarray

    def __call__(self, column: pa.Array) -> list[pa.Array]:
        names, scores, unsure = [], np.zeros(len(column)), np.zeros(len(column), bool)
        for i, text in enumerate(column):
            text = text.as_py() or ""
            if not self.languages or not any(map(str.isalpha, text)):
                names.append(UNKNOWN)
                unsure[i] = True
                continue
            profile = _profile(text.encode())
            bits = profile @ self.weights / np.sqrt(profile.sum())  # n-grams overlap, so evidence grows less than their number
            # The exponential of a wrong bit's certainty is its loss, and a certain bit weighs more.
            loss = np.logaddexp(0, -self.words * bits).sum(1)
            order = np.argsort(loss, kind="stable")
            chance = np.exp(loss[order[0]] - loss)
            names.append(self.languages[order[0]])
            scores[i] = 1 / chance.sum()
            unsure[i] = scores[i] < 0.8
        return [pa.array(names, pa.string()), pa.array(scores), pa.array(unsure)]


def learn(docs: DataFrame) -> Codes:
    """Learns from all ``docs`` with a non-null ``lang``; what reaches the driver is ``CELLS`` sums for each language."""
    known = docs.where("lang is not null").select("lang", "text")
    rows = known.mapInArrow(_counted, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((len(languages), CELLS))
    counts[rows["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy(int), rows["cell"].to_numpy(int)] = rows["n"]
    shares = (counts + 0.5) / (counts.sum(1, keepdims=True) + 0.5 * CELLS)
    words = codewords(len(languages)) if languages else np.zeros((0, 1))
    group = lambda side: np.stack([shares[words[:, b] == side].mean(0) if (words[:, b] == side).any() else np.full(CELLS, 1 / CELLS) for b in range(words.shape[1])], 1)
    return Codes(languages, words, np.log(group(1)) - np.log(group(-1)))


def with_language(docs: DataFrame, model: Codes) -> DataFrame:
    """``docs`` with lang_pred, score (0 to 1) and ambiguous.

    A null text or one without a letter is ``und`` with score 0, as is every text
    if nothing was learned. ``ambiguous`` marks texts whose codeword isn't clearly
    the nearest. Columns of these names are replaced.
    """
    return with_results(docs, model, "lang_pred string, score double, ambiguous boolean")
