"""Toxic documents by compression distance.

One zstandard dictionary holds ordinary text, the other the same text and what
toxic documents have beyond it. A window of text that repeats toxic passages gets
shorter with the second one, any other window doesn't. How much shorter a
document's windows get, against thresholds fitted to labelled documents, gives
its score.
"""

from __future__ import annotations

import string
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylens.llm.learning import labelled, logistic, probability, with_results

#: At most so many labelled documents are learned from, half of them for the dictionaries and half for the thresholds.
SAMPLE = 20_000
WINDOW, ORDINARY_BYTES, TOXIC_BYTES, LEVEL = 40, 8192, 1024, 6
#: Words with the same first letters tell the same. Their evidence (in units of
#: log-likelihood) must reach a least value and a share of the strongest: near copies
#: of one toxic document make chance words look telling.
STEM, EVIDENCE, SHARE = 5, 15, 0.05

_PLAIN = str.maketrans(dict.fromkeys(string.punctuation + "\t\n\r\v\f", " "))


def _windows(text: str) -> list[bytes]:
    """The lower-case text without punctuation in windows of about ``WINDOW`` bytes that begin and end with a space, if there are spaces."""
    data = b" " + text.lower().translate(_PLAIN).encode() + b" "
    out, at, size = [], 0, len(data)
    while at < size - 1:
        end = data.find(b" ", at + WINDOW, at + 2 * WINDOW)
        end = min(end if end > 0 else at + 2 * WINDOW, size - 1)
        out.append(data[at : end + 1])
        at = end
    return out


@lru_cache(4)
def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(LEVEL, source_size=WINDOW, dict_size=len(content), write_content_size=False, write_checksum=False, write_dict_id=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
    words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=words, compression_params=settings)


class Distances(NamedTuple):
    """The contents of both dictionaries and the weights of what they save."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    def savings(self, column: pa.Array) -> np.ndarray:
        """For each text, from bytes saved by the toxic dictionary: the most in a window, that in the best three, and the mean."""
        plain, toxic = _compressor(self.ordinary).compress, _compressor(self.toxic).compress
        rows = np.zeros((len(column), 3))
        for i, text in enumerate(column):
            saved = np.array([len(plain(w)) - len(toxic(w)) for w in _windows(text.as_py() or "")])
            if len(saved):
                saved = np.maximum(saved, 0)
                rows[i] = saved.max(), np.sqrt(np.sort(saved)[-3:].sum()), np.log(saved.mean() + 0.02) - np.log(0.02)
        return rows

    def listed(self, column: pa.Array) -> list[pa.Array]:
        return [pa.array(list(self.savings(column)), pa.list_(pa.float64()))]

    def __call__(self, column: pa.Array) -> list[pa.Array]:
        return [pa.array(probability(self.savings(column), self.weights))]


def _telling_words(known: DataFrame) -> list[str]:
    """Words that toxic documents use far more than others, the most telling last, up to ``TOXIC_BYTES``.

    Copies of a text count once, or the chance words of a toxic one would displace the telling words.
    """
    plain = F.translate(F.lower("text"), string.punctuation + "\t\n\r\v\f", " " * (len(string.punctuation) + 5))
    words = known.select("label", F.array_distinct(F.split(plain, " +")).alias("words")).distinct()
    total = words.agg(F.coalesce(F.sum("label"), F.lit(0)), F.coalesce(F.sum(1 - F.col("label")), F.lit(0))).first()
    stems = words.select("label", F.explode(F.array_distinct(F.transform("words", lambda w: F.substring(w, 1, STEM)))).alias("stem")).where("stem <> ''")
    used = stems.groupBy("stem").agg(F.sum("label").alias("a"), F.sum(1 - F.col("label")).alias("b"))
    ratio = F.log((F.col("a") + 0.5) / (total[0] + 1) * (total[1] + 1) / (F.col("b") + 0.5))
    telling = used.withColumn("evidence", F.col("a") * ratio).where((ratio > 2) & (F.col("evidence") >= EVIDENCE))
    rows = telling.orderBy(F.desc("evidence"), "stem").limit(TOXIC_BYTES // STEM).collect()
    kept = {r["stem"]: r["evidence"] for r in rows if r["evidence"] >= SHARE * rows[0]["evidence"]}
    toxic = words.where("label = 1").select(F.explode("words").alias("word")).withColumn("stem", F.substring("word", 1, STEM)).where(F.col("stem").isin(list(kept)))
    best = toxic.groupBy("stem", "word").agg(F.count("*").alias("n")).groupBy("stem").agg(F.max(F.struct("n", "word")).alias("x"))
    out, size = [], 0
    for row in sorted(best.select("stem", "x.word").collect(), key=lambda r: (-kept[r["stem"]], r["stem"])):
        size += len(row["word"].encode()) + 2
        if size > TOXIC_BYTES:
            break
        out.append(row["word"])
    return out[::-1]


def _ordinary_text(known: DataFrame) -> bytes:
    """A dictionary's worth of text, trained on windows of ordinary documents."""
    windows = known.where("label = 0").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(2000).select("text")
    samples = []
    for row in windows.toLocalIterator():
        own = _windows(row["text"] or "")
        samples += own[:: max(1, len(own) // 8)]
    try:
        return zstandard.train_dictionary(ORDINARY_BYTES, samples, level=LEVEL).as_bytes()[-ORDINARY_BYTES:]
    except zstandard.ZstdError:  # too few samples to choose from
        return b"".join(samples)[-ORDINARY_BYTES:]


def learn(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = SAMPLE) -> Distances:
    """Learns both dictionaries from one half of at most ``most`` labelled documents and the thresholds from the other.

    Without labels of both kinds every text gets the share of label 1 (a half without labels).
    """
    known = labelled(docs, labels, label, most)
    half = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(2))
    telling = "  ".join(_telling_words(known.where(half == 0))).encode()
    ordinary = _ordinary_text(known.where(half == 0)) or b" " * 8
    # zstandard looks up every third byte of a dictionary, so each word stands at three distances.
    telling = b"".join(b" " + telling + b" " * (3 - (len(telling) + 1) % 3 + 1) for _ in range(3))
    model = Distances(ordinary, telling + ordinary, np.zeros(4))
    rows = with_results(known.where(half == 1), model.listed, "x array<double>").select("x", "label").toPandas()
    y = rows["label"].to_numpy(float)
    if 0 < y.sum() < len(y):
        return model._replace(weights=logistic(np.array(rows["x"].tolist()), y))
    share = (y.sum() + 0.5) / (len(y) + 1)
    return model._replace(weights=np.array([0, 0, 0, np.log(share / (1 - share))]))


def with_toxicity(docs: DataFrame, model: Distances) -> DataFrame:
    """``docs`` with ``score``, the chance of label 1 from 0 to 1. A null text counts as empty; a column ``score`` is replaced."""
    return with_results(docs, model, "score double")
