"""Documents ranked by the terms they share with a text, term at a time with few accumulators.

One pass over the documents counts the terms that the queries have. Then each task
takes its documents in batches. A query's terms are added up rarest first; once the
terms left can't lift a new document into the best ``k``, no further document gets a
sum, and only the sums that exist are completed. Each task hands on its best ``k``,
so what is shuffled doesn't grow with the matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylens.llm import texts
from skylens.session import store

#: The bytes between terms: all of ASCII but digits and letters.
BETWEEN = np.zeros(256, bool)
BETWEEN[[*range(0, 48), *range(58, 65), *range(91, 97), *range(123, 128)]] = True

#: Queries that are answered in one pass over the documents.
QUERIES = 2000


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in texts.slices(batch.column("text")):
            w = texts.words(part, fold=True, between=BETWEEN)
            terms = [w.hash[a:b].view(np.int64) for a, b in zip(w.bounds, w.bounds[1:])]
            yield pa.record_batch([batch.column("item_id").slice(part.first, len(part)), pa.array(terms, pa.list_(pa.int64()))], ["item_id", "terms"])


def _matches(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document's number of terms, and those in the sorted ``vocabulary`` by place, with their counts."""
    likely = np.zeros(1 << 20, bool)
    likely[vocabulary & np.uint64(len(likely) - 1)] = True
    for batch in batches:
        for part in texts.slices(batch.column("text")):
            w = texts.words(part, fold=True, between=BETWEEN)
            found = np.flatnonzero(likely[w.hash & np.uint64(len(likely) - 1)])
            place = np.minimum(np.searchsorted(vocabulary, w.hash[found]), len(vocabulary) - 1)
            same = vocabulary[place] == w.hash[found]
            key, count = np.unique(w.document[found[same]] * len(vocabulary) + place[same], return_counts=True)
            bounds = pa.array(np.searchsorted(key, np.arange(len(part) + 1) * len(vocabulary)), pa.int32())
            lists = [pa.ListArray.from_arrays(bounds, pa.array(x, pa.int32())) for x in (key % len(vocabulary), count)]
            yield pa.record_batch([batch.column("doc_id").slice(part.first, len(part)), pa.array(np.diff(w.bounds), pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])


def _sums(n: int, postings: list[tuple[np.ndarray, np.ndarray]], k: int, least: int) -> np.ndarray:
    """The sum of each of ``n`` documents; documents that can't be among the best ``k`` or reach ``least`` may lack theirs.

    ``postings`` has the documents and gains of one term each, the rarest first.
    """
    bounds = np.cumsum([gains.max(initial=0) for _, gains in postings][::-1])[::-1]
    sums, started = np.zeros(n, np.int64), None
    for (documents, gains), bound in zip(postings, bounds):
        if started is None and bound < max(least, bounds[0] - bound):
            kth = np.partition(sums, n - k)[n - k] if n >= k else 0
            if bound < max(least, kth):
                started = sums > 0
        sums[documents] += gains if started is None else gains * started[documents]
    return sums


def _best(batches: Iterator[pa.RecordBatch], queries: list[tuple[int, np.ndarray, np.ndarray]], weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> Iterator[pa.RecordBatch]:
    held = {item: (np.empty(0, np.int64), np.empty(0, np.int64)) for item, _, _ in queries}
    for batch in batches:
        ids, n = batch.column("doc_id").to_numpy(), batch.column("n").to_numpy()
        lists = batch.column("terms")
        document = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
        term, count = lists.flatten().to_numpy().astype(np.int64), batch.column("counts").flatten().to_numpy().astype(np.int64)
        length = 100 - 25 + 25 * n * n_docs // n_terms
        gain = weights[term] * (1_000_000_000 * count // (1000 * count + 12 * length[document]))
        order = np.argsort(term, kind="stable")
        document, gain = document[order], gain[order]
        cuts = np.searchsorted(term[order], np.arange(len(weights) + 1))
        for item, terms, times in queries:
            scores, best = held[item]
            least = int(scores[-1]) if len(scores) == k else 1
            sums = _sums(len(ids), [(document[cuts[t] : cuts[t + 1]], gain[cuts[t] : cuts[t + 1]] * q) for t, q in zip(terms, times)], k, least)
            new = np.flatnonzero(sums >= least)
            scores, best = np.r_[scores, sums[new]], np.r_[best, ids[new]]
            first = np.lexsort((best, -scores))[:k]
            held[item] = scores[first], best[first]
    for item, (scores, best) in held.items():
        yield pa.record_batch([pa.array([item] * len(best), pa.int64()), pa.array(best), pa.array(scores)], ["item_id", "doc_id", "score"])


def _answers(docs: DataFrame, queries: list, k: int) -> DataFrame:
    vocabulary = np.unique(np.concatenate([terms for _, terms in queries]))
    found = store(docs.select("doc_id", "text").mapInArrow(partial(_matches, vocabulary=vocabulary), "doc_id long, n long, terms array<int>, counts array<int>"), "matches")
    n_docs, n_terms = found.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, n in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row for each term of the queries
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()])
    ready = []
    for item, terms in queries:
        terms, times = np.unique(np.searchsorted(vocabulary, terms), return_counts=True)
        rarest = np.argsort(holding[terms], kind="stable")
        ready.append((item, terms[rarest], times[rarest]))
    best = partial(_best, queries=ready, weights=weights, n_docs=n_docs, n_terms=max(n_terms, 1), k=k)
    return found.where("doc_id is not null").mapInArrow(best, "item_id long, doc_id long, score long")


def ranked(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents that match each item's text best, ties to the smaller doc_id.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII,
    with A-Z as a-z. A rare term counts more, and so does one in a short document.
    Only documents that share a term with an item appear. Empty and null texts have
    no terms. Of the rows that repeat an item_id only the greatest text counts, and
    items without an id get no answer. Documents that repeat a doc_id are ranked each
    by itself; those without one count as documents but are never returned.

    Terms are told apart by 64-bit hashes.
    """
    items = items.where("item_id is not null").groupBy("item_id").agg(F.max("text").alias("text"))
    items = store(items.mapInArrow(_query_terms, "item_id long, terms array<long>").where(F.size("terms") > 0), "queries")
    parts = -(-items.count() // QUERIES)
    found = []
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()  # about QUERIES items
        if rows:
            found.append(_answers(docs, [(item, np.array(terms, np.int64).view(np.uint64)) for item, terms in rows], k))
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
