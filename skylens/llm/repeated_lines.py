"""Passages that an earlier document already has, found by aligning the lines of both.

A line ends at a line break, at a stop or comma, or after ``RUN`` words.
Its key is the hash of ``RUN`` words from its start on, running over into the
lines below, so that short lines that everyone uses don't make documents partners:
keys are rare unless a whole passage repeats. The last ``RUN`` words of a document
have a key too, so that its keys cover every word, and a shorter document has one key
for all its words. Every document is aligned with the
first document that has the key, never with all others, so the work grows with
the number of lines. Patience diff keeps the longest run of shared lines that lie
in the same order in both documents, and the later document loses them.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylens.llm import texts

RUN = 12

_BREAK = np.zeros(256, bool)
_BREAK[[10, 13]] = True
_STOP = np.zeros(256, bool)
_STOP[list(b".!?,;:")] = True


def _lines(part: texts.Slice) -> tuple[texts.Words, np.ndarray, np.ndarray]:
    """The words of a slice, the numbers of those that begin a line with a key, and the keys."""
    w = texts.words(part)
    n = len(w.start)
    if not n:
        return w, np.empty(0, np.int64), np.empty(0, np.int64)
    begins = np.zeros(n, bool)
    breaks = np.concatenate([[0], np.cumsum(_BREAK[part.data])])
    stop = _STOP[part.data[w.end[:-1] - 1]] & ~_STOP[part.data[np.maximum(w.end[:-1] - 2, 0)]]
    begins[1:] = (breaks[w.start[1:]] > breaks[w.end[:-1]]) | stop
    begins |= w.hash % np.uint64(2 * RUN) == 0  # text without line breaks and stops has lines too
    begins[w.bounds[:-1][np.diff(w.bounds) > 0]] = True
    at = np.arange(n)
    begins |= (at - np.maximum.accumulate(np.where(begins, at, 0))) % RUN == 0
    begins[(w.bounds[1:] - RUN)[np.diff(w.bounds) >= RUN]] = True  # so that keys cover a document to its end
    first, after = w.bounds[w.document], w.bounds[w.document + 1]
    start = np.flatnonzero(begins & (at + RUN <= after) | (at == first) & (after - first < RUN))
    return w, start, texts.run_hashes(w.hash, start, np.minimum(start + RUN, after[start])).view(np.int64)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in texts.slices(batch.column("text")):
            w, start, keys = _lines(part)
            # Of lines that a document repeats, the first one is aligned.
            _, once = np.unique(keys.view(np.uint64) ^ texts.mix(w.document[start].astype(np.uint64)), return_index=True)
            start, keys = start[once], keys[once]
            document = w.document[start]
            ids = batch.column("doc_id").slice(part.first, len(part)).take(pa.array(document))
            yield pa.record_batch([pa.array(keys), ids, pa.array((start - w.bounds[document]).astype(np.int32))], ["key", "doc_id", "word"])


def aligned(pairs: list[tuple[int, int]]) -> list[int]:
    """The first numbers of the longest run of pairs in which both numbers increase (patience sorting)."""
    tops, last, back = [], [], []
    pairs = sorted(pairs, key=lambda p: (p[0], -p[1]))
    for i, (_, other) in enumerate(pairs):
        k = bisect_left(tops, other)
        back.append(last[k - 1] if k else -1)
        tops[k : k + 1], last[k : k + 1] = [other], [i]
    i, found = last[-1] if last else -1, []
    while i >= 0:
        found.append(pairs[i][0])
        i = back[i]
    return found[::-1]


def _without(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column, shared = batch.column("text"), batch.column("shared")
        out, lost = column.to_pylist(), np.zeros(len(batch), np.int64)
        for part in texts.slices(column.filter(shared.is_valid())) if shared.null_count < len(batch) else []:
            rows = np.flatnonzero(shared.is_valid())[part.first : part.first + len(part)]
            w, start, keys = _lines(part)
            for d, row in enumerate(rows.tolist()):
                a, b = int(w.bounds[d]), int(w.bounds[d + 1])
                low, high = np.searchsorted(start, (a, b))
                lines, found = start[low:high] - a, keys[low:high]
                own, common = dict(zip(lines.tolist(), found.tolist(), strict=True)), set()
                by_owner = defaultdict(list)
                for line in shared[row].as_py():
                    if own.get(line["word"]) == line["key"]:
                        by_owner[line["owner"]].append((line["word"], line["at"]))
                gone = np.zeros(b - a + 2, np.int8)
                for pairs in by_owner.values():
                    common.update(own[word] for word in aligned(pairs))
                for word in lines[np.isin(found, list(common))]:
                    gone[word + 1 : min(word + RUN, b - a) + 1] = 1
                edges = np.diff(gone)
                blocks = [(x, y) for x, y in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1), strict=True) if y - x >= min(least, b - a)]
                if blocks:
                    text, at, keep = part.data[part.bounds[d] : part.bounds[d + 1]].tobytes(), 0, []
                    for x, y in blocks:
                        keep.append(text[at : int(w.start[a + x]) - int(part.bounds[d])])
                        at = int(w.start[a + y]) - int(part.bounds[d]) if a + y < b else len(text)
                    out[row], lost[row] = b"".join([*keep, text[at:]]).decode(), sum(y - x for x, y in blocks)
        rest = [batch.column(i) for i in range(batch.num_columns - 2)]
        yield pa.record_batch([*rest, pa.array(out, pa.string()), pa.array(lost)], [*batch.schema.names[:-2], "text", "words_removed"])


def without_repeated_lines(docs: DataFrame, least: int = 2 * RUN) -> DataFrame:
    """``docs`` with ``text`` less what an earlier document has, and words_removed.

    A block goes if at least ``least`` words of it repeat, in the same order, in a
    document of smaller doc_id; what an aligned line shares is known in steps of a
    line, so up to a line may stay at a block's edge. A line that the later document
    repeats goes each time. Texts without such blocks,
    null texts and rows without doc_id come back as they are; a copy of a whole
    document comes back empty, however short. Rows with the same doc_id aren't compared with each other.
    """
    names = [c for c in docs.columns if c not in ("text", "words_removed")]
    keys = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(_keys, "key long, doc_id long, word int")
    first = lambda name: F.first(name).over(Window.partitionBy("key").orderBy("doc_id", "word"))
    shared = keys.select("*", first("doc_id").alias("owner"), first("word").alias("at")).where("doc_id > owner")
    by_document = shared.groupBy(F.col("doc_id").alias("_doc")).agg(
        F.collect_list(F.struct("key", "word", "owner", "at")).alias("shared"))
    both = docs.join(by_document, F.col("doc_id") == F.col("_doc"), "left").select(*names, "text", "shared")
    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in names)
    return both.mapInArrow(partial(_without, least=least), f"{kinds}, text string, words_removed long").select(*docs.columns, *(["words_removed"] if "words_removed" not in docs.columns else []))
