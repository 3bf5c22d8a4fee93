"""Packing of token pieces into sequences by vector best-fit.

A piece needs tokens, one document slot and attention (its length squared), and
a sequence has a capacity of each. All three follow from the piece's length, so
the choice of sequences needs only the number of pieces of each length: a table
of at most ``max_tokens`` rows, however many documents there are. Spark then
numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylens.llm.byte_pairs import byte_pairs
from skylens.session import store

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _cut(batches: Iterator[pa.RecordBatch], max_tokens: int, end_id: int, ranks: str | None, ids: bool) -> Iterator[pa.RecordBatch]:
    encoder, end = byte_pairs(ranks), end_id.to_bytes(4, "little")
    for batch in batches:
        rows: list[list] = [[] for _ in range(5 + ids)]
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            tokens = encoder.encode(text.as_py() or "") + end
            n = len(tokens) // 4
            cuts = [0, *range((n - 1) % max_tokens + 1, n + 1, max_tokens)]
            for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                part = tokens[4 * a : 4 * b]
                for column, value in zip(rows, (doc_id, piece, a, b - a, zlib.crc32(part), np.frombuffer(part, "<u4").astype(np.int32)), strict=False):
                    column.append(value)
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(rows, kinds, strict=False)], ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + ids])


def token_pieces(docs: DataFrame, max_tokens: int = 1024, end_id: int = 2, ranks: str | None = None, ids: bool = False) -> DataFrame:
    """The token ids of each document, cut into pieces of at most ``max_tokens``.

    One row per piece: doc_id, piece, start, length, ids_crc32 (of the unsigned
    little-endian ids) and on request ``ids``. Every document ends with
    ``end_id``; a null text counts as empty. Of a longer document every piece but
    the first is full.
    """
    cut = partial(_cut, max_tokens=max_tokens, end_id=end_id, ranks=ranks, ids=ids)
    return docs.select("doc_id", "text").mapInArrow(cut, _PIECES + ", ids array<int>" * ids)


def best_fit(
    counts: dict[int, int], max_tokens: int, max_documents: int | None = None, max_attention: int | None = None,
    weights: tuple[float, float, float] = (1, 1, 1), score: str = "residual",
) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, longest first.

    ``score="residual"`` takes the open sequence whose weighted squared capacities
    left over are least; ``"dot"`` the one whose capacities have the largest
    weighted product with the piece's needs. Either takes only sequences that hold
    the piece in tokens, documents and attention, and opens one if none does.

    Rows are (length, first, last, sequence, each, offset): the pieces of that
    length numbered ``first`` to ``last`` go to the sequences from ``sequence`` on,
    ``each`` in a sequence, side by side from ``offset``.
    """
    room = np.array([max_tokens, max_documents or max_tokens, max_attention or max_tokens**2], np.int64)
    free, size, first = np.empty((0, 3), np.int64), np.empty(0, np.int64), np.empty(0, np.int64)  # sequences of equal content
    weight, opened, places = np.array(weights) / room.astype(float) ** 2, 0, []
    for length in sorted(counts, reverse=True):
        need, left, done = np.array([length, 1, length**2]), counts[length], 0
        if (need > room).any():
            raise ValueError(f"a piece of {length} tokens fits no sequence")
        while left:
            fits = np.flatnonzero((free >= need).all(1))
            if not len(fits):
                new = -(-left // int((room // need).min() if score == "residual" else 1))
                free, size, first = np.vstack([free, room]), np.append(size, new), np.append(first, opened)
                opened, fits = opened + new, np.array([len(size) - 1])
            rest = free[fits] - need
            g = fits[np.argmin((rest**2 * weight).sum(1)) if score == "residual" else np.argmax((free[fits] * need * weight).sum(1))]
            each = int((free[g] // need).min()) if score == "residual" else 1
            full = min(int(size[g]), left // each)
            some = left - full * each if full < size[g] else 0  # for one more sequence
            before, at, n = free[g].copy(), int(first[g]), int(size[g])
            offset = max_tokens - int(before[0])
            parts = [(full, each), (int(some > 0), some), (n - full - int(some > 0), 0)]
            free, size, first = (np.delete(x, g, 0) for x in (free, size, first))
            for sequences, pieces in parts:
                if sequences:
                    free, size, first = np.vstack([free, before - need * pieces]), np.append(size, sequences), np.append(first, at)
                    if pieces:
                        places.append((length, done, done + sequences * pieces - 1, at, pieces, offset))
                        done, left = done + sequences * pieces, left - sequences * pieces
                    at += sequences
            open_ = free.min(1) > 0
            free, size, first = free[open_], size[open_], first[open_]
    return places


def pack(pieces: DataFrame, max_tokens: int = 1024, **limits) -> DataFrame:
    """``pieces`` (columns of ``token_pieces`` and any others) with sequence_id and offset.

    Further arguments are those of ``best_fit``. Each sequence is filled from
    offset 0 without gaps. Repeated rows each get a place of their own; an empty
    table gives no rows. ``pieces`` is read several times, so store it first.
    """
    spark = pieces.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [c for c in ("doc_id", "piece", "start", "ids_crc32") if c in pieces.columns]
    rows = pieces.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    sizes = rows.groupBy("length", "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("length", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # max_tokens rows at most
    places = spark.createDataFrame(best_fit(counts, max_tokens, **limits), "length long, _first long, _last long, _sequence long, _each long, _offset long")
    rank = F.row_number().over(Window.partitionBy("length", "_bucket").orderBy(*order)) - 1
    numbered = rows.withColumn("_rank", rank).join(bases, ["length", "_bucket"]).withColumn("_rank", F.col("_rank") + F.col("_base"))
    # The places are a few for each possible length, whatever the number of pieces.
    placed = numbered.join(F.broadcast(places.withColumnRenamed("length", "_length")), F.expr("length = _length and _rank between _first and _last"))
    step = F.col("_rank") - F.col("_first")
    return placed.select(
        *pieces.columns,
        (F.col("_sequence") + F.floor(step / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + step % F.col("_each") * F.col("length")).alias("offset"),
    )


def pack_documents(docs: DataFrame, max_tokens: int = 1024, end_id: int = 2, ranks: str | None = None, **limits) -> DataFrame:
    """All documents packed into sequences of at most ``max_tokens``: the columns of ``token_pieces`` with sequence_id and offset."""
    return pack(store(token_pieces(docs, max_tokens, end_id, ranks), "pieces"), max_tokens, **limits)
