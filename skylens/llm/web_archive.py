"""WARC archives that store each payload once.

Payloads are addressed by their SHA-256. The first record with a payload is a
``response`` that holds it; each later one is a ``revisit`` with its own headers
only. Reading gives the exact headers in one table and the payloads, whose digests
are verified, in another; a join restores every record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylens.session import store

#: An archive file is read by one task, so it holds at most so many records.
RECORDS = 1000
_BATCH = 4 << 20
_STATUS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_RECORD = "page_id long, record_type string, refers_to long, payload_sha256 string, payload_digest string, payload_bytes long, header binary, payload binary"


def _name(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, str(page_id))}>"


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for page_id, url, payload, again, first, digest in zip(*(batch.column(n).to_pylist() for n in ("page_id", "url", "payload", "again", "first", "sha256")), strict=True):
            payload = payload.encode()
            block = _STATUS if again else _STATUS + payload
            head = ["WARC/1.1", f"WARC-Type: {'revisit' if again else 'response'}", f"WARC-Record-ID: {_name(page_id)}", "WARC-Date: 1970-01-01T00:00:00Z",
                    f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}", f"Payload-SHA-256: {digest}", f"Payload-Length: {len(payload)}"]
            if page_id is not None:
                head.append(f"Page-ID: {page_id}")
            if url is not None:
                head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
            if again:
                head += [f"WARC-Refers-To: {_name(first)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
            if again and first is not None:
                head.append(f"Refers-To-Page-ID: {first}")
            head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
            # The writer ends each record with the last line feed.
            out.append("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r")
        yield pa.record_batch([pa.array(out, pa.binary())], ["value"])


def write_archive(pages: DataFrame, folder: str, least: int = 0) -> None:
    """Writes a record for each row (page_id, url, html) to gzipped WARC files in ``folder``.

    The payload is the html in UTF-8; a null counts as empty. Of equal payloads of
    at least ``least`` bytes exactly one record is the response, with the smallest
    page_id; the others revisit it, rows that repeat this page_id too. Rows without
    page_id come last, so they revisit unless no row with their payload has one.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload")).withColumn("sha256", F.sha2("payload", 256))
    alike = rows.groupBy("sha256", "page_id").agg(F.count("*").alias("n"))
    firsts = alike.groupBy("sha256").agg(F.sum("n").alias("n"), F.min(F.struct(F.isnull("page_id").alias("nameless"), "page_id", "n")).alias("x"))
    firsts = store(firsts.where("n > 1").select("sha256", F.lit(True).alias("shared"), F.col("x.page_id").alias("first"), F.col("x.n").alias("holders")), "payloads")
    joined = rows.join(firsts, "sha256", "left")
    shared = F.coalesce("shared", F.lit(False)) & (F.octet_length("payload") >= least)
    candidate = F.col("page_id").eqNullSafe(F.col("first"))
    columns = ["page_id", "url", "payload", "again", F.when(F.col("again"), F.col("first")).alias("first"), "sha256"]
    records = joined.withColumn("again", shared & ~candidate)
    if not firsts.where("holders > 1").isEmpty():  # several rows have the first page_id of a payload; one of them holds it
        tied = shared & candidate & (F.col("holders") > 1)
        place = F.row_number().over(Window.partitionBy("sha256").orderBy("url"))
        records = records.where(~tied).unionByName(joined.where(tied).withColumn("again", place > 1))
    records = records.select(columns).mapInArrow(_records, "value binary")
    writer = records.select(F.col("value").cast("string")).write.option("maxRecordsPerFile", RECORDS).option("compression", "gzip")
    writer.option("zlib.compress.level", "BEST_SPEED").option("lineSep", "\n").text(folder)


def _head(file: BinaryIO) -> bytes:
    """The lines up to and with an empty one."""
    lines = []
    while not lines or lines[-1] not in (b"\r\n", b""):
        lines.append(file.readline())
    return b"".join(lines)


def parse(file: BinaryIO) -> Iterator[tuple]:
    """The records of a WARC file as (page_id, type, refers_to, sha256, sha1, length, header, payload); a revisit has no payload.

    ``header`` is all that precedes the payload. One record is in memory at a time.
    Raises ``ValueError`` where a payload doesn't have the digest that its header names.
    """
    while head := _head(file):
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if line)
        status = _head(file)
        rest = file.read(int(fields["Content-Length"]) - len(status))
        file.read(4)
        payload = rest if fields["WARC-Type"] == "response" else None
        if payload is not None and hashlib.sha256(payload).hexdigest() != fields["Payload-SHA-256"]:
            raise ValueError(f"the payload of {fields['WARC-Record-ID']} doesn't have its digest")
        number = lambda name: int(fields[name]) if name in fields else None
        yield (number("Page-ID"), fields["WARC-Type"], number("Refers-To-Page-ID"), fields["Payload-SHA-256"], fields["WARC-Payload-Digest"].removeprefix("sha1:"),
               None if payload is None else len(payload), head + status, payload)


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.binary()]
    names = [c.split()[0] for c in _RECORD.split(", ")]
    made = lambda rows: pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
    for batch in batches:
        for content in batch.column("content"):
            rows, size = [], 0
            for row in parse(gzip.open(io.BytesIO(content.as_py()))):
                rows.append(row)
                size += len(row[6]) + (row[5] or 0)
                if size > _BATCH:
                    yield made(rows)
                    rows, size = [], 0
            if rows:
                yield made(rows)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All records of an archive: page_id, record_type, refers_to, payload_sha256, payload_digest, payload_bytes, header, payload."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    return files.mapInArrow(_parsed, _RECORD)


def restored(records: DataFrame, payload: bool = True) -> DataFrame:
    """Every record with the payload bytes, length and SHA-1 of the response that holds its payload.

    Without ``payload`` the bytes stay out, and only their measures are joined.
    """
    measures = ["payload_digest", "payload_bytes", *(["payload"] if payload else [])]
    stored = records.where("payload is not null").select("payload_sha256", F.col("page_id").alias("_holder"), *measures)
    stored = stored.groupBy("payload_sha256").agg(*(F.max_by(c, "_holder").alias(c) for c in measures)) if not payload else stored.dropDuplicates(["payload_sha256"]).drop("_holder")
    return records.drop("payload_digest", "payload_bytes", "payload").join(stored, "payload_sha256", "left")
