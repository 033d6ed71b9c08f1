"""Web archives (WARC 1.1) as tables of chunks.

A record's payload travels as rows of a record id and a chunk number. Neither writing nor
reading holds a whole record: digests are carried from chunk to chunk. Archives are gzip
files with one member for each record, as the format recommends.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.storage import open_input, open_output
from tripflow.session import work_dir
from tripflow.sinks.files import written
from tripflow.sources.tables import read_table

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 30
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = ("record_id string, target_uri string, record_type string, refers_to string, archived_digest string, "
          "payload_bytes long, chunk_no int, chunk binary, chunk_end long, digest_so_far string, last boolean")


def base32_sha1(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def records_of(captures: DataFrame, min_bytes: int = 0) -> DataFrame:
    """One record for each capture: a response, or a revisit of the response with an equal payload.

    ``captures`` needs id, uri and payload (binary; null counts as empty). Among equal payloads
    of at least ``min_bytes``, the smallest id is the response and the others refer to it.
    A capture without an id is always a response.
    """
    payloads = captures.select("id", "uri", F.coalesce("payload", F.lit(b"")).alias("payload")).select(
        "*", F.octet_length("payload").cast("long").alias("payload_bytes"), F.unhex(F.sha1("payload")).alias("sha1"))
    first = payloads.groupBy("sha1").agg(F.min("id").alias("first_id"))
    again = F.coalesce(F.col("id") != F.col("first_id"), F.lit(False)) & (F.col("payload_bytes") >= min_bytes)
    return payloads.join(first, "sha1").select(
        "id", "uri", "sha1", "payload_bytes", F.when(again, F.col("first_id")).alias("refers_to"),
        F.when(~again, F.col("payload")).alias("payload"))


def _head(row: dict, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    revisit = row["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:capture:{row['id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join((row["uri"] or "").split()) or None,
        "WARC-Payload-Digest": f"sha1:{base32_sha1(row['sha1'])}",
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Refers-To": f"<urn:capture:{row['refers_to']}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (0 if revisit else row["payload_bytes"]),
    }
    lines = [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None]
    return "".join(["WARC/1.1\r\n", *lines, "\r\n", http]).encode()


def write_archives(records: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES,
                   archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Writes ``records`` (see records_of) to archives below ``folder``; returns their paths.

    A task starts another archive once one has ``archive_bytes``. If a task is repeated, its
    first attempt's archives stay behind, but only finished attempts' are in the result.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    last = F.floor(F.greatest(F.octet_length("payload") - 1, F.lit(0)) / chunk_bytes).cast("int")
    chunks = records.select("*", F.explode(F.sequence(F.lit(0), F.coalesce(last, F.lit(0)))).alias("chunk_no")).select(
        "id", "uri", "sha1", "payload_bytes", "refers_to", "chunk_no",
        F.substring("payload", F.col("chunk_no") * chunk_bytes + 1, F.lit(chunk_bytes)).alias("chunk"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = member = None
        paths = []
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                if row["chunk_no"] == 0:
                    if member:
                        member.write(b"\r\n\r\n")
                        member.close()
                    if out and out.tell() >= archive_bytes:
                        out.close()
                        out = None
                    if not out:
                        paths.append(f"{folder}/{uuid.uuid4().hex}.warc.gz")
                        out = open_output(paths[-1])
                    member = gzip.GzipFile(fileobj=out, mode="wb", compresslevel=6)
                    member.write(_head(row, date))
                member.write(row["chunk"] or b"")
        if member:
            member.write(b"\r\n\r\n")
            member.close()
            out.close()
        yield pa.RecordBatch.from_pydict({"path": pa.array(paths, pa.string())})

    return written(chunks.mapInArrow(write, "path string"), "archives")


def _fields(stream: gzip.GzipFile) -> tuple[dict[str, str], int]:
    """Header fields up to the empty line, names in lower case, and how many bytes they took."""
    fields, size = {}, 0
    while line := stream.readline():
        size += len(line)
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields, size


def _chunks(path: str, chunk_bytes: int) -> Iterator[tuple]:
    with open_input(path) as file, gzip.GzipFile(fileobj=file) as stream:
        while version := stream.readline():
            if not version.strip():
                continue
            head, _ = _fields(stream)
            length = int(head.get("content-length", 0))
            http, size = _fields(stream) if head.get("content-type", "").startswith("application/http") else ({}, 0)
            left, end, number, sha1 = length - size, 0, 0, hashlib.sha1()
            total = int(http.get("content-length", left))
            about = (head.get("warc-record-id"), head.get("warc-target-uri"), head.get("warc-type"),
                     head.get("warc-refers-to"), head.get("warc-payload-digest"), total)
            while True:
                chunk = stream.read(min(chunk_bytes, left))
                if left and not chunk:
                    raise EOFError(f"{path} ends within record {about[0]}")
                left, end = left - len(chunk), end + len(chunk)
                sha1.update(chunk)
                yield *about, number, chunk, end, base32_sha1(sha1.copy().digest()), left == 0
                number += 1
                if not left:
                    break


def read_archives(paths: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunks of all records in the archives of ``paths`` (column path).

    Each row has the record's header fields, one chunk of the payload, where that ends, and
    the SHA-1 (base32) of the payload up to there; ``last`` marks the row in which this is
    the whole payload's digest. A record without payload has one empty chunk; payload_bytes
    of a revisit is the size of the payload that it refers to.
    """
    schema = pa.schema([
        *((n, pa.string()) for n in ("record_id", "target_uri", "record_type", "refers_to", "archived_digest")),
        ("payload_bytes", pa.int64()), ("chunk_no", pa.int32()), ("chunk", pa.binary()), ("chunk_end", pa.int64()),
        ("digest_so_far", pa.string()), ("last", pa.bool_())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for path in batch.column("path").to_pylist():
                for row in _chunks(path, chunk_bytes):
                    rows.append(row)
                    size += len(row[7]) + 500
                    if size > 8 * chunk_bytes:
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), schema.types)), schema=schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), schema.types)), schema=schema)

    return paths.repartition(max(1, paths.count())).mapInArrow(read, CHUNKS)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archives all pages and reads the archives back: size, digest and record type of each page."""
    captures = read_table(spark, root, "pages", ["page_id", "url", "html"]).select(
        F.col("page_id").alias("id"), F.col("url").alias("uri"), F.encode("html", "UTF-8").alias("payload"))
    chunks = read_archives(write_archives(records_of(captures), work_dir(spark, "warc")))

    def number(field: str):
        return F.regexp_extract(field, r"(-?\d+)>$", 1).try_cast("long")

    # A response's digest is that of the bytes read; a revisit has none and names its response's.
    digest = F.when(F.col("record_type") == "response", F.col("digest_so_far")).otherwise(
        F.substring_index("archived_digest", ":", -1))
    return chunks.filter("last").select(
        number("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type",
        F.when(F.col("refers_to").isNotNull(), number("refers_to")).alias("refers_to"))
