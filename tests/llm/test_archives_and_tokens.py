"""Round trips through web archives and token files."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random

import numpy as np
import pytest

from tripflow.llm.tokenfiles import token_counts
from tripflow.llm.warc import archive_pages, read_archives, records_of, write_archives

# Made-up payloads: missing, empty, repeated, longer than a chunk, and one that looks like a record.
PAYLOADS = [None, b"", b"page", b"page", b"x" * 2500, b"WARC/1.1\r\n\r\n\r\n", b"page", bytes(range(256)) * 9, b"x" * 1000]


def captures(spark, payloads):
    rows = [(i, f"http://a.example/{i} b\n" if i else None, p, "extra") for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "id long, uri string, payload binary, sha1 string").repartition(3)


@pytest.mark.parametrize("min_bytes", [0, 4, 5])
def test_archive_round_trip(spark, tmp_path, min_bytes):
    records = records_of(captures(spark, PAYLOADS), min_bytes)
    paths = write_archives(records, f"file:{tmp_path}", chunk_bytes=1000, archive_bytes=600)
    chunks = sorted(read_archives(paths, chunk_bytes=1000).collect(), key=lambda r: (r.record_id, r.chunk_no))
    texts = [p or b"" for p in PAYLOADS]
    for i, text in enumerate(texts):
        own = [r for r in chunks if r.record_id == f"<urn:capture:{i}>"]
        first = texts.index(text)
        revisit = first != i and len(text) >= min_bytes
        assert {r.record_type for r in own} == {"revisit" if revisit else "response"}
        assert {r.refers_to for r in own} == {f"<urn:capture:{first}>" if revisit else None}
        assert {r.payload_bytes for r in own} == {len(text)}
        assert {r.archived_digest for r in own} == {"sha1:" + base64.b32encode(hashlib.sha1(text).digest()).decode()}
        assert [r.last for r in own] == [False] * (len(own) - 1) + [True]
        stored = b"" if revisit else text
        assert b"".join(r.chunk for r in own) == stored and all(len(r.chunk) <= 1000 for r in own)
        for r in own:
            assert r.digest_so_far == base64.b32encode(hashlib.sha1(stored[:r.chunk_end]).digest()).decode()


def test_archives_are_gzip_files_of_whole_records(spark, tmp_path):
    paths = write_archives(records_of(captures(spark, PAYLOADS)), str(tmp_path)).collect()
    data = b"".join(gzip.open(r.path).read() for r in paths)
    assert data.count(b"WARC-Record-ID: ") == len(PAYLOADS) and data.endswith(b"\r\n\r\n")


def test_pages_without_an_id_are_archived_whole(spark, tmp_path):
    """Made-up pages; two without an id lie between others, one of them with the text of another."""
    pages = [(1, "first"), (None, "no id " * 50), (2, "second"), (None, "first"), (3, "first"), (-4, None)]
    spark.createDataFrame([(i, f"http://a.example/{i}", html) for i, html in pages],
                          "page_id long, url string, html string").coalesce(1).write.parquet(f"{tmp_path}/pages.parquet")
    rows = archive_pages(spark, str(tmp_path)).collect()
    digest = {html: base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode() for _, html in pages}
    assert sorted(map(tuple, rows), key=str) == sorted(
        [(i, len(html or ""), digest[html], "revisit" if i == 3 else "response", 1 if i == 3 else None)
         for i, html in pages], key=str)


def test_no_captures(spark, tmp_path):
    assert read_archives(write_archives(records_of(captures(spark, [])), str(tmp_path))).count() == 0


@pytest.mark.parametrize("block_tokens", [1, 3, 7, 1000])
def test_token_counts_across_blocks(spark, tmp_path, block_tokens):
    rng = random.Random(block_tokens)
    expected, files = [], []
    for name in "abc":
        lengths = [rng.choice([0, 0, 1, 2, 5, 30]) for _ in range(20)]
        ids = [t for n in lengths for t in [rng.randrange(9) for _ in range(n)] + [9]]
        if name == "b":  # ends without a separator, and with half a token
            ids, lengths = [*ids, 1, 1], [*lengths, 2]
        data = np.array(ids, dtype="<u2").tobytes() + (b"\1" if name == "b" else b"")
        (tmp_path / name).write_bytes(data)
        files.append((f"file:{tmp_path}/{name}", len(data)))
        start = 0
        for i, n in enumerate(lengths):
            expected.append((files[-1][0], i, start, n))
            start += n + 1
    files.append((f"{tmp_path}/empty", 0))
    listed = spark.createDataFrame(files, "path string, length long")
    assert sorted(map(tuple, token_counts(listed, 9, block_tokens=block_tokens).collect())) == expected
