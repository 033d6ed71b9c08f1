"""The manifest of small made-up documents against a plain tree built in Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tripflow.llm import manifest as m

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest int"


def plain_digest(row) -> str:
    parts = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]]
    return sha256("".join(parts).encode()).hexdigest()


def above(level):
    return [sha256("".join(level[i:i + 3]).encode()).hexdigest() for i in range(0, len(level), 3)]


def siblings(level, at):
    found = []
    while len(level) > 1:
        run = at - at % 3
        found += [(level[run:at], level[at + 1:run + 3])]
        level, at = above(level), at // 3
    return found, level[0]


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(m, "LEVELS", levels)
    sizes = {"a": 100, None: 31, "ä": 1, "b": 9, "": 4}
    rows, i = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            i += 1
            rows.append(((i * 37) % 1000, source, None if i % 5 == 0 else "en", i, ["", None, "é\nx", "line\nline"][i % 4], 0))
    rows.append(rows[3])
    documents = spark.createDataFrame(rows, SCHEMA).repartition(5)
    text = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    result = m.manifest(documents, m.digest([F.col(f) for f in m.FIELDS[:-1]] + [text])).collect()
    assert len(result) == len(rows)

    trees = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0], plain_digest(r))) for s in sizes}
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    tops = [siblings([plain_digest(r) for r in trees[s]], 0)[1] for s in order]
    expected = []
    for k, source in enumerate(order):
        leaves = [plain_digest(r) for r in trees[source]]
        for at, row in enumerate(trees[source]):
            way, subroot = siblings(leaves, at)
            on, root = siblings(tops, k)
            changed = row[4].replace("\n", "") if row[4] and row[0] % 2 == 0 else row[4]
            node = plain_digest((*row[:4], changed))
            for before, after in way + on:
                node = sha256("".join([*before, node, *after]).encode()).hexdigest()
            beside = "".join("".join(b + a) for b, a in way + on)
            expected.append((row[0], leaves[at], subroot, root, sha256(beside.encode()).hexdigest(), node, node == root))
    assert sorted(tuple(r)[:4] + tuple(r)[5:] for r in result) == sorted(expected)
    assert {e[-1] for e in expected} == {True, False}


def test_one_document_and_none(spark):
    documents = spark.createDataFrame([(None, None, None, None, None, 1)], SCHEMA)
    row, = m.manifest(documents).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root == plain_digest((None,) * 5) and row.verified
    assert row.proof_sha256 == sha256(b"").hexdigest()
    assert m.manifest(documents.limit(0)).count() == 0
