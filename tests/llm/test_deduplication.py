"""Exact and near copies against plain Python over small made-up rows."""

from __future__ import annotations

import hashlib
import random

import pytest
import xxhash

from tripflow.llm.components import connected_components
from tripflow.llm.exactdedup import equal_texts, without_copies
from tripflow.llm.simhash import block_count, near_copies, near_fingerprints, simhash, without_near_copies

# Made-up texts: odd ones, copies that differ in case, and letters beyond ASCII.
TEXTS = [None, "", "Abc d", "aBC D", "abc  d", "É", "é", "x" * 300_000, "X" * 300_000, "a\nb", "a b", " "]


def documents(spark, texts):
    # An extra column under a name that the operations use themselves.
    rows = [(i, t, f"s{i % 3}") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, hash string")


def lowered(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_equal_texts(spark, keep, choose):
    texts = TEXTS + ["copy"] * 40
    groups: dict[str, list[int]] = {}
    for i, text in enumerate(texts):
        groups.setdefault(lowered(text), []).append(i)
    expected = {
        (i, choose(ids), len(ids), i == choose(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids}
    result = equal_texts(documents(spark, texts), keep).collect()
    assert len(result) == len(texts) and {tuple(r) for r in result} == expected
    kept = without_copies(documents(spark, texts), keep)
    assert kept.columns == ["doc_id", "text", "hash"]
    assert {r.doc_id for r in kept.collect()} == {choose(ids) for ids in groups.values()}


def test_repeated_rows_count_each(spark):
    rows = documents(spark, ["a", "A"])
    result = equal_texts(rows.union(rows)).collect()
    assert [(r.doc_id, r.keep_id, r.group_size) for r in sorted(result)] == [(0, 0, 4), (0, 0, 4), (1, 0, 4), (1, 0, 4)]


def plain_simhash(text):
    words = lowered(text).split()
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def near_texts():
    """Made-up texts: families of near copies, and texts that have nothing in common."""
    rng = random.Random(5)
    texts = list(TEXTS)
    for _ in range(8):
        base = [f"w{rng.randrange(900)}" for _ in range(400)]
        for _ in range(12):
            copy = list(base)
            copy[rng.randrange(400)] = "changed"
            texts.append(" ".join(copy))
    return texts + [" ".join(f"v{rng.randrange(900)}" for _ in range(30)) for _ in range(40)]


def test_near_copies_equal_all_pairs(spark):
    texts = near_texts()
    prints = [plain_simhash(t) for t in texts]
    assert [simhash(t) for t in texts] == prints
    group = list(range(len(texts)))
    for _ in texts:
        before = list(group)
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
        if group == before:
            break
    result = {r.doc_id: (r.fingerprint, r.component_id) for r in near_copies(documents(spark, texts)).collect()}
    assert result == {i: (f"{p:016x}", group[i]) for i, p in enumerate(prints)}
    assert len(set(group)) < len(texts) - 40
    kept = without_near_copies(documents(spark, texts))
    assert {r.doc_id for r in kept.collect()} == set(group)


def test_any_number_of_blocks_finds_the_same_pairs(spark):
    rng = random.Random(6)
    prints = {rng.getrandbits(63) for _ in range(60)}
    for value in list(prints):
        for bits in range(1, 6):
            prints.add(value ^ sum(1 << b for b in rng.sample(range(63), bits)))
    prints = sorted(prints)
    table = spark.createDataFrame(list(enumerate(prints)), "node long, fingerprint long")
    expected = {(i, j) for j, b in enumerate(prints) for i, a in enumerate(prints[:j]) if (a ^ b).bit_count() <= 3}
    for blocks in (5, 6, 8):
        assert {tuple(r) for r in near_fingerprints(table, 3, blocks).collect()} == expected
    assert [block_count(n) for n in (0, 10**6, 10**9, 10**11)] == sorted(block_count(n) for n in (0, 10**6, 10**9, 10**11))
    assert block_count(10**6) == 5 < block_count(10**11)


def test_long_chain_is_one_component(spark):
    chain = spark.range(300).selectExpr("id + 1 as x", "id as y")
    apart = spark.createDataFrame([(1000, 1001), (1001, 1000), (1001, 1001)], "x long, y long")
    found = {r.node: r.component for r in connected_components(chain.union(apart)).collect()}
    assert found == {i: 0 for i in range(1, 301)} | {1001: 1000}


def test_no_rows(spark):
    none = documents(spark, [])
    assert equal_texts(none).count() == near_copies(none).count() == without_near_copies(none).count() == 0


def test_texts_are_not_lost_with_others_of_the_same_id(spark):
    """Made-up rows: ids that repeat with other texts, rows that repeat, and copies without an id."""
    rows = [(1, "same"), (2, "Same"), (1, "unique text"), (5, "twice"), (5, "twice"), (None, "no id"), (None, "NO ID"), (None, "same")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, copy string")
    kept = without_copies(table, "largest")
    assert kept.columns == table.columns
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept.collect()) == [
        (0, "no id"), (1, "unique text"), (2, "same"), (5, "twice")]
    family = [" ".join(f"w{i}" for i in range(400)) + end for end in ("", " more")]
    near = spark.createDataFrame([(1, family[0]), (2, family[1]), (2, "quite another text")], "doc_id long, text string")
    assert near_copies(near).select("component_id").distinct().count() == 2
    assert sorted(r.text[:5] for r in without_near_copies(near).collect()) == ["quite", "w0 w1"]
