"""Mixing sources: targets, the apportionment of blocks and the words taken."""

from __future__ import annotations

import pytest

from tripflow.llm.mixing import block_quotas, mix_by_weight, mixed_documents, plan_mix, source_targets

SIZES = "source string, source_size long"


def plain_targets(sizes, weights=(5, 2, 1), repeats=3):
    """Shares by weight; what exceeds a limit is shared again until nothing does."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, left = {}, set(order)
    while left:
        level = (sum(sizes.values()) - sum(full.values())) / sum(weight[s] for s in left)
        over = {s for s in left if level * weight[s] > repeats * sizes[s]}
        if not over:
            return full | {s: level * weight[s] for s in left}
        full |= {s: repeats * sizes[s] for s in over}
        left -= over
    return full


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100, None: 5},
    {"a": 1, "b": 2, "c": 4000, "d": 10, "é": 0, "Z": 90},
    {"only": 70},
    {"a": 0, "b": 0},
])
def test_targets(spark, sizes):
    rows = source_targets(spark.createDataFrame(list(sizes.items()), SIZES)).collect()
    assert {r.source: r.target for r in rows} == pytest.approx(plain_targets(sizes))


def test_blocks_go_to_the_highest_quotients(spark):
    sizes = {"a": 5000, "b": 3100, "c": 1700, "d": 900, "e": 40}
    targets = source_targets(spark.createDataFrame(list(sizes.items()), SIZES))
    rows = block_quotas(targets, block_words=10, shards=7).collect()
    by_source = {r.source: r for r in targets.collect()}
    won, order = dict.fromkeys(sizes, 0), []
    for _ in range(sum(sizes.values()) // 10):
        free = [s for s in sizes if (won[s] + 1) * 10 <= by_source[s].limit]
        best = max(free, key=lambda s: (by_source[s].target / (2 * won[s] + 1), -by_source[s].place))
        won[best] += 1
        order.append(best)
    for shard in range(1, 8):
        part = order[len(order) * (shard - 1) // 7:len(order) * shard // 7]
        assert {r.source: r.blocks for r in rows if r.shard == shard} == {s: part.count(s) for s in sizes}


def documents(spark):
    """Made-up documents of three sources, with odd texts and a clashing column."""
    rows = [(i, "w " * (i % 40), f"s{i % 2}" if i % 9 else None, i) for i in range(400)]
    rows += [(1000, None, "s0", 0), (1001, "", None, 0), (1002, "\t\n", "s1", 0), (1003, "long " * 9000, "s1", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long")


def test_taken_words_come_near_the_targets(spark):
    rows = plan_mix(documents(spark)).collect()
    assert len(rows) == 404 and sorted(rows) == sorted(plan_mix(documents(spark)).collect())
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 32
        assert sum(r.size for r in own) == own[0].source_size
    assert all(0 <= r.taken <= 3 * r.size for r in rows)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(r.size for r in rows))


def test_mixed_texts_are_whole_and_hold_the_planned_words(spark):
    planned = {r.doc_id: r.taken for r in plan_mix(documents(spark)).collect() if r.taken}
    texts = {r.doc_id: r.text for r in documents(spark).collect()}
    words: dict[int, int] = {}
    ends = 0
    for row in mixed_documents(documents(spark)).collect():
        assert row.text == texts[row.doc_id]
        over = len(row.text.split()) - row.mixed_words
        assert over >= 0
        ends += over > 0
        words[row.doc_id] = words.get(row.doc_id, 0) + row.mixed_words
    assert words == planned
    assert 0 < ends <= 3  # one document of each source at most


def test_rows_without_or_with_repeated_ids_are_mixed(spark):
    """Made-up rows of one source, all of which the mix takes once, under columns that clash."""
    rows = [(None, "a b " * 8, "s", 1, 2), (None, "c " * 32, "s", 3, 4), (5, "d " * 16, "s", 5, 6), (5, "e " * 48, "s", 7, 8)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, taken int, `repeat` int")
    mixed = mixed_documents(table).collect()
    assert sorted((r.text.split()[0], r.mixed_words, r.taken, r.repeat) for r in mixed) == [
        ("a", 16, 1, 1), ("c", 32, 3, 1), ("d", 16, 5, 1), ("e", 48, 7, 1)]


def test_no_rows(spark):
    none = documents(spark).limit(0)
    assert plan_mix(none).count() == mixed_documents(none).count() == 0


def test_taken_words_equal_a_plain_walk_along_each_line(spark, tmp_path, monkeypatch):
    """Every source's documents in their order, over and over, until its blocks are used up."""
    monkeypatch.setattr("tripflow.llm.mixing.BUCKET_ROWS", 50)
    documents(spark).drop("size").write.parquet(str(tmp_path / "documents.parquet"))
    result = mix_by_weight(spark, str(tmp_path))
    assert result.columns[:5] == ["doc_id", "size", "source_size", "target", "taken"]
    rows = result.collect()
    sources = {r.doc_id: r.source for r in documents(spark).collect()}
    sizes = {r.doc_id: r["size"] for r in rows}
    buckets = len(rows) // 50 + 1
    order = {r.doc_id: (r.b, r.o) for r in spark.createDataFrame([(i,) for i in sizes], "doc_id long").selectExpr(
        "doc_id", "xxhash64(17, doc_id) AS o").selectExpr("doc_id", "o", f"pmod(xxhash64(o), {buckets}) AS b").collect()}
    for source in set(sources.values()):
        line = sorted((i for i in sizes if sources[i] == source), key=order.get)
        left = sum(r.taken for r in rows if sources[r.doc_id] == source)
        assert left % 16 == 0
        taken = dict.fromkeys(line, 0)
        while left:
            for i in line:
                step = min(left, sizes[i])
                taken[i] += step
                left -= step
        assert {r.doc_id: r.taken for r in rows if sources[r.doc_id] == source} == taken
