"""Importance resampling of small made-up texts against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256
from math import floor, log
from zlib import crc32

import pytest

from tripflow.llm import resample


def runs(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [crc32(r.encode()) % 10000 for r in found]


@pytest.mark.parametrize(("segment_rows", "piece"), [(500_000, 1 << 18), (7, 5)])
def test_sample_equals_plain_python(spark, monkeypatch, segment_rows, piece):
    monkeypatch.setattr(resample, "PIECE", piece)
    rng = random.Random(1)
    texts = [None, "", "É-é_9 Z", "a b " * 3000] + [
        " ".join(rng.choices(["Tide", "pier", "the", "Öl", "x9", "-"], k=rng.randrange(60))) for _ in range(150)]
    target = ["the tide, the pier", None, "The TIDE"]
    s, t = (Counter(b for text in some for b in runs(text)[1]) for some in (texts, target))
    s_all, t_all = s.total() + 10000, t.total() + 10000
    scored = []
    for i, text in enumerate(texts):
        words, buckets = runs(text)
        weight = sum(floor(1000 * log((t[b] + 1) * s_all / ((s[b] + 1) * t_all))) for b in buckets)
        h = int(sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        scored.append((i, words, len(buckets), weight, weight + floor(-1000 * log(-log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in scored if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    drawn = {r[0]: k for k, r in enumerate(able[:30 * len(able) // 100], 1)}
    expected = {(i, n, w, score, drawn.get(i)) for i, _, n, w, score in scored}
    documents = spark.createDataFrame([(i, x, 1) for i, x in enumerate(texts)], "doc_id long, text string, weight int").repartition(4)
    goal = spark.createDataFrame([(x,) for x in target], "text string")
    result = resample.importance_sample(documents, goal, percent=30, segment_rows=segment_rows).collect()
    assert len(drawn) > 20 and len(result) == len(expected) and {tuple(r) for r in result} == expected


def test_ranks_with_ties_and_nulls(spark):
    rng = random.Random(2)
    rows = [(rng.randrange(5), rng.choice([None, *range(20)])) for _ in range(300)]
    found = resample.ranked(spark.createDataFrame(rows, "a long, b long").repartition(6), ["a", "b"], 20).collect()
    assert sorted(r["rank"] for r in found) == list(range(1, 301))
    in_order = [(r.a, -1 if r.b is None else r.b) for r in sorted(found, key=lambda r: r["rank"])]
    assert in_order == sorted(in_order)


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample.importance_sample(none, none).count() == 0
