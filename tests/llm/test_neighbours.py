"""Nearest neighbours of small made-up vectors against all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripflow.llm import neighbours as nn


def plain(rows, k):
    good = {i: v for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    found = set()
    for q, v in good.items():
        if q % 5 == 0:
            scores = sorted((-float(np.einsum("i,i->", np.array(v), np.array(x))), i)
                            for i, x in good.items() if i != q and len(x) == len(v))
            found |= {(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)}
    return found


@pytest.fixture
def rows():
    """Odd vectors, many equal ones, ties between different ones, and some of another length."""
    rng = random.Random(4)
    rows = [(0, None), (1, []), (2, [0.0] * 4), (3, [float("nan"), 1.0, 1.0, 1.0]), (4, [None, 1.0, 1.0, 1.0]), (5, [float("inf")] * 4),
            (10, [1.0, 2.0]), (11, [2.0, 1.0]), (15, [0.5])]
    rows += [(i, [1.0, 0.0, 0.0, 0.5]) for i in range(20, 60)]
    return rows + [(i, [float(rng.randrange(-3, 4)) for _ in range(4)]) for i in range(60, 460)]


def test_a_slack_of_one_is_exact(spark, monkeypatch, rows):
    for name, value in [("SHARD_VECTORS", 100), ("LEAF_VECTORS", 8), ("BLOCK_QUERIES", 30)]:
        monkeypatch.setattr(nn, name, value)
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("key", F.lit(1))
    found = [tuple(r) for r in nn.neighbours(vectors, F.col("vec_id") % 5 == 0, 6, slack=1.0).collect()]
    assert len(found) == len(set(found)) and set(found) == plain(rows, 6)


def test_recall_with_the_usual_slack():
    """Vectors without any structure are the hardest case."""
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(8000, 64))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    which, _ = nn.Tree(vectors).search(vectors[:100], 21, nn.SLACK)
    best = np.argsort(-(vectors[:100] @ vectors.T), axis=1)[:, :21]
    assert np.mean([len(set(a) & set(b)) / 21 for a, b in zip(which, best)]) >= 0.95


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nn.neighbours(none, F.col("vec_id") % 5 == 0).count() == 0
