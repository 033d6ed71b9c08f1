"""Nearest neighbours by inner product, with vantage-point trees.

Vectors are dealt to shards, each with a tree of its own. A tree node takes one vector as its
vantage point and parts the others by their distance to it. By the triangle inequality, the far
part holds nothing closer than the gap between the query and the border. It is left out if
``slack`` times that gap exceeds the distance of the worst neighbour so far: with a slack of one
the search is exact, with more it looks at fewer vectors.

The largest inner product is the smallest distance once every vector has one more component
that brings it to the length of the longest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripflow.sinks.files import written
from tripflow.sources.tables import read_table

NEIGHBOURS = 20
SLACK = 5.0
SHARD_VECTORS = 8192
LEAF_VECTORS = 256
# Queries that are searched at once; they are sent to every task.
BLOCK_QUERIES = 8192
QUERY_EVERY = 20
# Inner products that differ by less are compared in full.
ROUNDING = 1e-9


class Tree:
    """Vectors in the order of a balanced tree, and the border of each node at its first place.

    The node from ``low`` to ``high`` has its vantage point at ``low``, the near half up to the
    middle and the far half after it.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        lengths = (vectors ** 2).sum(1)
        self.longest = lengths.max()
        self.order, self.border = np.arange(len(vectors)), np.zeros(len(vectors))
        lifted = np.hstack([vectors, np.sqrt(self.longest - lengths)[:, None]])
        waiting = [(0, len(vectors))]
        while waiting:
            low, high = waiting.pop()
            if high - low <= LEAF_VECTORS:
                continue
            rest, middle = self.order[low + 1:high], (low + 1 + high) // 2
            distance = np.sqrt(((lifted[rest] - lifted[self.order[low]]) ** 2).sum(1))
            nearest = np.argpartition(distance, middle - low - 1)
            self.border[low] = distance[nearest[middle - low - 1]]
            self.order[low + 1:high] = rest[nearest]
            waiting += [(low + 1, middle), (middle, high)]
        self.vectors = vectors[self.order]

    def search(self, queries: np.ndarray, k: int, slack: float) -> tuple[np.ndarray, np.ndarray]:
        """Each query's k best vectors, best first, and their inner products; -inf where there are fewer.

        Of equally good vectors, those given first count as better.
        """
        self.queries, self.k, self.slack = queries, k, slack
        self.lengths = (queries ** 2).sum(1) + self.longest
        self.best = np.full((len(queries), k), -np.inf)
        self.which = np.zeros((len(queries), k), dtype=np.int64)
        self.visit(0, len(self.vectors), np.arange(len(queries)))
        return self.which, self.best

    def visit(self, low: int, high: int, asking: np.ndarray) -> None:
        if not len(asking):
            return
        if high - low <= LEAF_VECTORS:
            self.compare(low, high, asking)
            return
        self.compare(low, low + 1, asking)
        middle = (low + 1 + high) // 2
        inner = self.queries[asking] @ self.vectors[low]
        gap = np.sqrt(np.maximum(self.lengths[asking] - 2 * inner, 0)) - self.border[low]
        parts = (low + 1, middle), (middle, high)
        for near, side in ((gap < 0, 0), (gap >= 0, 1)):
            self.visit(*parts[side], asking[near])
        for near, side in ((gap < 0, 1), (gap >= 0, 0)):
            rest = asking[near]
            reach = np.sqrt(np.maximum(self.lengths[rest] - 2 * self.best[rest, -1], 0))
            self.visit(*parts[side], rest[self.slack * np.abs(gap[near]) <= reach + ROUNDING])

    def compare(self, low: int, high: int, asking: np.ndarray) -> None:
        """Lets vectors that are good enough take their places among the best."""
        inner = self.queries[asking] @ self.vectors[low:high].T
        limit = self.best[asking, -1]
        if high - low > self.k:
            limit = np.maximum(limit, np.partition(inner, -self.k, axis=1)[:, -self.k])
        row, column = np.nonzero(inner >= limit[:, None] - ROUNDING)
        if not len(row):
            return
        rows, first, size = np.unique(row, return_index=True, return_counts=True)
        place = np.repeat(np.arange(len(rows)), size), np.arange(len(row)) - np.repeat(first, size)
        score, which = np.full((len(rows), size.max()), -np.inf), np.zeros((len(rows), size.max()), dtype=np.int64)
        # Summed in one order, so that equal vectors have equal products.
        score[place] = np.einsum("ij,ij->i", self.queries[asking[row]], self.vectors[low + column])
        which[place] = self.order[low + column]
        score = np.hstack([self.best[asking[rows]], score])
        which = np.hstack([self.which[asking[rows]], which])
        order = np.lexsort((which, -score), axis=1)[:, :self.k]
        self.best[asking[rows]] = np.take_along_axis(score, order, 1)
        self.which[asking[rows]] = np.take_along_axis(which, order, 1)


def _search_shards(asked: pa.Table, k: int, slack: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Searches shards for queries (key, vector) with as many components."""
    keys = asked["key"].combine_chunks()
    by_length: dict[int, tuple[pa.Array, np.ndarray]] = {}
    lengths = np.array([len(v) for v in asked["vector"]], dtype=np.int64)
    for length in np.unique(lengths):
        at = pa.array(np.flatnonzero(lengths == length))
        by_length[int(length)] = keys.take(at), np.array(asked["vector"].take(at).to_pylist(), dtype=float)

    def search(shards: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in shards:
            for length, members in zip(batch.column("length").to_pylist(), batch.column("members")):
                if length not in by_length:
                    continue
                own, queries = by_length[length]
                vectors = members.values.field("vector").flatten().to_numpy().reshape(-1, length)
                which, best = Tree(vectors).search(queries, k, slack)
                query, place = np.nonzero(best > -np.inf)
                yield pa.RecordBatch.from_arrays(
                    [own.take(pa.array(query)), members.values.field("ids").take(pa.array(which[query, place])),
                     pa.array(best[query, place])], ["key", "ids", "score"])

    return search


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """vec_id and vector of the rows whose vector has a direction: not null or zero, all components finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    some = F.exists(vector, lambda x: x != 0)
    return vectors.where(F.coalesce(finite & some, F.lit(False))).select(
        "vec_id", F.transform(vector, lambda x: x.cast("double")).alias("vector"))


def neighbours(vectors: DataFrame, asking: Column, k: int = NEIGHBOURS, slack: float = SLACK) -> DataFrame:
    """The k nearest of all other rows for each row that is ``asking``: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding. Rows with a vector that is null, zero or not finite take
    no part, nor do vectors with another number of components than the query. A row doesn't find
    itself, but does find others with an equal vector. Equal scores are in order of vec_id. Rows
    that repeat a vec_id count once. No rows give no rows.
    """
    rows = usable(vectors).dropDuplicates(["vec_id"])
    rows = written(rows.withColumn("key", F.sha2(F.array_join("vector", ","), 256)), "vectors")
    # Of rows with one vector, no query can find more than the first k + 1, one of which may be itself.
    first = F.row_number().over(Window.partitionBy("key").orderBy("vec_id"))
    groups = rows.withColumn("first", first).where(F.col("first") <= k + 1).groupBy("key").agg(
        F.first("vector").alias("vector"), F.array_sort(F.collect_list("vec_id")).alias("ids"))
    groups = written(groups, "distinct-vectors")
    shard = F.pmod(F.xxhash64("key"), F.lit(groups.count() // SHARD_VECTORS + 1))
    members = F.array_sort(F.collect_list(F.struct("ids", "vector"))).alias("members")
    shards = written(groups.groupBy(F.size("vector").alias("length"), shard.alias("shard")).agg(members), "shards")

    queries = rows.where(asking).select("vec_id", "key")
    distinct = written(queries.select("key").distinct().join(groups, "key").select("key", "vector"), "queries")
    blocks, found = distinct.count() // BLOCK_QUERIES + 1, None
    for block in range(blocks):
        mine = F.pmod(F.xxhash64(F.lit(1), "key"), F.lit(blocks)) == block
        asked = distinct.where(mine).toArrow()  # about BLOCK_QUERIES rows
        # One more, as a query also finds itself.
        best = shards.mapInArrow(_search_shards(asked, k + 1, slack), "key string, ids array<long>, score double")
        found = best if found is None else found.unionByName(best)

    near = found.select("key", "score", F.explode("ids").alias("vec_id"))
    place = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("score"), "vec_id"))
    near = near.withColumn("place", place).where(F.col("place") <= k + 1).groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("near"))
    others = F.slice(F.filter("near", lambda n: n["vec_id"] != F.col("query_id")), 1, k)
    return (
        queries.withColumnRenamed("vec_id", "query_id").join(near, "key").select("query_id", F.posexplode(others))
        .select("query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score")
    )


def find_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The nearest neighbours of every vector whose id can be divided by QUERY_EVERY, among all."""
    vectors = read_table(spark, root, "embeddings", ["vec_id", "embedding"])
    return neighbours(vectors, F.col("vec_id") % QUERY_EVERY == 0)
