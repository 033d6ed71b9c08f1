"""Drawing the documents that are most like a target text, by importance.

Runs of one to three words fall into hashed buckets. A bucket's gain says how much more often
its runs occur in the target than in the documents, and a document's weight is the sum of its
runs' gains. With a random number of the Gumbel distribution added, the highest scores are a
draw without repeats by those weights. Ranks come from a parallel sort by regular sampling:
runs are sorted where they lie, regular samples of them give the limits between segments, each
segment is merged by one task, and the sizes of those before it tell its ranks.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripflow.sinks.files import written
from tripflow.sources.tables import read_table

BUCKETS = 10_000
LONGEST_RUN = 3
SCALE = 1000
PERCENT = 5
MIN_WORDS = 20
SEED = 42
# Rows that one task merges, about, and samples that the driver sorts, at most.
SEGMENT_ROWS = 500_000
MAX_SAMPLES = 100_000
# Words are letters, digits and whatever isn't ASCII; other bytes end them.
SPACED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))
# Words whose runs are hashed at once.
PIECE = 1 << 18


def bucket_counts(text: str | None) -> tuple[int, np.ndarray]:
    """Number of words, and how many runs fall into each bucket. A to Z count as a to z."""
    words = (text or "").encode().lower().translate(SPACED).split()
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for at in range(0, len(words), PIECE):
        # A run belongs to the piece that it begins in; its hash goes on from that of its beginning.
        later = [b" " + w for w in words[at:at + PIECE + LONGEST_RUN - 1]]
        runs = [list(map(crc32, words[at:at + PIECE]))]
        for n in range(1, LONGEST_RUN):
            runs.append(list(map(crc32, later[n:], runs[-1])))
        counts += np.bincount(np.concatenate([np.array(r, dtype=np.int64) for r in runs]) % BUCKETS, minlength=BUCKETS)
    return len(words), counts


def bucket_totals(texts: DataFrame) -> np.ndarray:
    """Runs in each bucket over all texts; every task passes on one row per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch.column("text"):
                total += bucket_counts(text.as_py())[1]
        yield pa.RecordBatch.from_pydict({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    sums = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(BUCKETS, dtype=np.int64)
    for row in sums.collect():  # at most BUCKETS rows
        total[row.bucket] = row.n
    return total


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much more often a bucket occurs in the target, one added to each count."""
    s_all, t_all = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([floor(SCALE * log((t + 1.0) * s_all / ((s + 1.0) * t_all)))
                     for s, t in zip(source.tolist(), target.tolist())], dtype=np.int64)


def weighed(documents: DataFrame, gain: np.ndarray) -> DataFrame:
    """Each document's n_words, n_features (runs) and weight."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text"):
                words, counts = bucket_counts(text.as_py())
                found.append((words, int(counts.sum()), int(counts @ gain)))
            numbers = np.array(found, dtype=np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, numbers.T)],
                                             ["doc_id", "n_words", "n_features", "weight"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")


def luck(key: str, seed: int = SEED) -> Column:
    """Thousandths of a number of the Gumbel distribution, always the same for a key."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    share = (F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-SCALE * F.log(-F.log(share)))


def ranked(rows: DataFrame, order: list[str], segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Adds ``rank``, from 1, in ascending ``order`` (numbers, nulls first); see above for the method.

    Rows that are equal in all of ``order`` are in one segment.
    """
    key = F.struct(*order)
    runs = written(rows.sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "runs")
    n = runs.count()
    segments = n // segment_rows + 1
    every = max(1, n // min(MAX_SAMPLES, 100 * segments))
    # The number counts rows within each run.
    samples = sorted(runs.where(F.col("at").bitwiseAND(F.lit((1 << 33) - 1)) % every == 0).select(key.alias("key")).toArrow()[
        "key"].to_pylist(), key=lambda k: [(v is not None, v or 0) for v in k.values()]) if segments > 1 else []
    limits = [tuple(samples[i * len(samples) // segments].values()) for i in range(1, segments)] if samples else []
    segment = F.arrow_udf(_segments(limits), "int")(*order) if limits else F.lit(0)
    dealt = runs.drop("at").withColumn("segment", segment)
    sizes = written(dealt.groupBy("segment").agg(F.count("*").alias("size")), "segment-sizes")
    before = F.coalesce(F.sum("size").over(Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    merged = F.row_number().over(Window.partitionBy("segment").orderBy(*order))
    return dealt.withColumn("merged", merged).join(sizes.select("segment", before.alias("before")), "segment").select(
        *rows.columns, (F.col("before") + F.col("merged")).alias("rank"))


def _segments(limits: list[tuple]) -> Callable[[Iterator[tuple[pa.Array, ...]]], Iterator[pa.Array]]:
    """The number of limits that aren't above a row."""
    known = [tuple((v is not None, v or 0) for v in limit) for limit in limits]

    def of(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            rows = zip(*(c.to_pylist() for c in columns))
            yield pa.array([bisect_right(known, tuple((v is not None, v or 0) for v in row)) for row in rows], pa.int32())

    return of


def importance_sample(documents: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
                      seed: int = SEED, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Each document's n_features, weight, score and, if it is drawn, rank.

    ``documents`` needs doc_id (a whole number) and text, ``target`` text. Of the documents with
    at least ``min_words`` words, ``percent`` in a hundred are drawn, those with the highest
    scores; of equal scores the smaller doc_id comes first, null before all. Null texts have no
    words. Rows that repeat a doc_id each count. No rows give no rows.
    """
    gain = gains(bucket_totals(documents), bucket_totals(target))
    scored = written(weighed(documents, gain).withColumn("score", F.col("weight") + luck("doc_id", seed)), "scores")
    able = F.col("n_words") >= min_words
    drawn = scored.where(able).count() * percent // 100
    order = scored.where(able).withColumn("below", -F.col("score"))
    best = ranked(order, ["below", "doc_id"], segment_rows).select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).cast("long").alias("rank"))
    return best.unionByName(scored.where(~able).select(
        "doc_id", "n_features", "weight", "score", F.lit(None).cast("long").alias("rank")))


def draw_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """A draw from all documents towards the text of the benchmark."""
    return importance_sample(read_table(spark, root, "documents", ["doc_id", "text"]), read_table(spark, root, "benchmark", ["text"]))
