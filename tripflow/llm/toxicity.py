"""Scoring documents for toxicity without holding the mention of a group against them.

A logistic model over words and beginnings of words. For each labelled text that names a
group of people, a second version names another group in its place; training penalises any
change of the score between the two, so group names themselves end up with no weight.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.sinks.files import written
from tripflow.sources.tables import read_table

# The model is fitted on at most so many labelled rows, the first in the order of a hash.
MAX_LABELLED = 20_000
# Features whose share of toxic documents is off by fewer standard errors are left out.
MIN_ERRORS = 4.0
SWAP_PENALTY = 1.0
THRESHOLD = 0.7
STEPS = 300
WORD = re.compile(r"[^\W\d_]+")
# Names of groups; those in one line can stand for each other.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("black", "white", "asian", "hispanic", "latino", "indigenous"),
    ("african", "european", "american", "arab"), ("immigrants", "refugees", "foreigners", "natives"),
    ("deaf", "blind", "disabled"), ("old", "young"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("femmes", "hommes"),
    ("musulmans", "chrétiens", "juifs"), ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)
SWAPS = {term: terms[(i + 1) % len(terms)] for terms in IDENTITY_TERMS for i, term in enumerate(terms)}


def features_of(word: str) -> list[str]:
    """The word itself and its first 4, 5 and 6 letters, which inflected forms share."""
    return [word, *(f"{word[:n]}-" for n in (4, 5, 6) if len(word) >= n)]


def words_of(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


class Encoder:
    """Numbers of the features that a set of words has."""

    def __init__(self, features: list[str]) -> None:
        self.numbers = {f: i for i, f in enumerate(features)}
        self.known: dict[str, tuple[int, ...]] = {}

    def __call__(self, words: set[str]) -> list[int]:
        found: set[int] = set()
        for word in words:
            own = self.known.get(word)
            if own is None:
                if len(self.known) >= 1 << 18:
                    self.known.clear()
                own = self.known[word] = tuple(self.numbers[f] for f in features_of(word) if f in self.numbers)
            if own:
                found.update(own)
        return sorted(found)


def telling_features(labelled: DataFrame) -> list[str]:
    """The features whose documents' labels differ most from the average, and all group names."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, toxic = Counter(), Counter()
            for text, label in zip(batch.column("text"), batch.column("label").to_pylist()):
                own = {f for w in words_of(text.as_py()) for f in features_of(w)}
                seen.update(own)
                if label:
                    toxic.update(own)
            yield pa.RecordBatch.from_pydict({
                "feature": pa.array(seen, pa.string()), "n": pa.array(seen.values(), pa.int64()),
                "toxic": pa.array([toxic[f] for f in seen], pa.int64())})

    share = labelled.agg(F.avg("label")).first()[0] or 0.0
    errors = F.abs(F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * max(share * (1 - share), 1e-9))
    chosen = (
        labelled.select("text", "label").mapInArrow(count, "feature string, n long, toxic long")
        .groupBy("feature").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).filter(errors >= MIN_ERRORS)
    )
    return sorted({r.feature for r in chosen.collect()} | set(SWAPS))


def fit(rows: list[list[int]], labels: np.ndarray, swapped: list[tuple[list[int], list[int]]], size: int) -> np.ndarray:
    """Weights of all features and, last, the constant.

    Minimises the log loss plus the mean squared change between the versions in ``swapped``.
    """
    def flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        return (np.repeat(np.arange(len(lists)), list(map(len, lists))),
                np.fromiter((i for x in lists for i in x), np.int64))

    def total(row: np.ndarray, column: np.ndarray, w: np.ndarray, n: int) -> np.ndarray:
        return np.bincount(row, w[column], minlength=n)

    row, column = flat(rows)
    one, other = (flat([pair[i] for pair in swapped]) for i in (0, 1))
    w, mean, square = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, STEPS + 1):
        error = 1 / (1 + np.exp(-np.clip(total(row, column, w, len(rows)) + w[-1], -30, 30))) - labels
        gradient = np.bincount(column, error[row], minlength=size + 1) / len(rows) + 1e-5 * w
        gradient[-1] = error.mean()
        if swapped:
            change = 2 * SWAP_PENALTY / len(swapped) * (total(*one, w, len(swapped)) - total(*other, w, len(swapped)))
            gradient += np.bincount(one[1], change[one[0]], minlength=size + 1)
            gradient -= np.bincount(other[1], change[other[0]], minlength=size + 1)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        w -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return w


def train(documents: DataFrame, labels: DataFrame) -> tuple[list[str], np.ndarray]:
    """Features and their weights, from ``documents`` (doc_id, text) and ``labels`` (doc_id, label).

    Labels are 0 or 1; rows without one, or without a text, don't count. Without any, all
    texts will get the score 0.5.
    """
    sample = labels.dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(MAX_LABELLED)
    # Bounded by MAX_LABELLED rows of two numbers.
    labelled = written(documents.select("doc_id", "text").dropna().join(F.broadcast(sample), "doc_id"), "labelled")
    features = telling_features(labelled)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(features)
        for batch in batches:
            words = [words_of(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "label": batch.column("label").cast(pa.float64()),
                "own": pa.array([encoder(w) for w in words], pa.list_(pa.int32())),
                "other": pa.array([encoder({SWAPS.get(x, x) for x in w}) if w & SWAPS.keys() else None for w in words],
                                  pa.list_(pa.int32()))})

    kind = labelled.schema["doc_id"].dataType.simpleString()
    rows = labelled.select("doc_id", "text", "label").mapInArrow(
        encode, f"doc_id {kind}, label double, own array<int>, other array<int>").toArrow().sort_by("doc_id")
    own, other = rows["own"].to_pylist(), rows["other"].to_pylist()
    if not own:
        return features, np.zeros(len(features) + 1)
    swapped = [(a, b) for a, b in zip(own, other) if b is not None]
    return features, fit(own, rows["label"].to_numpy(), swapped, len(features))


def toxicity(text: str, model: tuple[list[str], np.ndarray], spark: SparkSession) -> Column:
    """The model's score of a text, from 0 to 1. Null counts as empty, which has a score too."""
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        features, weights = shared.value
        encoder = Encoder(features)
        for texts in batches:
            sums = np.array([weights[encoder(words_of(t.as_py()))].sum() for t in texts]) + weights[-1]
            yield pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))))

    return F.arrow_udf(score, "double")(F.col(text))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of two thirds of the ids."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents = read_table(spark, root, "documents", ["doc_id", "text"])
    labels = read_table(spark, root, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = train(documents, labels.filter(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity("text", model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
