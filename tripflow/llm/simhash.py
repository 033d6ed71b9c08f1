"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; near copies differ in few of them. Fingerprints that agree in
enough blocks of bits meet as candidates. A table of their distances to many fixed
reference fingerprints (pivots) discards most candidates: by the triangle inequality, the
distances of two fingerprints to a pivot can't differ by more than the fingerprints do.
What is left is compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.columns import all_columns, free_name
from tripflow.llm.components import connected_components
from tripflow.sinks.files import written
from tripflow.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
PIVOTS = 16
# Shingles whose hashes are held at once while a text's bits are counted.
PIECE = 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text: each bit is set if most shingles' hashes have it set.

    Words are what lies between spaces, tabs and line breaks; A to Z count as a to z.
    A text shorter than a shingle is one shingle; a text without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, PIECE):
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), HASH_SEED)
             for i in range(at, min(n, at + PIECE))), dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed 64-bit number."""
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.array([simhash(t.as_py(), shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return F.arrow_udf(of, "long")(F.col(text))


def block_count(prints: int, max_bits: int = MAX_BITS) -> int:
    """The number of blocks that leaves the least work for so many fingerprints.

    More blocks mean more rows for each fingerprint, but fewer that meet by chance. The
    pairs found are the same.
    """
    def work(blocks: int) -> float:
        return comb(blocks, max_bits) * (1 + prints / 2 ** (64 * (blocks - max_bits) / blocks))

    return min(range(max_bits + 2, max_bits + 12), key=work)


def near_fingerprints(prints: DataFrame, max_bits: int, blocks: int, pivots: int = PIVOTS) -> DataFrame:
    """Pairs of distinct fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` has distinct fingerprints and a node id each: fingerprint, node. Bits are cut
    into ``blocks`` blocks. ``max_bits`` differences touch that many blocks at most, so a
    near pair agrees in all others and meets under at least one choice of them.
    """
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
             for chosen in combinations(range(blocks), blocks - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    places = F.array(*(F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                       for i, m in enumerate(signed)))
    # Pivots are hashes of 0, 1, 2 ...: about 32 bits away from each other and from any text.
    table = [F.bit_count(F.col("fingerprint").bitwiseXOR(F.xxhash64(F.lit(i)))).cast("byte").alias(f"pivot_{i}")
             for i in range(pivots)]
    keyed = prints.select("node", "fingerprint", *table, F.explode(places).alias("place")).select(
        "node", "fingerprint", *(f"pivot_{i}" for i in range(pivots)), "place.choice", "place.bits")
    a, b = keyed.alias("a"), keyed.alias("b")
    near = F.lit(True)
    for i in range(pivots):
        near &= F.abs(F.col(f"a.pivot_{i}") - F.col(f"b.pivot_{i}")) <= max_bits
    same_place = (F.col("a.choice") == F.col("b.choice")) & (F.col("a.bits") == F.col("b.bits"))
    differing = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint")))
    return (
        a.join(b, same_place & (F.col("a.node") < F.col("b.node")) & near & (differing <= max_bits))
        .select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    )


def near_copies(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Each document's fingerprint and group: doc_id, fingerprint, component_id, text_hash.

    The fingerprint is 16 hexadecimal digits. A group is everything that can be reached over
    pairs of fingerprints at most ``max_bits`` apart; component_id is its smallest doc_id.
    Documents with one fingerprint are a single node of the search, whatever their number.
    ``documents`` needs doc_id and text. Texts without words (null too) have fingerprint 0 and
    are linked like any other. No rows give no rows.
    """
    prints = written(documents.select("doc_id", F.xxhash64("text").alias("text_hash"),
                                      fingerprint("text", shingle_words).alias("fingerprint")), "fingerprints")
    nodes = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
    groups = connected_components(near_fingerprints(nodes, max_bits, block_count(nodes.count(), max_bits)))
    nodes = nodes.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(nodes, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "text_hash")


def without_near_copies(documents: DataFrame, **options) -> DataFrame:
    """One document of each group, that with the smallest doc_id, with all its columns.

    Documents are told apart by doc_id and text together, so that one whose doc_id also occurs
    with another text isn't lost with it.
    """
    copy = free_name(documents, "copy")
    dropped = near_copies(documents, **options).filter("doc_id <> component_id").select(
        F.struct("doc_id", "text_hash").alias(copy)).distinct()
    same = (F.col("doc_id") == F.col(f"{copy}.doc_id")) & (F.xxhash64("text") == F.col(f"{copy}.text_hash"))
    return documents.join(dropped, same, "left_anti").select(*all_columns(documents))


def find_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_copies(read_table(spark, root, "documents", ["doc_id", "text"])).drop("text_hash")
