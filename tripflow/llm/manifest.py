"""A Merkle manifest of a dataset: one digest for all rows, and proofs for each of them.

Rows are the leaves of a tree for each source, in order of their id; every ``FANOUT`` nodes in
a row become their digest until one is left, and the sources' trees are joined in the same way.
The tree is stored as records that lead from a digest to the digests below it, a few levels at
a time. To prove a row, one descends from the root by the digits of its rank and keeps the
children that aren't chosen; reversed, they lead from the row to the root.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tripflow.sinks.files import written
from tripflow.sources.tables import read_table

FANOUT = 3
# Levels in a record, which so leads to FANOUT ** LEVELS digests at most.
LEVELS = 6
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<before: string, after: string>>"


def digest(fields: tuple[str, ...] | list[Column]) -> Column:
    """SHA-256 of the fields in order: each its length in bytes, a colon and its value, or - for null."""
    def part(field: str | Column) -> Column:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, fields)), 256)


def joined(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def levels_above(nodes: list[str], height: int) -> list[list[str]]:
    """The nodes and the levels above them, the lowest first."""
    levels = [nodes]
    for _ in range(height):
        below = levels[-1]
        levels.append([joined(below[i:i + FANOUT]) for i in range(0, len(below), FANOUT)])
    return levels


def way_up(levels: list[list[str]], place: int) -> list[dict[str, str]]:
    """For each level, what stands before and after the node in its run, the lowest first.

    Goes down from the top by the digits of ``place`` and reverses what it has passed.
    """
    passed = []
    for level in range(len(levels) - 2, -1, -1):
        at = place // FANOUT ** level
        run = levels[level][at - at % FANOUT:at - at % FANOUT + FANOUT]
        passed.append({"before": "".join(run[:at % FANOUT]), "after": "".join(run[at % FANOUT + 1:])})
    return passed[::-1]


def ranked(rows: DataFrame, by: list[str], order: list[str]) -> DataFrame:
    """Adds ``place``, from 0, and ``n``, the number of rows, within ``by`` (nulls first).

    Rows are shared out by ranges of the order, so that a group of any size is counted by many tasks.
    """
    dealt = rows.repartitionByRange(*by, *order) if by else rows.repartitionByRange(*order)
    dealt = written(dealt.withColumn("part", F.spark_partition_id()), "ranges")
    counts = dealt.groupBy(*by, "part").agg(F.count("*").alias("rows"))
    parts = Window.partitionBy(*by)
    before = F.coalesce(F.sum("rows").over(parts.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = counts.select(*(F.col(c).alias(f"of_{c}") for c in by), F.col("part").alias("of_part"),
                           before.alias("before"), F.sum("rows").over(parts).alias("n"))
    same = F.col("part") == F.col("of_part")
    for c in by:
        same &= F.col(c).eqNullSafe(F.col(f"of_{c}"))
    within = F.row_number().over(Window.partitionBy(*by, "part").orderBy(*order)) - 1
    return dealt.withColumn("within", within).join(counts, same).select(
        *rows.columns, (F.col("before") + F.col("within")).alias("place"), "n")


def _height(n: str) -> Column:
    """Levels up to the top of a record in a tree that has ``n`` nodes at its foot."""
    steps = F.lit(LEVELS)
    for level in range(LEVELS - 1, -1, -1):
        steps = F.when(F.col(n) <= FANOUT ** level, level).otherwise(steps)
    return steps


def _top(records: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for children, heights in records:
        yield pa.array([levels_above(c, h)[-1][0] for c, h in zip(children.to_pylist(), heights.to_pylist())], pa.string())


def build(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """The tops of trees and their records from the lowest to the highest.

    ``nodes`` has tree, place, n (nodes of the tree), digest and about, which stays with the
    node. Tops have tree, place 0 and digest. A record has the digest of its top, the tree and
    its place there, its height and its members. A single node is its tree's top.
    """
    tops, records = None, []
    width = FANOUT ** LEVELS
    while tops is None or not nodes.isEmpty():
        members = F.array_sort(F.collect_list(F.struct("place", "digest", "about"))).alias("members")
        blocks = nodes.groupBy("tree", F.floor(F.col("place") / width).alias("block")).agg(
            members, F.first(_height("n")).alias("height"), F.first("n").alias("n"))
        top = F.arrow_udf(_top, "string")(F.col("members.digest"), F.col("height"))
        records.append(written(blocks.withColumn("digest", top), "records"))
        above = records[-1].select("tree", F.col("block").alias("place"), F.ceil(F.col("n") / width).alias("n"), "digest",
                                   F.lit(None).cast(nodes.schema["about"].dataType).alias("about"))
        done = above.where("n = 1").select("tree", "place", "digest")
        tops, nodes = done if tops is None else tops.unionByName(done), above.where("n > 1")
    return tops, records


def _descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From requests with their records to requests for all members."""
    for batch in batches:
        members = batch.column("members").flatten()
        digests, paths, at = members.field("digest").to_pylist(), [], 0
        for size, height, path in zip(pc.list_value_length(batch.column("members")).to_pylist(),
                                      batch.column("height").to_pylist(), batch.column("path").to_pylist()):
            levels = levels_above(digests[at:at + size], height)
            paths += [way_up(levels, i) + path for i in range(size)]
            at += size
        rows = pc.list_parent_indices(batch.column("members"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("tree").take(rows), members.field("place"), members.field("digest"), members.field("about"),
             pa.array(paths, batch.schema.field("path").type)], ["tree", "place", "digest", "about", "path"])


def paths(tops: DataFrame, records: list[DataFrame]) -> DataFrame:
    """The way to the root for every node at the foot of the trees: tree, place, digest, about, path.

    ``tops`` has tree, place, digest and path, the way on from there. Requests for nodes below
    one record go down together, and each finds the next record by its digest. Trees of few
    levels have no higher records; their requests wait for the lower ones.
    """
    about = records[0].schema["members"].dataType.elementType["about"].dataType
    schema = T.StructType().add("tree", "long").add("place", "long").add("digest", "string").add("about", about).add(
        "path", tops.schema["path"].dataType)
    key, waiting = ["tree", "place", "digest"], tops
    for number in range(len(records) - 1, -1, -1):
        level = records[number].select("tree", F.col("block").alias("place"), "digest", "members", "height")
        below = level.join(waiting, key).select("tree", "members", "height", "path").mapInArrow(_descend, schema)
        if number:
            others = waiting.join(level, key, "left_anti")
            waiting = written(below.drop("about").unionByName(others), "requests")
    return below


def manifest(documents: DataFrame, checked: Column | None = None) -> DataFrame:
    """Each document's place in the manifest, and whether it still fits in.

    ``documents`` needs the FIELDS. ``checked`` is the digest of a document as it is now (the
    same, if left out). The result has doc_id, leaf (its digest when the manifest was made),
    subroot and root (the tops of its source's tree and of all), path (the nodes beside its way
    up), proof_sha256 (their digest), folded_root (what ``checked`` and the path lead to) and
    verified. Null and repeated ids are fine: equal ids stand in order of their digests. Sources
    stand in order of their names' bytes, null first. No rows give no rows.
    """
    leaves = documents.select("source", "doc_id", digest(FIELDS).alias("leaf"),
                              (digest(FIELDS) if checked is None else checked).alias("checked"))
    leaves = ranked(leaves, ["source"], ["doc_id", "leaf", "checked"]).withColumnRenamed("n", "leaves")
    sources = written(ranked(leaves.select("source").distinct(), [], ["source"]).select(
        F.col("source").alias("name"), F.col("place").alias("tree"), F.col("n").alias("sources")), "sources")
    nodes = leaves.join(sources, F.col("source").eqNullSafe(F.col("name"))).select(
        "tree", "place", F.col("leaves").alias("n"), F.col("leaf").alias("digest"), F.struct("doc_id", "checked").alias("about"))
    subroots, records = build(nodes)
    subroots = written(subroots, "subroots")
    top, top_records = build(subroots.join(sources, "tree").select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.col("sources").alias("n"), "digest",
        F.col("tree").alias("about")))
    nothing = F.array().cast(PATH).alias("path")
    root = top.select("digest").first()
    on_from_subroots = paths(top.select("*", nothing), top_records).select(
        F.col("about").alias("tree"), F.lit(0).cast("long").alias("place"), "digest", "path")
    folded = F.aggregate("path", F.col("about.checked"), lambda node, step: F.sha2(
        F.concat(step["before"], node, step["after"]), 256))
    beside = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    proofs = paths(written(on_from_subroots, "requests"), records).join(
        subroots.select("tree", F.col("digest").alias("subroot")), "tree")
    return proofs.select(
        "about.doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(root and root[0]).alias("root"), "path",
        F.sha2(beside, 256).alias("proof_sha256"), folded.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def check_documents(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of all documents, checked against texts of which every other one lost its line breaks."""
    documents = read_table(spark, root, "documents", list(FIELDS))
    changed = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    text = F.when(changed, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    found = manifest(documents, digest([F.col(f) for f in FIELDS[:-1]] + [text]))
    return found.drop("path")
