"""Exact deduplication: documents whose texts are equal but for the case of A to Z."""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.columns import all_columns, free_name
from tripflow.sources.tables import read_table


def _lower(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pc.ascii_lower(texts)


def folded(text: str) -> Column:
    """The text with A to Z in lower case and nothing else changed; null counts as empty."""
    return F.coalesce(F.arrow_udf(_lower, "string")(F.col(text)), F.lit(""))


def equal_texts(documents: DataFrame, keep: str = "smallest", also: tuple[Column, ...] = ()) -> DataFrame:
    """Each document's group of equal texts and whether it is the one that stays.

    Texts are grouped by a 128-bit hash and, within a hash, by their bytes, so that a
    collision can't merge two texts. Copies are counted where they are read: however many
    there are, each task passes on one row per text. ``keep`` is "smallest" or "largest",
    the doc_id that stays.

    ``documents`` needs doc_id and text. The result has doc_id, keep_id, group_size, kept and
    text_sha256 (of the folded text). Null and empty texts are equal. Every row counts
    towards its group; rows that repeat the kept doc_id all count as kept, and null is kept only
    where a text has no other id. Columns in ``also`` are added. No rows give no rows.
    """
    chosen = {"smallest": F.min, "largest": F.max}[keep]
    texts = documents.select("doc_id", folded("text").alias("folded"), *also).withColumn("hash", F.unhex(F.md5("folded")))
    groups = (
        texts.groupBy("hash", "folded").agg(chosen("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("hash", F.sha2("folded", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    added = [name for name in texts.columns if name not in ("doc_id", "folded", "hash")]
    # Two texts under one hash are two groups; the longer digest says which one a document is in.
    return (
        texts.select("doc_id", "hash", F.sha2("folded", 256).alias("text_sha256"), *added)
        .join(groups, ["hash", "text_sha256"])
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256", *added)
    )


def without_copies(documents: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row for each text, with all its columns: that with the ``keep`` doc_id.

    Rows are told apart by doc_id and text together, so a unique text stays even if its doc_id
    occurs with other texts. Of rows that agree in both, one stays.
    """
    low, high = (free_name(documents, name) for name in ("low", "high"))
    text = F.coalesce(F.translate("text", ascii_uppercase, ascii_lowercase), F.lit(""))
    row = F.xxhash64("doc_id", text).alias(low), F.xxhash64(F.lit(1), "doc_id", text).alias(high)
    dropped = equal_texts(documents, keep, row).filter(~F.col("kept")).select(low, high)
    columns = all_columns(documents)
    left = documents.select(*columns, *row).join(dropped, [low, high], "left_anti")
    if documents.groupBy(*row).count().where("count > 1").isEmpty():
        return left.select(*columns)
    # Rows that repeat lie together after the join.
    return left.groupBy(low, high).agg(F.first(F.struct(*columns)).alias(low + "row")).select(f"{low}row.*")


def find_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal texts among all documents; the latest document of each stays."""
    return equal_texts(read_table(spark, root, "documents", ["doc_id", "text"]), keep="largest")
