"""Counting the tokens of each document in flat token files.

A token file holds nothing but token ids of fixed width; an end-of-document id follows
each document. Without an index, the ends must be searched for. Blocks of a file are
searched side by side; a document that began in an earlier block gets its start from a
running scan over the few facts known of each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripflow.llm.storage import open_input
from tripflow.sinks.files import written

BLOCK_TOKENS = 1 << 22


def document_ends(files: DataFrame, separator: int, token_type: str = "<u2",
                  block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Where documents end, as far as each block shows: path, block, start, end.

    ``end`` is the place of the separator. ``start`` follows the previous separator and is
    null for the first one of a block. Tokens after a file's last separator count as a
    document that ends with the file.
    """
    width = np.dtype(token_type).itemsize
    tokens = F.floor(F.col("length") / width)
    blocks = files.select("path", tokens.alias("tokens")).filter("tokens > 0").select(
        "path", "tokens", F.posexplode(F.sequence(F.lit(0), F.col("tokens") - 1, F.lit(block_tokens)))
        .alias("block", "first"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, total, block, first in zip(*(c.to_pylist() for c in batch.columns)):
                with open_input(path) as file:
                    file.seek(first * width)
                    ids = np.frombuffer(file.read(min(block_tokens, total - first) * width), dtype=token_type)
                ends = np.flatnonzero(ids == separator) + first
                if first + len(ids) == total and ids[-1] != separator:
                    ends = np.append(ends, total)
                starts = pa.array(np.append(-1, ends[:-1] + 1)[:len(ends)], mask=np.arange(len(ends)) == 0)
                yield pa.RecordBatch.from_pydict({
                    "path": pa.array([path] * len(ends), pa.string()), "block": pa.array([block] * len(ends), pa.int32()),
                    "start": starts.cast(pa.int64()), "end": pa.array(ends, pa.int64())})

    return blocks.repartition("path", "block").mapInArrow(search, "path string, block int, start long, end long")


def token_counts(files: DataFrame, separator: int, token_type: str = "<u2",
                 block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Tokens of each document, its separator not counted: path, document_no, start, n_tokens.

    ``files`` needs path and length (in bytes), such as Spark's binaryFile source lists them.
    Two separators in a row enclose a document of 0 tokens. Empty files have no documents;
    bytes that don't fill a token at a file's end don't count. No files give no rows.
    """
    ends = written(document_ends(files, separator, token_type, block_tokens), "document-ends")
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.groupBy("path", "block").agg(F.count("*").alias("n"), F.max("end").alias("last")).select(
        "path", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.max("last").over(earlier) + 1, F.lit(0)).alias("carried"))
    within = Window.partitionBy("path", "block").orderBy("end")
    start = F.coalesce("start", "carried")
    return ends.withColumn("place", F.row_number().over(within)).join(carried, ["path", "block"]).select(
        "path", (F.col("before") + F.col("place") - 1).alias("document_no"), start.alias("start"),
        (F.col("end") - start).alias("n_tokens"))
