"""Cutting CSV files into records, many tasks to a file.

A quoted field may hold line breaks, so whether a line begins a record depends on all lines
before it. Each line says what it does to that state: it leaves it alone, sets it or turns it
round. Such steps add up, so every range of a file is summed up on its own, a scan over the
few ranges of a file tells how each one begins, and then all its lines can be judged. Files
whose quoted fields end in the line they begin in, which are most, need none of this.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec, functions as F

from tripflow.functions.csvtext import opens_quote, stays_quoted, without_line_end
from tripflow.sinks.files import written

# Quotes, commas and line breaks are the same single bytes in UTF-8 and Latin-1, so text is
# cut as Latin-1, which keeps every byte, before a file's encoding is known.
LATIN1 = "ISO-8859-1"
BYTE_ORDER_MARK = "ï»¿"
# Lines of a file given as one value that are judged together.
RANGE_LINES = 100_000


def plain_path(encoded: Column) -> Column:
    """A file path as Spark reports it (URL-encoded) in plain form, as the file system lists it.

    ``+`` is protected first so that URL decoding keeps it.
    """
    return F.try_url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def folder_lines(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """Lines of the files below ``path``: file_path, range (of bytes), at (order within it), line.

    Spark cuts large files into ranges of ``spark.sql.files.maxPartitionBytes``. It takes a
    byte order mark away itself.
    """
    lines = (spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
             .option("lineSep", "\n").text(path))
    return lines.select(plain_path(F.col("_metadata.file_path")).alias("file_path"),
                        F.col("_metadata.file_block_start").alias("range"),
                        F.monotonically_increasing_id().alias("at"),
                        F.decode(F.col("value").cast("binary"), LATIN1).alias("line"))


def content_lines(files: DataFrame) -> DataFrame:
    """The same for files given whole, as rows of file_path and content."""
    text = F.regexp_replace(F.decode("content", LATIN1), "^" + BYTE_ORDER_MARK, "")
    lines = files.select("file_path", F.posexplode(F.split(text, "\n")).alias("at", "line"))
    return lines.select("file_path", F.floor(F.col("at") / RANGE_LINES).alias("range"),
                        F.col("at").cast("bigint").alias("at"), "line")


def _quoted_after(steps: DataFrame, order: WindowSpec) -> DataFrame:
    """Adds whether a quote is open after each row, if none (``outside``) or one (``inside``) was
    open before the first row in ``order``. ``opens`` and ``stays`` say the same for the row alone."""
    turned = F.sum((F.col("opens") & ~F.col("stays")).cast("int")).over(order) % 2 == 1
    settled = F.last(F.when(F.col("opens") == F.col("stays"), F.col("opens") != F.col("turned")), True).over(order)
    return (steps.withColumn("turned", turned).withColumn("settled", settled)
            .withColumn("outside", F.coalesce("settled", F.lit(False)) != F.col("turned"))
            .withColumn("inside", F.coalesce("settled", F.lit(True)) != F.col("turned"))
            .drop("turned", "settled"))


def _joined_lines(lines: DataFrame) -> DataFrame:
    """Records of files in which some go over several lines: file_path, range, at, line."""
    in_range = Window.partitionBy("file_path", "range").orderBy("at")
    in_file = Window.partitionBy("file_path").orderBy("range")
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    stepped = _quoted_after(lines, in_range)
    ranges = stepped.groupBy("file_path", "range").agg(F.max_by(F.struct("outside", "inside"), "at").alias("end"))
    ranges = _quoted_after(ranges.select("file_path", "range", F.col("end.outside").alias("opens"),
                                         F.col("end.inside").alias("stays")), in_file)
    entered = ranges.select("file_path", "range",
                            F.lag("outside", 1, False).over(in_file).alias("entered"))
    quoted = F.when(F.col("entered"), F.col("inside")).otherwise(F.col("outside"))
    begins = ~F.coalesce(F.lag(quoted).over(in_range), F.col("entered"))
    judged = stepped.join(entered, ["file_path", "range"]).select(
        "file_path", "range", "at", "line", begins.alias("begins"))
    begun = written(judged.select("file_path", "range", "at", "line", F.last(
        F.when(F.col("begins"), F.struct("range", "at")), True).over(in_range).alias("first")), "joined-lines")
    # Lines at the start of a range may belong to a record that an earlier range began.
    last = begun.groupBy("file_path", "range").agg(F.max("first").alias("last")).select(
        "file_path", "range", F.last("last", True).over(earlier).alias("open"))
    pieces = begun.join(last, ["file_path", "range"]).groupBy("file_path", F.coalesce("first", "open").alias("first")).agg(
        F.array_sort(F.collect_list(F.struct("range", "at", "line"))).alias("lines"))
    return pieces.select("file_path", "first.range", "first.at", F.array_join("lines.line", "\n").alias("line"))


def csv_records(lines: DataFrame) -> DataFrame:
    """Records of CSV files as bytes: file_path, line_no, raw.

    ``lines`` come from `folder_lines` or `content_lines`. The header, a file's first record, has
    the line_no 1, and all others have higher ones. Blank lines are left out. A task holds a
    range of a file at most, and one record.
    """
    stepped = written(lines.withColumns({"opens": opens_quote(F.col("line")), "stays": stays_quoted(F.col("line"))}), "lines")
    blank = F.col("line").isin("", "\r")
    files = stepped.where(~blank).groupBy("file_path").agg(
        F.bool_or("opens").alias("joined"), F.min(F.struct("range", "at")).alias("head"))
    files = written(files, "files")
    joined = files.where("joined").select("file_path")
    records = stepped.join(joined, "file_path", "left_anti").select("file_path", "range", "at", "line")
    if not joined.isEmpty():
        records = records.unionByName(_joined_lines(stepped.join(joined, "file_path", "left_semi")))
    is_head = F.struct("range", "at") == F.col("head")
    return (records.where(~blank).join(files.select("file_path", "head"), "file_path")
            .select("file_path", F.when(is_head, 1).otherwise(F.col("at") + 2).cast("bigint").alias("line_no"),
                    F.encode(without_line_end(F.col("line")), LATIN1).alias("raw")))

