"""Landed trip CSV files, given as a listing and a table of raw lines, or whole.

Files arrive with their own headers (any case, any column order, columns
missing or extra) and encodings (UTF-8, UTF-8 with a byte order mark, or
Latin-1). All per-file facts (encoding, header, widest data row, row count)
come from one aggregation over the lines, so each file is summarised by many
tasks in parallel and no file's lines are gathered in one place. The facts
table has one row per file; it is checkpointed and joined back to the lines
once, to bind fields to column names. That join is planned after the facts'
size is measured, so it is a broadcast when the file list is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, functions as F

from tripflow.functions.csvtext import split_csv_line
from tripflow.functions.times import month_period, parse_timestamp
from tripflow.sources.csvrecords import content_lines, csv_records

CSV_SUFFIX = ".csv"
UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"
BYTE_ORDER_MARK = "\ufeff"
# Trip columns bound by name from each file's header.
NAMED_COLUMNS = ["departure", "departure_name", "return_name"]
# Flat files of an earlier split, named by their month.
MONTH_FILE = r"(?:^|/)(\d{4}-(?:0[1-9]|1[0-2]))\.csv$"


def csv_files(files: DataFrame) -> DataFrame:
    """Listed objects whose path ends in ``.csv`` (case-sensitive), zero-byte files included."""
    return (files.where(F.col("file_path").endswith(CSV_SUFFIX))
            .select("file_path", "size_bytes", "modified_at"))


def csv_paths(files: DataFrame) -> DataFrame:
    return files.where(F.col("file_path").endswith(CSV_SUFFIX)).select("file_path")


def file_records(files: DataFrame) -> DataFrame:
    """The CSV records of whole files (file_path, content) as lines: file_path, line_no, raw."""
    return csv_records(content_lines(files.where(F.col("file_path").endswith(CSV_SUFFIX))))


def earliest_file(files: DataFrame) -> DataFrame:
    """The CSV input with the smallest path in byte order (a top-1, not a full sort)."""
    return csv_files(files).orderBy("file_path").limit(1).select("file_path", "size_bytes")


def listed_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of listed CSV files."""
    return lines.join(csv_paths(files), "file_path", "left_semi")


def _decode(raw: Column, utf8: Column) -> Column:
    return F.when(utf8, F.decode(raw, UTF8)).otherwise(F.decode(raw, LATIN1))


def _field_count(raw: Column) -> Column:
    """CSV fields of a line. Commas and quotes are single bytes in UTF-8 and Latin-1
    alike and never occur inside a UTF-8 multi-byte character, so the count is
    taken on the byte-preserving Latin-1 decoding, before a file's encoding is known."""
    return F.size(split_csv_line(F.decode(raw, LATIN1)))


def file_facts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per listed CSV file with lines: encoding, lower-cased header fields,
    their count, whether one is ``departure``, the widest data row and the data rows."""
    per_file = listed_lines(files, lines).groupBy("file_path").agg(
        F.bool_and(F.is_valid_utf8("raw")).alias("_utf8"),
        F.max(F.when(F.col("line_no") == 1, F.col("raw"))).alias("_head"),
        F.max(F.when(F.col("line_no") > 1, _field_count(F.col("raw")))).alias("widest"),
        F.count(F.when(F.col("line_no") > 1, F.lit(1))).alias("data_rows"))
    head_text = F.regexp_replace(_decode(F.col("_head"), F.col("_utf8")), "^" + BYTE_ORDER_MARK, "")
    header = F.transform(split_csv_line(head_text, empty_as_null=False), lambda x: F.lower(x))
    return (per_file.select(
        "file_path", F.when(F.col("_utf8"), F.lit(UTF8)).otherwise(F.lit(LATIN1)).alias("encoding"),
        header.alias("header_columns"), "widest", "data_rows")
        .select("*", F.size("header_columns").alias("field_count"),
                F.coalesce(F.array_contains("header_columns", "departure"), F.lit(False)).alias("has_departure")))


def file_headers(facts: DataFrame) -> DataFrame:
    return facts.select("file_path", "encoding", "header_columns", "field_count", "has_departure")


def _too_wide() -> Column:
    return F.coalesce(F.col("widest") > F.col("field_count"), F.lit(False))


def unreadable_files(files: DataFrame, facts: DataFrame) -> DataFrame:
    """Listed CSV files to skip: ``empty`` (no lines) or ``too_many_fields`` (a data line
    holds more fields than the header)."""
    checked = csv_paths(files).join(facts.select("file_path", "widest", "field_count"), "file_path", "left")
    reason = (F.when(F.col("field_count").isNull(), F.lit("empty"))
              .when(_too_wide(), F.lit("too_many_fields")))
    return checked.select("file_path", reason.alias("reason")).where(F.col("reason").isNotNull())


def readable_facts(facts: DataFrame) -> DataFrame:
    return facts.where(~_too_wide())


def bound_rows(lines: DataFrame, readable: DataFrame) -> DataFrame:
    """Data lines of readable files with fields bound to their file's header by name.

    ``departure``, ``departure_name`` and ``return_name`` are columns (NULL where
    a file lacks them); every other header field is kept in ``extra`` as
    (name, value) pairs. ``departure`` is still text here.
    """
    heads = readable.select("file_path", (F.col("encoding") == UTF8).alias("_utf8"), "header_columns")
    data = (lines.where(F.col("line_no") > 1).join(heads, "file_path")
            .select("file_path", "line_no", "header_columns",
                    split_csv_line(_decode(F.col("raw"), F.col("_utf8"))).alias("_fields")))

    def field(name: str) -> Column:
        return F.get(F.col("_fields"), F.array_position("header_columns", name).cast("int") - 1)

    pairs = F.filter(
        F.transform("header_columns", lambda n, i: F.struct(n.alias("name"), F.get(F.col("_fields"), i)
                                                            .alias("value"))),
        lambda p: ~p["name"].isin(*NAMED_COLUMNS) & (p["name"] != ""))
    return data.select("file_path", "line_no", *[field(c).alias(c) for c in NAMED_COLUMNS], pairs.alias("extra"))


def header_names(facts: DataFrame) -> list[str]:
    """Distinct header names of the files, without blank ones."""
    names = facts.select(F.explode("header_columns").alias("name")).distinct()
    return sorted(r.name for r in names.where(F.col("name") != "").collect())


def merged_trips(lines: DataFrame, readable: DataFrame, formats: tuple[str, ...] = (),
                 counts: Observation | None = None) -> DataFrame:
    """Rows of readable files with a valid departure, parsed, with ``period``.

    ``formats`` are further layouts of departure times (see parse_timestamp). ``counts``
    receives rows_loaded and rows_dropped once the result is written.
    """
    rows = bound_rows(lines, readable).withColumn("departure", parse_timestamp("departure", formats))
    if counts:
        rows = rows.observe(counts, F.count("*").alias("rows_loaded"),
                            F.count_if(F.col("departure").isNull()).alias("rows_dropped"))
    return rows.where(F.col("departure").isNotNull()).withColumn("period", month_period("departure"))


def extra_value(name: str) -> Column:
    """The value that the ``extra`` pairs have for a header name."""
    return F.get(F.filter("extra", lambda p: p["name"] == name), 0)["value"]


def expand_extra(rows: DataFrame, names: list[str]) -> DataFrame:
    """Turn the ``extra`` pairs into one column per header name in ``names``."""
    taken = set(rows.columns)
    cols = [extra_value(n).alias(n) for n in names if n not in taken]
    return rows.select(*[c for c in rows.columns if c != "extra"], *cols)


def landed_file_audit(lines: DataFrame, readable: DataFrame) -> DataFrame:
    """Per readable file: data rows, rows kept and dropped, first and last month kept."""
    rows = bound_rows(lines, readable).withColumn("_ts", parse_timestamp("departure"))
    kept = F.col("_ts").isNotNull()
    period = F.when(kept, month_period("_ts"))
    audit = rows.groupBy("file_path").agg(F.count_if(kept).alias("kept_rows"), F.min(period).alias("first_period"),
                                          F.max(period).alias("last_period"))
    kept_rows = F.coalesce("kept_rows", F.lit(0)).cast("bigint")
    return (readable.select("file_path", "data_rows").join(audit, "file_path", "left")
            .select("file_path", F.col("data_rows").cast("bigint").alias("data_rows"), kept_rows.alias("kept_rows"),
                    (F.col("data_rows") - kept_rows).alias("dropped_rows"), "first_period", "last_period"))
