"""Reading CSV files from a folder: landed trips, station metrics, monthly trips and daily figures.

Landed files have their own headers and encodings. They are cut into records by ranges (see
``csvrecords``) and bound by header name as rows of a table of lines are (see ``landing``).
Only skipped files and distinct header names reach the driver.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tripflow.functions.csvtext import split_csv_line, split_csv_records
from tripflow.sinks.files import CSV_OPTIONS, written
from tripflow.sources import landing
from tripflow.sources.csvrecords import csv_records, folder_lines
from tripflow.sources.listing import list_files

log = logging.getLogger(__name__)

CSV_GLOB = "*.csv"


def infer_types(df: DataFrame, columns: list[str]) -> DataFrame:
    """Cast text ``columns`` to BIGINT or DOUBLE when every non-NULL value fits.

    One aggregation counts, per column, the values that do not cast; types are
    chosen on the merged rows, so files with different headers cannot
    disagree about a column's type.
    """
    misses = []
    for i, c in enumerate(columns):
        present = F.col(c).isNotNull()
        misses.append(F.count_if(present & F.col(c).try_cast("bigint").isNull()).alias(f"_long{i}"))
        misses.append(F.count_if(present & F.col(c).try_cast("double").isNull()).alias(f"_double{i}"))
    counts = df.agg(*misses).first().asDict() if columns else {}
    position = {c: i for i, c in enumerate(columns)}
    out = []
    for c in df.columns:
        i = position.get(c)
        if i is not None and counts[f"_long{i}"] == 0:
            out.append(F.col(c).try_cast("bigint").alias(c))
        elif i is not None and counts[f"_double{i}"] == 0:
            out.append(F.col(c).try_cast("double").alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def read_landed_csv(spark: SparkSession, path: str, infer: bool = False) -> tuple[DataFrame, list[tuple[str, str]]]:
    """All rows of the readable CSV files below ``path`` as columns named by header.

    Returns the rows (with ``file_path``) and the skipped files with reasons.
    Header names are lower-cased, not trimmed; a file without a column gives
    NULL there. Columns are text unless ``infer`` is set, which types the
    columns other than the trip's time and station names (see ``infer_types``).
    Raises when no file has a ``departure`` column. Many tasks share a large file.
    """
    files, records = list_files(spark, path), csv_records(folder_lines(spark, path))
    facts = written(landing.file_facts(files, records), "file-facts")
    skipped = [(r.file_path, r.reason) for r in landing.unreadable_files(files, facts).collect()]
    for file_path, reason in skipped:
        log.warning("skipping landed file %s: %s", file_path, reason)
    readable = landing.readable_facts(facts)
    names = landing.header_names(readable)
    if "departure" not in names:
        raise ValueError("no landed file has a 'departure' column")
    rows = landing.expand_extra(landing.bound_rows(records, readable), names).drop("line_no")
    if infer:
        rows = infer_types(rows, [c for c in rows.columns if c not in ("file_path", *landing.NAMED_COLUMNS)])
    return rows, skipped


METRICS_COLUMNS = ["station_name", "departure_count", "return_count"]


def metrics_file_rows(files: DataFrame) -> DataFrame:
    """Rows of whole station-metrics CSV files: file_key, arrived_at, line_no, METRICS_COLUMNS, file_problem.

    ``files`` has file_key, arrived_at and content (bytes). Such files hold one row per
    station, so each is split where it is read. Columns bind by header name, in any order;
    other columns are ignored, and a column that the header lacks is NULL. An empty count
    stays empty text, since the file does have the column. An empty file, one that isn't
    UTF-8 and one with a record wider than its header give a single row that says so in
    ``file_problem``; it is NULL in all others. Hidden and temporary objects are left out.
    """
    text = F.col("content").cast("string")
    valid = F.is_valid_utf8(text)
    records = F.transform(split_csv_records(F.regexp_replace(F.when(valid, text), "^\ufeff", "")),
                          lambda r: split_csv_line(r, empty_as_null=False))
    staged = (files.where(F.col("file_key").endswith(".csv") & ~F.col("file_key").rlike(r"(^|/)[_.]"))
              .select("file_key", "arrived_at", valid.alias("_valid"), records.alias("_records"))
              .withColumn("_header", F.get("_records", F.lit(0))))
    problem = (F.when(~F.col("_valid"), F.lit("not_utf8")).when(F.col("_header").isNull(), F.lit("empty"))
               .when(F.exists("_records", lambda r: F.size(r) > F.size("_header")), F.lit("too_many_fields")))
    rows = staged.withColumn("file_problem", problem).select(
        "file_key", "arrived_at", "_header", "file_problem",
        F.posexplode(F.when(F.col("file_problem").isNull(), F.col("_records")).otherwise(F.array(F.array(F.lit("")))))
        .alias("_at", "_fields"))
    rows = rows.where((F.col("_at") > 0) | F.col("file_problem").isNotNull())

    def named(name: str) -> Column:
        place = F.array_position("_header", F.lit(name))
        # A record that ends early has an empty value there.
        field = F.coalesce(F.get("_fields", (place - 1).cast("int")), F.lit(""))
        value = F.when(F.col("file_problem").isNull() & (place > 0), field)
        return value.alias(name)

    return rows.select("file_key", "arrived_at", (F.col("_at") + 1).cast("bigint").alias("line_no"),
                       *map(named, METRICS_COLUMNS), "file_problem")


def bucket_objects(rows: DataFrame, bucket_root: str) -> DataFrame:
    """Rows of Spark's binaryFile source as objects of a bucket: file_key, arrived_at, content."""
    spark = rows.sparkSession
    hroot = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(bucket_root)
    qualified = hroot.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hroot).toString()
    start = len(qualified.rstrip("/")) + 2
    return rows.select(F.substr(F.col("path"), F.lit(start)).alias("file_key"),
                       F.col("modificationTime").cast("timestamp_ntz").alias("arrived_at"), "content")


def read_metrics_csv(spark: SparkSession, bucket_root: str, prefix: str = "metrics/") -> DataFrame:
    """Metrics CSV files below ``bucket_root``/``prefix`` as rows of file versions (see metrics_file_rows).

    ``file_key`` is the path below the bucket root, ``arrived_at`` the file's modification time.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", CSV_GLOB)
             .option("recursiveFileLookup", "true").load(f"{bucket_root.rstrip('/')}/{prefix}"))
    return metrics_file_rows(bucket_objects(files, bucket_root))


def read_month_files(spark: SparkSession, path: str) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Flat ``YYYY-MM.csv`` trip files below ``path``, with ``period`` taken from the file name.

    Other files are left out. Also returns the files that can't be read, as read_landed_csv does.
    """
    rows, skipped = read_landed_csv(spark, path)
    period = F.regexp_extract("file_path", landing.MONTH_FILE, 1)
    return rows.withColumn("period", period).where(F.col("period") != ""), skipped


def read_day_figures_csv(spark: SparkSession, path: str) -> DataFrame:
    """The daily figures file the BI workbook reads: a header CSV with a date and four reals."""
    from tripflow.operators.workbook import DAY_FIGURES_DDL

    return spark.read.schema(DAY_FIGURES_DDL).options(**CSV_OPTIONS, multiLine="true").csv(path)
