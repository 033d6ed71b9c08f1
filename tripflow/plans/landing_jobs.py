"""Landed trip CSV files: listing, headers, unreadable files, merge and split by month."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F

from tripflow.functions.counts import decimal_number
from tripflow.functions.times import parse_timestamp
from tripflow.operators import stations, stats
from tripflow.plans.stats_jobs import export_stats
from tripflow.plans.trip_jobs import DAILY_SCHEMA, split_by_month, write_metrics_csv
from tripflow.session import apply_job_settings, work_dir
from tripflow.sinks.files import (
    ensure_apart, read_by_month, read_single_csv, working_tables, write_by_month, write_single_csv, written,
)
from tripflow.sources import landing
from tripflow.sources.csvfiles import read_landed_csv
from tripflow.sources.tables import read_table

log = logging.getLogger(__name__)

MERGED_SCHEMA = ("file_path STRING, line_no BIGINT, departure TIMESTAMP_NTZ, departure_name STRING, "
                 "return_name STRING, period STRING")
# Departure times as spreadsheets save them.
SPREADSHEET_TIMES = ("dd/MM/yyyy HH:mm", "dd.MM.yyyy HH:mm:ss")


def _files(spark: SparkSession, root: str) -> DataFrame:
    apply_job_settings(spark)
    return read_table(spark, root, "landing_files")


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_lines")


def list_landed_csv_files(spark: SparkSession, root: str) -> DataFrame:
    return landing.csv_files(_files(spark, root))


def earliest_landed_file(spark: SparkSession, root: str) -> DataFrame:
    return landing.earliest_file(_files(spark, root))


def _facts(spark: SparkSession, root: str) -> DataFrame:
    return landing.file_facts(_files(spark, root), _lines(spark, root))


def landed_file_headers(spark: SparkSession, root: str) -> DataFrame:
    return landing.file_headers(_facts(spark, root))


def unreadable_landed_files(spark: SparkSession, root: str) -> DataFrame:
    return landing.unreadable_files(_files(spark, root), _facts(spark, root))


def landed_file_audit(spark: SparkSession, root: str) -> DataFrame:
    # The per-file facts are read twice (to bind rows and to list files): keep them once.
    readable = landing.readable_facts(_facts(spark, root).checkpoint())
    return landing.landed_file_audit(_lines(spark, root), readable)


def landed_trips(files: DataFrame, lines: DataFrame, formats: tuple[str, ...] = ()) -> tuple[
        DataFrame, list[str], list[tuple[str, str]], Observation]:
    """Trips of landed files with a valid departure, merged by header name.

    Also returns the distinct header names, the skipped files with their reasons, which are
    logged, and what will hold the numbers of rows loaded and dropped once the trips are used.
    Stops if there is no CSV file or no readable one has a ``departure`` column.
    """
    facts = written(landing.file_facts(files, lines), "file-facts")
    readable = landing.readable_facts(facts)
    skipped = [(r.file_path, r.reason) for r in landing.unreadable_files(files, facts).collect()]
    for path, reason in skipped:
        log.warning("skipping landed file %s: %s", path, reason)
    names = landing.header_names(readable)
    if not names and landing.csv_paths(files).isEmpty():
        raise ValueError("there is no CSV file to read")
    if "departure" not in names:
        raise ValueError("no landed file has a 'departure' column")
    seen = Observation("landed_rows")
    return landing.merged_trips(lines, readable, formats, seen), names, skipped, seen


def _report(seen: Observation, skipped: list[tuple[str, str]], dst: str) -> dict[str, object]:
    counts = {name: int(n) for name, n in seen.get.items()}
    counts["rows_kept"] = counts["rows_loaded"] - counts["rows_dropped"]
    log.info("landed files into %s: %s", dst, counts)
    return {**counts, "skipped": skipped}


@working_tables()
def split_landed_files(spark: SparkSession, files: DataFrame, lines: DataFrame, dst: str,
                       formats: tuple[str, ...] = ()) -> dict[str, object]:
    """Merge landed files by header name, drop rows without a valid departure, write by month.

    Every header column is written (one column per distinct name); only the months present
    in this run are replaced. Departures may also have one of ``formats``. Returns rows
    loaded, dropped and kept, and the skipped files with their reasons (see landed_trips).
    """
    merged, names, skipped, seen = landed_trips(files, lines, formats)
    write_by_month(landing.expand_extra(merged, names), dst)
    return _report(seen, skipped, dst)


def split_landed_files_by_month(spark: SparkSession, root: str) -> DataFrame:
    dst = work_dir(spark, "landed-monthly")
    split_landed_files(spark, _files(spark, root), _lines(spark, root), dst)
    return read_by_month(spark, dst, MERGED_SCHEMA).select(
        "file_path", "line_no", "departure", "departure_name", "return_name", "period")


@working_tables()
def split_whole_files(spark: SparkSession, files: DataFrame, dst: str,
                      formats: tuple[str, ...] = ()) -> dict[str, object]:
    """The same for whole files (file_path, content), whose quoted fields may hold line breaks."""
    ensure_apart(files, dst)
    return split_landed_files(spark, files, landing.file_records(files), dst, formats)


def _folder(spark: SparkSession, root: str) -> DataFrame:
    apply_job_settings(spark)
    return read_table(spark, root, "landing_objects", ["file_path", "content"])


def split_landed_folder(spark: SparkSession, root: str, formats: tuple[str, ...] = SPREADSHEET_TIMES) -> DataFrame:
    """Trips of a landing folder's files, by month."""
    dst = work_dir(spark, "folder-monthly")
    split_whole_files(spark, _folder(spark, root), dst, formats)
    return read_by_month(spark, dst, MERGED_SCHEMA).select(
        "file_path", "departure", "departure_name", "return_name", "period")


@working_tables()
def load_trip_files(spark: SparkSession, files: DataFrame, table: str, dst: str,
                    formats: tuple[str, ...] = ()) -> dict[str, object]:
    """From whole trip files to the keyed station table at ``table`` and its BI export.

    Below ``dst`` go the trips by month (``trips``), a CSV of station counts for each month
    (``metrics``) and the export of all named items (``export``). Loading the same files
    again leaves the same table. Returns what split_landed_files reports.
    """
    report = split_whole_files(spark, files, f"{dst}/trips", formats)
    counts = written(stations.station_metrics(read_by_month(spark, f"{dst}/trips", MERGED_SCHEMA)), "station-counts")
    write_metrics_csv(counts.select("station_name", "departure_count", "return_count", "period"), f"{dst}/metrics")
    stats.upsert(spark, table, stats.counted_now(stats.metrics_to_items(counts)))
    export_stats(spark, stats.read_table_at(spark, table), f"{dst}/export")
    return report


def landing_folder_to_station_table(spark: SparkSession, root: str,
                                    formats: tuple[str, ...] = SPREADSHEET_TIMES) -> DataFrame:
    """The keyed station table after a landing folder's trips were counted into it."""
    files, base = _folder(spark, root), work_dir(spark, "folder-to-stats")
    stats.initialise(read_table(spark, root, "station_stats", stats.STATS_COLUMNS), f"{base}/table")
    load_trip_files(spark, files, f"{base}/table", base, formats)
    return stats.read_table_at(spark, f"{base}/table")


@working_tables()
def import_month_files(spark: SparkSession, files: DataFrame, dst: str) -> list[str]:
    """Brings flat ``YYYY-MM.csv`` files (file_path, content) into the monthly dataset at ``dst``.

    The file name gives the period, whatever the departures say; a departure that can't be
    read is NULL and its row stays. All columns are written, and only the months of these
    files are replaced. Returns the files left out because of their names, which are logged.
    """
    ensure_apart(files, dst)
    named = F.col("file_path").rlike(landing.MONTH_FILE)
    left_out = [r.file_path for r in files.where(~named).select("file_path").collect()]
    for path in left_out:
        log.warning("not a monthly trip file: %s", path)
    months = files.where(named)
    lines = landing.file_records(months)
    facts = landing.file_facts(months, lines).checkpoint()
    rows = landing.bound_rows(lines, facts).select(
        "*", F.regexp_extract("file_path", landing.MONTH_FILE, 1).alias("period")).withColumn(
        "departure", parse_timestamp("departure"))
    write_by_month(landing.expand_extra(rows, landing.header_names(facts)), dst)
    return left_out


def import_monthly_files(spark: SparkSession, root: str) -> DataFrame:
    """The monthly dataset made of an earlier split's files."""
    apply_job_settings(spark)
    dst = work_dir(spark, "imported-monthly")
    import_month_files(spark, read_table(spark, root, "month_objects", ["file_path", "content"]), dst)
    return read_by_month(spark, dst, MERGED_SCHEMA).select(
        "file_path", "period", "departure", "departure_name", "return_name")


@working_tables()
def split_folder(spark: SparkSession, src: str, dst: str) -> dict[str, object]:
    """Read the CSV files below the folder ``src`` (headers bound by name, encodings detected
    per file), drop rows without a valid departure and write by month to ``dst``.

    Files are streamed, so they may be larger than memory. Returns rows loaded, dropped and
    kept, and the skipped files with reasons.
    """
    rows, skipped = read_landed_csv(spark, src)
    return {**split_by_month(rows, dst), "skipped": skipped}


# Header names of each measure, lower-cased; where a file has several, later ones fill gaps.
MEASURE_NAMES = {
    "avg_distance": ("covered distance (m)", "distance (m)"),
    "avg_duration": ("duration (sec.)",),
    "avg_speed": ("avg_speed (km/h)",),
    "avg_temperature": ("air temperature (degc)",),
}


@working_tables()
def write_daily_figures(files: DataFrame, dst: str, names: dict[str, tuple[str, ...]] | None = None,
                        formats: tuple[str, ...] = ()) -> dict[str, object]:
    """Means per departure date over whole trip files (file_path, content), as one CSV file at ``dst``.

    ``names`` gives the header names that each mean is taken over. Text that is no decimal number
    is a missing value. Returns what split_landed_files reports.
    """
    ensure_apart(files, dst)
    trips, _, skipped, seen = landed_trips(files, landing.file_records(files), formats)

    def measure(headers: tuple[str, ...]) -> Column:
        return F.coalesce(*(decimal_number(landing.extra_value(name)) for name in headers))

    means = [F.avg(measure(headers)).alias(mean) for mean, headers in (names or MEASURE_NAMES).items()]
    write_single_csv(written(trips.groupBy(F.to_date("departure").alias("date")).agg(*means), "daily-figures"), dst)
    return _report(seen, skipped, dst)


def landing_folder_to_daily_figures(spark: SparkSession, root: str,
                                    formats: tuple[str, ...] = SPREADSHEET_TIMES) -> DataFrame:
    """The daily figures of a landing folder's trips, as the BI workbook reads them."""
    dst = work_dir(spark, "folder-daily")
    write_daily_figures(_folder(spark, root), dst, formats=formats)
    return read_single_csv(spark, dst, DAILY_SCHEMA)


# --- reference SQL (DuckDB) ---------------------------------------------------

LIST_LANDED_CSV_FILES_SQL = """
SELECT file_path, size_bytes, modified_at FROM landing_files WHERE ends_with(file_path, '.csv')
"""

EARLIEST_LANDED_FILE_SQL = """
SELECT file_path, size_bytes FROM landing_files WHERE ends_with(file_path, '.csv')
ORDER BY CAST(file_path AS BLOB) LIMIT 1
"""

# Lines of listed CSV files decoded (UTF-8 if the whole file is, else Latin-1 byte by
# byte), BOM removed from line 1, and split into fields by CSV quoting rules.
LANDED_FIELDS_CTE = r"""
WITH _files AS (SELECT file_path FROM landing_files WHERE ends_with(file_path, '.csv')),
_l AS (SELECT * FROM landing_lines WHERE file_path IN (SELECT file_path FROM _files)),
_enc AS (SELECT file_path, bool_and(try(decode(raw)) IS NOT NULL) AS utf8 FROM _l GROUP BY 1),
_d AS (
  SELECT _l.file_path, line_no, CASE WHEN utf8 THEN 'UTF-8' ELSE 'ISO-8859-1' END AS encoding,
         CASE WHEN utf8 THEN try(decode(raw))
              ELSE coalesce(list_aggregate(list_transform(range(0, len(hex(raw)), 2),
                     lambda i: chr(CAST(('0x' || substr(hex(raw), i + 1, 2)) AS INTEGER))), 'string_agg', ''), '')
         END AS t0
  FROM _l JOIN _enc USING (file_path)),
_t AS (SELECT file_path, line_no, encoding,
              CASE WHEN line_no = 1 AND starts_with(t0, chr(65279)) THEN substr(t0, 2) ELSE t0 END AS text FROM _d),
_f AS (SELECT *, list_transform(regexp_extract_all(text || ',', '("(?:[^"]+|"")*"|[^,]*),', 1),
                    lambda x: CASE WHEN len(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                   THEN replace(substr(x, 2, len(x) - 2), '""', '"') ELSE x END) AS raw_fields
       FROM _t),
_w AS (SELECT file_path, max(CASE WHEN line_no = 1 THEN len(raw_fields) END) AS head,
              max(CASE WHEN line_no > 1 THEN len(raw_fields) END) AS widest FROM _f GROUP BY 1),
_bad AS (SELECT file_path, 'empty' AS reason FROM _files WHERE file_path NOT IN (SELECT file_path FROM _w)
         UNION ALL SELECT file_path, 'too_many_fields' FROM _w WHERE widest > head),
_h AS (SELECT file_path, encoding, list_transform(raw_fields, lambda x: lower(x)) AS header FROM _f WHERE line_no = 1),
_rows AS (
  SELECT f.file_path, f.line_no, list_transform(f.raw_fields, lambda x: nullif(x, '')) AS fields, h.header
  FROM _f f JOIN _h h USING (file_path)
  WHERE f.line_no > 1 AND f.file_path NOT IN (SELECT file_path FROM _bad)),
_bound AS (
  SELECT file_path, line_no, fields[list_position(header, 'departure')] AS dep_text,
         fields[list_position(header, 'departure_name')] AS departure_name,
         fields[list_position(header, 'return_name')] AS return_name
  FROM _rows),
_parsed AS (
  SELECT *, CASE WHEN regexp_matches(regexp_replace(dep_text, '^\s+|\s+$', '', 'g'),
                   '^\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?$')
                 THEN TRY_CAST(regexp_replace(regexp_replace(dep_text, '^\s+|\s+$', '', 'g'), '(Z|[+-]\d{2}:\d{2})$', '')
                               AS TIMESTAMP) END AS departure
  FROM _bound)
"""

LANDED_FILE_HEADERS_SQL = LANDED_FIELDS_CTE + """
SELECT file_path, encoding, header AS header_columns, CAST(len(header) AS INTEGER) AS field_count,
       coalesce(list_contains(header, 'departure'), false) AS has_departure
FROM _h
"""

UNREADABLE_LANDED_FILES_SQL = LANDED_FIELDS_CTE + "SELECT file_path, reason FROM _bad"

SPLIT_LANDED_FILES_BY_MONTH_SQL = LANDED_FIELDS_CTE + """
SELECT file_path, line_no, departure, departure_name, return_name, strftime(departure, '%Y-%m') AS period
FROM _parsed WHERE departure IS NOT NULL
"""

LANDED_FILE_AUDIT_SQL = LANDED_FIELDS_CTE + """
SELECT r.file_path, count(p.line_no) AS data_rows, count(p.departure) AS kept_rows,
       count(p.line_no) - count(p.departure) AS dropped_rows,
       min(strftime(p.departure, '%Y-%m')) AS first_period, max(strftime(p.departure, '%Y-%m')) AS last_period
FROM (SELECT DISTINCT file_path FROM _f WHERE file_path NOT IN (SELECT file_path FROM _bad)) r
LEFT JOIN _parsed p USING (file_path)
GROUP BY 1
"""
