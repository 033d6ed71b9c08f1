"""Reading landed CSV files from a folder equals the job over the same files given as lines."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tripflow.plans import landing_jobs
from tripflow.sources import csvfiles, landing
from tripflow.sources.tables import read_table


def _write_files(root: str, folder: str) -> None:
    """Write each listed landed file with its lines, as the files were delivered."""
    con = duckdb.connect()
    listing = con.execute(f"SELECT file_path FROM read_parquet('{root}/landing_files.parquet')").fetchall()
    lines = con.execute(f"SELECT file_path, raw FROM read_parquet('{root}/landing_lines.parquet') "
                        "ORDER BY file_path, line_no").fetchall()
    content: dict[str, list[bytes]] = {p: [] for (p,) in listing}
    for path, raw in lines:
        content.setdefault(path, []).append(bytes(raw))
    for path, parts in content.items():
        target = os.path.join(folder, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as f:
            f.write(b"\n".join(parts))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_folder_reader_matches_lines_table(spark, scale):
    root = data_root(scale)
    folder = tempfile.mkdtemp(prefix="landed-files-")
    _write_files(root, folder)
    prefix = "file:" + folder.rstrip("/") + "/"
    rows, skipped = csvfiles.read_landed_csv(spark, folder)
    got_skipped = {(p.replace(prefix, ""), r) for p, r in skipped}
    files, lines = read_table(spark, root, "landing_files"), read_table(spark, root, "landing_lines")
    csv_listed = {r.file_path for r in landing.csv_files(files).collect()}
    facts = landing.file_facts(files, lines)
    want_skipped = {(r.file_path, r.reason) for r in landing.unreadable_files(files, facts).collect()}
    assert got_skipped == {s for s in want_skipped if s[0] in csv_listed}

    def key(df):
        return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())

    got = rows.select(F.regexp_replace("file_path", "^" + prefix, "").alias("file_path"),
                      "departure", "departure_name", "return_name")
    want = landing.bound_rows(lines, landing.readable_facts(facts)).select(
        "file_path", "departure", "departure_name", "return_name")
    assert key(got) == key(want)


def test_split_folder_reports_counts(spark):
    root = data_root("sf0.01")
    folder = tempfile.mkdtemp(prefix="landed-files-")
    _write_files(root, folder)
    dst = tempfile.mkdtemp(prefix="landed-monthly-")
    report = landing_jobs.split_folder(spark, folder, dst)
    written = spark.read.parquet(dst)
    assert report["rows_kept"] == written.count()
    assert report["rows_loaded"] == report["rows_kept"] + report["rows_dropped"]
    expected = landing_jobs.split_landed_files_by_month(spark, root)
    assert written.count() == expected.count()


def test_file_names_with_special_characters(spark):
    folder = tempfile.mkdtemp(prefix="landed-names-")
    os.makedirs(os.path.join(folder, "x y"))
    # Made-up files whose names need escaping in URIs.
    with open(os.path.join(folder, "x y", "a b+%.csv"), "wb") as f:
        f.write("Departure,departure_name\n2020-05-01 08:00:00,Töölö".encode("latin-1"))
    with open(os.path.join(folder, "x y", "empty.csv"), "wb"):
        pass
    rows, skipped = csvfiles.read_landed_csv(spark, folder)
    assert [(os.path.basename(p), r) for p, r in skipped] == [("empty.csv", "empty")]
    got = rows.collect()
    assert len(got) == 1 and got[0].file_path.endswith("/x y/a b+%.csv") and got[0].departure_name == "Töölö"


def test_infer_types_over_merged_files(spark):
    folder = tempfile.mkdtemp(prefix="landed-infer-")
    # Made-up files: distance is whole numbers in one file and decimals in another;
    # note is text; the column missing from one file stays NULL there.
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as f:
        f.write("departure,departure_name,distance,note\n2020-05-01 08:00:00,A,1000,x\n2020-05-01 09:00:00,B,,y")
    with open(os.path.join(folder, "b.csv"), "w", encoding="utf-8") as f:
        f.write("Distance,departure,count\n12.5,2020-05-02 08:00:00,3")
    rows, skipped = csvfiles.read_landed_csv(spark, folder, infer=True)
    types = dict(rows.dtypes)
    assert skipped == []
    assert types["distance"] == "double" and types["count"] == "bigint" and types["note"] == "string"
    assert types["departure"] == "string"
    assert sorted(r.distance for r in rows.collect() if r.distance is not None) == [12.5, 1000.0]
