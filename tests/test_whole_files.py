"""Jobs over whole trip files against plain Python's reading of the same bytes."""

from __future__ import annotations

import csv
import io
import re
from collections import Counter
from datetime import datetime

import pytest

from tests.conftest import data_root
from tripflow.plans import landing_jobs
from tripflow.sources.csvfiles import read_metrics_csv
from tripflow.sources.tables import read_table

ISO = re.compile(r"(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d)(:\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d:\d\d)?)?")
OTHERS = [(r"\d\d/\d\d/\d{4} \d\d:\d\d", "%d/%m/%Y %H:%M"), (r"\d\d\.\d\d\.\d{4} \d\d:\d\d:\d\d", "%d.%m.%Y %H:%M:%S")]


def parsed(text, others=()):
    text = (text or "").strip()
    try:
        if iso := ISO.fullmatch(text):
            day, minutes, seconds = iso.groups()
            return datetime.fromisoformat(f"{day} {minutes or '00:00'}{(seconds or ':00')[:10]}")
        for layout, form in others:
            if re.fullmatch(layout, text):
                return datetime.strptime(text, form)
    except ValueError:
        pass
    return None


def records(content):
    """Header, rows as dictionaries and whether a row is wider than the header."""
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        text = content.decode("latin-1")
    rows = [r for r in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline="")) if r]
    if not rows:
        return None
    header = [h.lower() for h in rows[0]]
    return header, [{h: v or None for h, v in zip(header, r)} for r in rows[1:]], any(len(r) > len(header) for r in rows)


def landed_trips(files):
    for path, content in files:
        found = records(content) if path.endswith(".csv") else None
        for row in found[1] if found and not found[2] else []:
            if when := parsed(row.get("departure"), OTHERS):
                yield path, when, row.get("departure_name"), row.get("return_name"), when.strftime("%Y-%m")


def whole_files(spark, scale, table):
    return [(r.file_path, bytes(r.content)) for r in read_table(spark, data_root(scale), table).collect()]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_landing_folder_by_month(spark, scale):
    rows = landing_jobs.split_landed_folder(spark, data_root(scale)).collect()
    assert rows and Counter(map(tuple, rows)) == Counter(landed_trips(whole_files(spark, scale, "landing_objects")))


def test_monthly_files_keep_every_row(spark):
    expected = Counter()
    for path, content in whole_files(spark, "sf0.01", "month_objects"):
        if month := re.search(r"(?:^|/)(\d{4}-\d\d)\.csv$", path):
            for row in records(content)[1]:
                expected[path, month[1], parsed(row.get("departure")), row.get("departure_name"), row.get("return_name")] += 1
    assert Counter(map(tuple, landing_jobs.import_monthly_files(spark, data_root("sf0.01")).collect())) == expected


# Made-up files: quoted line breaks, both line ends, another encoding, and one without a usable row.
FILES = [
    ("in/a.csv", '\ufeffDeparture,departure_name,note\r\n2020-05-01 08:00:00,"A\r\n""b""",x\r\n\r\nsoon,B,\r\n'.encode()),
    ("in/b.csv", "return_name,departure\nTöölö,31/05/2020 10:00".encode("latin-1")),
    ("in/wide.csv", b"departure\n2020-05-01,1\n"), ("in/none.csv", b""), ("in/a.txt", b"departure\n2020-05-01\n"),
]


def test_folders_without_trips_are_errors(spark, tmp_path):
    for files, message in [(FILES[4:], "no CSV file"), (FILES[2:4], "'departure' column")]:
        with pytest.raises(ValueError, match=message):
            landing_jobs.split_whole_files(
                spark, spark.createDataFrame(files, "file_path string, content binary"), f"{tmp_path}/out")


def test_object_keys_are_the_names_in_the_folder(spark, tmp_path):
    """Made-up names that need escaping in URIs."""
    (tmp_path / "metrics").mkdir()
    names = {f"metrics/{n}.csv" for n in ("metrics_2019-05 copy", "metrics_100%", "a+b%41")}
    for name in names:
        (tmp_path / name).write_text("station_name,departure_count\nA,1\n")
    assert {r.file_key for r in read_metrics_csv(spark, str(tmp_path)).collect()} == names
