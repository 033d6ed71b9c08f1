"""CSV files cut into records against Python's csv module, over made-up files."""

from __future__ import annotations

import csv
import io
import random
import re

import pytest

from tripflow.functions.csvtext import split_csv_line, split_csv_records
from tripflow.plans import landing_jobs
from tripflow.sources import csvrecords
from tripflow.sources.csvfiles import read_landed_csv
from tripflow.sources.listing import list_files


def rows_of(text: str) -> list[list[str]]:
    """Rows as Python reads them, with records that end at LF or CRLF only."""
    marked = re.sub("\r(?!\n)", "\x00", text)
    return [[v.replace("\x00", "\r") for v in row] for row in csv.reader(io.StringIO(marked, newline="")) if row]


ODD = [
    'a,b\nPipe 5" x,1\nPipe 6" y,2\n', 'a,b\r\n"x\r\ny, ""z""",1\r\n\r\nlone\rCR,2', 'a\n"x"y"z,1\n', 'a\n"a ""\n',
    '"a\nb",c\n1,2\n', ',,\n,"",\n', '"",x\n\n\n"\n\n",y\n', 'a\n"x, , ,\n",b\n5",",\n', "", "\n", '""""\n"""\n"""', 'a,"b"\r\n',
]


def made_up_text(rng: random.Random) -> str:
    """Made-up rows with stray quotes, line breaks and commas; every opened quote is closed."""
    def field() -> str:
        text = "".join(rng.choices('ab," \n\r', k=rng.randrange(6))) + "c"
        if rng.random() < 0.4:
            return '"' + text.replace('"', '""') + '"' + rng.choice(["", "", 'x"'])
        return "a" + re.sub("[,\n]", "", text)
    return "".join(",".join(field() for _ in range(3)) + rng.choice(["\n", "\r\n"]) for _ in range(40))


def texts() -> list[str]:
    rng = random.Random(3)
    return ODD + [made_up_text(rng) for _ in range(12)]


def test_whole_texts(spark):
    df = spark.createDataFrame(list(enumerate(texts())), "i int, t string").select("i", split_csv_records("t").alias("r"))
    found = {r.i: r.r for r in df.collect()}
    lines = spark.createDataFrame([(i, j, line) for i, r in found.items() for j, line in enumerate(r)], "i int, j int, l string")
    fields = {(r.i, r.j): r.f for r in lines.select("i", "j", split_csv_line("l", False).alias("f")).collect()}
    for i, text in enumerate(texts()):
        assert [fields[i, j] for j in range(len(found[i]))] == rows_of(text), text


@pytest.mark.parametrize("range_lines", [1, 3, 100_000])
def test_ranges_of_a_file_give_whole_records(spark, monkeypatch, range_lines):
    monkeypatch.setattr(csvrecords, "RANGE_LINES", range_lines)
    files = spark.createDataFrame([(str(i), t.encode()) for i, t in enumerate(texts())], "file_path string, content binary")
    records = csvrecords.csv_records(csvrecords.content_lines(files))
    found: dict[str, list] = {}
    for r in records.select("file_path", "line_no", split_csv_line(records.raw.cast("string"), False).alias("f")).collect():
        found.setdefault(r.file_path, []).append((r.line_no, r.f))
    for i, text in enumerate(texts()):
        rows = [f for _, f in sorted(found.get(str(i), []))]
        assert rows == rows_of(text), text
        assert not rows or min(found[str(i)])[0] == 1


def test_many_tasks_share_a_large_file(spark, tmp_path):
    """Names hold line breaks followed by commas, so lines alone say nothing about rows."""
    body = "".join(f'2020-05-{1 + i % 28:02} 08:00:00,"Quay {i}\n,,,, ""north""",5" pipe {i}\r\n' for i in range(3000))
    (tmp_path / "trips.csv").write_text("\ufeffDeparture,departure_name,note\r\n" + body, newline="")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        assert csvrecords.folder_lines(spark, str(tmp_path)).select("range").distinct().count() > 10
        rows, skipped = read_landed_csv(spark, str(tmp_path))
        assert not skipped
        assert sorted((r.departure, r.departure_name, r.note) for r in rows.collect()) == sorted(
            tuple(r) for r in rows_of(body))
        report = landing_jobs.split_folder(spark, str(tmp_path), str(tmp_path / "out"))
        assert report == {"rows_loaded": 3000, "rows_dropped": 0, "rows_kept": 3000, "skipped": []}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_folders_are_listed_by_tasks(spark, tmp_path):
    """Made-up names, some of them hidden, over several depths."""
    expected = {}
    for i in range(40):
        folder = tmp_path / f"a {i % 4}" / f"b+{i % 5}%"
        folder.mkdir(parents=True, exist_ok=True)
        for name in (f"{i}.csv", f"{i}.txt", f"_{i}.csv"):
            (folder / name).write_text("x" * i)
        expected[f"file:{folder}/{i}.csv"] = i
    (tmp_path / "_hidden").mkdir()
    (tmp_path / "_hidden" / "x.csv").write_text("x")
    assert {r.file_path: r.size_bytes for r in list_files(spark, str(tmp_path)).collect()} == expected
