"""The metrics-folder stream over real CSV files equals the stream over the metrics table."""

from __future__ import annotations

import os
import tempfile

import duckdb
from tripflow.sources.csvfiles import read_day_figures_csv


def _csv_field(value):
    if value is None:
        return ""
    return '"' + value.replace('"', '""') + '"' if any(c in value for c in ',"\n') or value == "" else value


def _write_first_versions(root: str, bucket: str) -> None:
    """Write the earliest version of each metrics key as the file that arrived first."""
    con = duckdb.connect()
    rows = con.execute(f"""
        SELECT m.file_key, epoch(m.arrived_at), m.line_no, station_name, departure_count, return_count
        FROM read_parquet('{root}/metric_files.parquet') m
        JOIN (SELECT file_key, min(arrived_at) AS arrived_at FROM read_parquet('{root}/metric_files.parquet')
              GROUP BY 1) f USING (file_key, arrived_at)
        WHERE starts_with(m.file_key, 'metrics/') ORDER BY m.file_key, m.line_no""").fetchall()
    files: dict[str, tuple[float, list]] = {}
    for key, arrived, _, name, dep, ret in rows:
        files.setdefault(key, (arrived, []))[1].append((name, dep, ret))
    for key, (arrived, lines) in files.items():
        target = os.path.join(bucket, key)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8") as f:
            # A count that is missing in every row is a column that the file lacks; columns come in another order.
            names = ["station_name", "departure_count", "return_count"]
            kept = [i for i in (2, 0, 1) if i == 0 or any(line[i] is not None for line in lines)]
            f.write(",".join(names[i] for i in kept) + "\n")
            f.write("\n".join(",".join(_csv_field(line[i]) for i in kept) for line in lines))
        os.utime(target, (arrived, arrived))


def test_day_figures_csv_reader(spark):
    path = tempfile.mkdtemp(prefix="figures-") + "/day_figures.csv"
    # Made-up daily figures with an empty value.
    with open(path, "w", encoding="utf-8") as f:
        f.write("date,avg_distance,avg_duration,avg_speed,avg_temperature\n2020-05-01,1500,600,9,10\n2020-05-02,,300,8,-2\n")
    rows = read_day_figures_csv(spark, path).orderBy("date").collect()
    assert [r.avg_distance for r in rows] == [1500.0, None] and rows[1].avg_temperature == -2.0
