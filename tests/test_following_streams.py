"""Streams that keep a result current, against plain Python over all their input."""

from __future__ import annotations

import glob
import json
import os
import re
from collections import Counter
from datetime import timedelta
from statistics import mean
from urllib.parse import unquote_plus

import pytest
from pyspark.sql import Window, functions as F

from tests.compare import assert_same_rows, duckdb_result
from tests.conftest import TABLES, data_root
from tests.test_whole_files import OTHERS, parsed, records, whole_files
from tripflow.operators import stations
from tripflow.plans import landing_jobs
from tripflow.plans.trip_sql import DAILY_METRICS_SQL, VALID_TRIPS_CTE


def land(df, order, folder, parts, places=None):
    """Writes the rows in ``order`` as that many files, which are taken one a batch in the order of ``places``."""
    rows = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    for i in range(parts):
        before = set(glob.glob(f"{folder}/*.parquet"))
        rows.where(F.col("_part") == i + 1).drop("_part").coalesce(1).write.mode("append").parquet(str(folder))
        for f in set(glob.glob(f"{folder}/*.parquet")) - before:
            os.utime(f, (1_000_000 + (places or range(parts))[i] * 1000,) * 2)
    return df.schema


def check_daily_figures(found, root):
    exact = [c for c in found.columns if c not in ("approx_stations", "median_duration_s")]
    expected = duckdb_result(root, VALID_TRIPS_CTE + """
        SELECT CAST(departure AS DATE) AS date, count(*) AS trips, count(DISTINCT nullif(departure_name, '')) AS stations,
               list(duration_s) FILTER (duration_s IS NOT NULL) AS durations FROM valid_trips GROUP BY 1""", TABLES)
    means = duckdb_result(root, DAILY_METRICS_SQL, TABLES).merge(expected[["date", "trips"]], on="date")[exact]
    assert_same_rows(found[exact], means)
    rows = {str(r.date)[:10]: r for r in found.itertuples()}
    for day in expected.itertuples():
        row = rows[str(day.date)[:10]]
        assert abs(row.approx_stations - day.stations) <= -(-day.stations // 20)
        if not hasattr(day.durations, "__len__"):
            assert row.median_duration_s != row.median_duration_s
            continue
        values, median = list(day.durations), row.median_duration_s
        assert median in values
        assert sum(v <= median for v in values) >= 0.49 * len(values) <= sum(v >= median for v in values) + 0.02 * len(values)


def announced(message):
    """Events of a queue message as (place, key, version)."""
    def event(record, i):
        thing = record.get("s3", {}).get("object", {}) if record else {}
        bucket = record.get("s3", {}).get("bucket", {}) if record else {}
        if thing.get("key") is not None and (bucket or {}).get("name") is not None:
            yield i, unquote_plus(thing["key"]), thing.get("versionId")

    if not message.body:
        yield from event(message.record.asDict(True) if message.record else None, 0)
        return
    try:
        body = json.loads(message.body)
        if isinstance(body, dict) and isinstance(body.get("Message"), str):
            body = json.loads(body["Message"])
    except ValueError:
        return
    if isinstance(body, dict) and body.get("Event") != "s3:TestEvent":
        for i, record in enumerate(body.get("Records") or []):
            yield from event(record, i)


def plain_matches(notices, puts, limit=timedelta(hours=6)):
    written, seen, rows = {(p.object_key, p.version_id): p.written_at for p in puts}, set(), []
    for message in notices:
        for i, key, version in announced(message):
            at = written.get((key, version))
            near = at is not None and abs(at - message.received_at) <= limit
            seen |= {(key, version)} if near else set()
            rows.append((message.message_id, i, key, version, message.received_at, at if near else None, "landed" if near else "overdue"))
    return Counter(rows + [(None, None, *k, None, at, "unannounced") for k, at in written.items() if k not in seen])


def plain_counts(puts):
    """Counts per month and station over each key's last readable version."""
    current = {}
    for put in sorted(puts, key=lambda p: (p.written_at, p.version_id)):
        if re.fullmatch(r"(?s)raw/.*\.csv", put.object_key):
            found = records(bytes(put.content))
            if found and not found[2]:
                current[put.object_key] = [(parsed(r.get("departure")), r) for r in found[1]]
    counts = {}
    for when, row in (t for trips in current.values() for t in trips if t[0]):
        for side, name in enumerate((row.get("departure_name"), row.get("return_name"))):
            counts.setdefault((when.strftime("%Y-%m"), name, None if name else side), [0, 0])[side] += 1
    return Counter((period, name, *n) for (period, name, _), n in counts.items())


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_folder_to_daily_figures(spark, scale):
    def number(text):
        text = (text or "").strip()
        return float(text) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII) else None

    days: dict = {}
    for path, content in whole_files(spark, scale, "landing_objects"):
        found = records(content) if path.endswith(".csv") else None
        for row in found[1] if found and not found[2] else []:
            if when := parsed(row.get("departure"), OTHERS):
                lists = days.setdefault(when.date(), [[], [], [], []])
                for values, names in zip(lists, landing_jobs.MEASURE_NAMES.values()):
                    values += [v for v in map(number, map(row.get, names)) if v is not None][:1]
    result = {r.date: tuple(r)[1:] for r in landing_jobs.landing_folder_to_daily_figures(spark, data_root(scale)).collect()}
    assert result.keys() == days.keys()
    for day, lists in days.items():
        assert result[day] == tuple(pytest.approx(mean(v)) if v else None for v in lists)
