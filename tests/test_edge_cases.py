"""Cases in which rows, columns or counts could be lost or changed without an error."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import io

import duckdb
import pytest

from tests.conftest import data_root
from tripflow.functions.csvtext import split_csv_line
from tripflow.functions.times import parse_timestamp
from tripflow.operators import fleet, stations, trips
from tripflow.plans import trip_jobs, workbook_jobs
from tripflow.sinks.files import read_by_month
from tripflow.sources.csvfiles import metrics_file_rows, read_month_files
from tripflow.sources.notices import decoded_notices
from tripflow.sources.tables import read_table


def test_long_quoted_field_splits(spark):
    line = '"' + '""' * 100_000 + '",b,' + "c" * 100_000
    fields = spark.createDataFrame([(line,)], "l string").select(split_csv_line("l")).first()[0]
    assert [len(f) for f in fields] == [100_000, 1, 100_000]


def test_other_time_layouts(spark):
    df = spark.createDataFrame([("31/05/2019 10:00",), ("2019-05-31",), ("x",)], "t string")
    assert [r[0] for r in df.select(parse_timestamp("t", ("dd/MM/yyyy HH:mm",))).collect()] == [
        dt.datetime(2019, 5, 31, 10), dt.datetime(2019, 5, 31), None]
    assert df.select(parse_timestamp("t")).first()[0] is None


def test_metrics_columns_bind_by_name(spark):
    """Made-up files: other column order, a column missing, and files that can't be read."""
    files = {
        "metrics/a.csv": "﻿station_name,return_count,departure_count\n\"A, \n1\",2,1\r\n\nB,,3\n",
        "metrics/b.csv": "return_count,extra,station_name\n5,x,C", "metrics/c.csv": "", "metrics/d.csv": "station_name\nA,1\n",
        "metrics/e.csv": b"station_name\n\xff", "metrics/_temporary/f.csv": "station_name\nX", "metrics/g.txt": "station_name\nX"}
    rows = [(k, dt.datetime(2020, 1, 1), v if isinstance(v, bytes) else v.encode()) for k, v in files.items()]
    found = metrics_file_rows(spark.createDataFrame(rows, "file_key string, arrived_at timestamp_ntz, content binary"))
    assert {(r.file_key[8], r.station_name, r.departure_count, r.return_count, r.file_problem) for r in found.collect()} == {
        ("a", "A, \n1", "1", "2", None), ("a", "B", "3", "", None), ("b", "C", None, "5", None), ("c", None, None, None, "empty"),
        ("d", None, None, None, "too_many_fields"), ("e", None, None, None, "not_utf8")}


def notice(spark, body):
    return decoded_notices(spark.createDataFrame([("m", None, body, None)], (
        "message_id string, received_at timestamp_ntz, body string, record struct<s3: struct<bucket: struct<name: string>, "
        "object: struct<key: string>>>"))).collect()


@pytest.mark.parametrize(("message", "key", "outcome"), [
    ('5', "metrics/a.csv", "event"), ('{"x": 1}', "metrics/a.csv", "event"), ('null', "metrics/100%.csv", "bad_key")])
def test_only_text_is_an_envelope_and_bad_keys_are_reported(spark, message, key, outcome):
    event = '{"s3": {"bucket": {"name": "b"}, "object": {"key": "%s"}}}' % key
    rows = notice(spark, '{"Message": %s, "Records": [%s]}' % (message, event))
    assert [r.outcome for r in rows] == [outcome]


def test_flat_month_files(spark, tmp_path):
    """Made-up files of an earlier split; a quoted name holds a line break."""
    (tmp_path / "2019-05.csv").write_text('departure,departure_name\n2019-05-01 08:00,"Market\nsquare"\n2019-06-01,B\n')
    (tmp_path / "metrics_2019-05.csv").write_text("station_name\nA\n")
    (tmp_path / "2019-05 copy.csv").write_text("departure\n2019-05-02\n")
    rows, skipped = read_month_files(spark, str(tmp_path))
    assert {(r.period, r.departure_name) for r in rows.collect()} == {("2019-05", "Market\nsquare"), ("2019-05", "B")}
    assert not skipped


def test_bikes_and_docks(spark):
    """Made-up trips: one over midnight, one that ends as another begins, and broken ones."""
    rows = [("2020-05-01 08:00", "2020-05-01 09:00", 1, 2), ("2020-05-01 09:00", "2020-05-01 09:30", 2, 1),
             ("2020-05-01 23:00", "2020-05-02 01:00", 1, 1), ("2020-05-01 09:10", "2020-05-01 09:20", None, 2),
             ("2020-05-03 10:00", "2020-05-03 10:00", 3, 3), ("x", "2020-05-03 11:00", 3, 2),
             ("2020-05-04 10:00", "2020-05-05 00:00", 4, None)]
    df = spark.createDataFrame(rows, "departure string, return_time string, departure_id bigint, return_id bigint")
    day = dt.date(2020, 5, 1).replace
    assert sorted(map(tuple, fleet.bikes_in_use(df).collect())) == [
        (day(day=1), 2, dt.datetime(2020, 5, 1, 9, 10), pytest.approx(1 + 0.5 + 1 + 1 / 6)),
        (day(day=2), 1, dt.datetime(2020, 5, 2), 1.0), (day(day=4), 1, dt.datetime(2020, 5, 4, 10), 14.0)]
    assert sorted(map(tuple, fleet.dock_needs(df).collect())) == [
        (1, day(day=1), 1, 0, -1), (1, day(day=2), 0, 1, 1), (2, day(day=1), 0, 1, 1), (2, day(day=3), 0, 1, 1),
        (3, day(day=3), 0, 0, 0), (4, day(day=4), 1, 0, -1)]


def test_workbook_sheets_come_in_order_of_day(spark):
    for sheet in (workbook_jobs.distance_by_day_of_month, workbook_jobs.temperature_speed_by_day_of_month):
        days = [row[0] for row in sheet(spark, data_root("sf0.01")).collect()]
        assert len(days) > 20 and days == sorted(days)


def test_station_metrics_equal_the_join_of_two_counts(spark):
    columns = ["period", "station_name", "departure_count", "return_count"]
    valid = trips.valid_trips(read_table(spark, data_root("odd"), "bike_trips", trip_jobs.NAME_COLUMNS))
    one_pass, joined = (f(valid).select(columns).collect() for f in (
        stations.station_metrics, stations.station_metrics_join_form))
    assert one_pass and sorted(map(str, one_pass)) == sorted(map(str, joined))
