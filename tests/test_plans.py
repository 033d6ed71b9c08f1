"""Physical plans: one scan and one shuffle for the flagship count, pruned columns, no Python."""

from __future__ import annotations

from tests.conftest import data_root
from tripflow.operators import stations, trips
from tripflow.plans import trip_jobs
from tripflow.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_station_counts_read_once_and_shuffle_once(spark):
    raw = read_table(spark, data_root("sf0.01"), "bike_trips", trip_jobs.NAME_COLUMNS)
    plan = _plan(stations.station_metrics(trips.valid_trips(raw)))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in plan
    assert "ReadSchema: struct<departure:string,departure_name:string,return_name:string>" in plan


def test_join_form_reads_twice(spark):
    raw = read_table(spark, data_root("sf0.01"), "bike_trips", trip_jobs.NAME_COLUMNS)
    assert _plan(stations.station_metrics_join_form(trips.valid_trips(raw))).count("FileScan parquet") == 2


def test_no_python_in_job_plans(spark):
    root = data_root("sf0.001")
    for job in [trip_jobs.station_name_variants, trip_jobs.station_directory, trip_jobs.monthly_kpis,
                trip_jobs.dedup_trips, trip_jobs.weekday_hour_profile]:
        plan = _plan(job(spark, root))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_hot_station_counts(spark):
    # Made-up trips where one station takes a third of all departures.
    rows = [("2020-05-01 08:00:00", "Hot" if i % 3 == 0 else f"S{i % 50}", f"S{i % 7}") for i in range(3000)]
    df = spark.createDataFrame(rows, "departure string, departure_name string, return_name string")
    got = {r.station_name: r.departure_count for r in stations.station_metrics(trips.valid_trips(df)).collect()}
    assert got["Hot"] == 1000 and sum(got.values()) == 3000
