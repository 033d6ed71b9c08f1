"""Approximate queries checked against exact answers computed by DuckDB."""

from __future__ import annotations

import math

import pytest

from tests.compare import duckdb_result
from tests.conftest import TABLES, data_root
from tripflow.plans import trip_jobs as J
from tripflow.plans.trip_sql import VALID_TRIPS_CTE

SCALES = ["sf0.01", "odd", "sf0.1"]


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_within_five_percent(spark, scale):
    root = data_root(scale)
    got = {r.period: r.approx_stations for r in J.approx_distinct_stations_per_month(spark, root).collect()}
    exact = duckdb_result(root, VALID_TRIPS_CTE + """
        SELECT period, count(DISTINCT CASE WHEN departure_name <> '' THEN departure_name END) AS n
        FROM valid_trips GROUP BY 1""", TABLES)
    want = dict(zip(exact.period, exact.n))
    assert set(got) == set(want)
    for period, n in want.items():
        assert abs(got[period] - n) <= math.ceil(0.05 * n)
        if n == 0:
            assert got[period] == 0


@pytest.mark.parametrize("scale", SCALES)
def test_duration_percentiles_within_rank_error(spark, scale):
    root = data_root(scale)
    got = {r.period: r for r in J.duration_percentiles_by_month(spark, root).collect()}
    rows = duckdb_result(root, VALID_TRIPS_CTE + """
        SELECT period, list(duration_s ORDER BY duration_s) AS d FROM valid_trips
        WHERE duration_s IS NOT NULL GROUP BY 1""", TABLES)
    assert set(got) == set(rows.period)
    for period, values in zip(rows.period, rows.d):
        values = list(values)
        n = len(values)
        assert got[period].trips == n
        for q, v in [(0.5, got[period].p50_duration_s), (0.9, got[period].p90_duration_s)]:
            assert v in values
            below = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            target = q * n
            assert below - 0.01 * n <= target <= at_most + 0.01 * n


@pytest.mark.parametrize("scale", SCALES)
def test_busiest_stations_bounds(spark, scale):
    root = data_root(scale)
    got = {r.station_name: r for r in J.approx_busiest_stations(spark, root).collect()}
    exact = duckdb_result(root, VALID_TRIPS_CTE + """
        SELECT departure_name AS name, count(*) AS n, (SELECT count(*) FROM valid_trips) AS total
        FROM valid_trips WHERE departure_name <> '' GROUP BY 1""", TABLES)
    total = int(exact.total.iloc[0])
    counts = dict(zip(exact.name, exact.n))
    for name, n in counts.items():
        if n >= 0.01 * total:
            assert name in got
    for name, row in got.items():
        assert counts[name] >= 0.009 * total
        assert abs(row.est_departures - counts[name]) <= 0.001 * total
        assert abs(row.share_est - row.est_departures / total) < 1e-12
