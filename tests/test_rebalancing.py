"""Rebalancing plans against all possible plans on small made-up days, and their rules on the tables."""

from __future__ import annotations

from datetime import date
from functools import cache
from math import asin, cos, radians, sin, sqrt

import numpy as np
import pytest

from tests.conftest import data_root
from tripflow.operators.rebalancing import cheapest_moves, rebalancing_plan
from tripflow.plans import trip_jobs


def least_cost(cost, spare, missing):
    """Tries every giver for every missing bike, or every taker for every spare one."""
    if sum(spare) < sum(missing):
        cost, spare, missing = cost.T, missing, spare
    wanted = [j for j, n in enumerate(missing) for _ in range(n)]

    @cache
    def best(at, left):
        if at == len(wanted):
            return 0
        return min(int(cost[i, wanted[at]]) + best(at + 1, left[:i] + (n - 1,) + left[i + 1:]) for i, n in enumerate(left) if n)

    return best(0, tuple(int(n) for n in spare))


def test_moves_cost_the_least():
    rng = np.random.default_rng(3)
    for _ in range(300):
        givers, takers = rng.integers(1, 5, 2)
        cost = rng.integers(0, 12, (givers, takers))
        spare, missing = rng.integers(1, 4, givers), rng.integers(1, 4, takers)
        moved = cheapest_moves(cost, spare, missing)
        assert (moved >= 0).all() and (moved.sum(1) <= spare).all() and (moved.sum(0) <= missing).all()
        assert moved.sum() == min(spare.sum(), missing.sum())
        assert (moved * cost).sum() == least_cost(cost, spare, missing)


def test_days_with_odd_stations(spark):
    """Made-up stations: two in one place, and some without coordinates."""
    places = spark.createDataFrame(
        [(1, 60.0, 24.0), (2, 60.0, 24.0), (3, 60.0, 25.0), (4, None, 24.0), (5, float("nan"), 24.0)],
        "station_id long, lat double, lon double")
    first, second, third = date(2020, 5, 1), date(2020, 5, 2), date(2020, 5, 3)
    needs = spark.createDataFrame(
        [(1, first, 3), (2, first, -1), (3, first, -1), (4, first, -9), (6, first, -9),
         (1, second, 2), (2, second, 0), (4, third, 1), (5, third, 2), (3, third, -3)],
        "station_id long, date date, net_change long")
    rows = sorted(map(tuple, rebalancing_plan(needs, places).collect()))
    half = cos(radians(60)) ** 2 * sin(radians(0.5)) ** 2
    assert rows == [(first, 1, 2, 1, 0.0), (first, 1, 3, 1, pytest.approx(2 * 6371 * asin(sqrt(half))))]
    assert rebalancing_plan(needs.limit(0), places).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_plan_keeps_its_rules(spark, scale):
    root = data_root(scale)
    plan = trip_jobs.rebalancing_plan(spark, root).toPandas()
    assert not plan.duplicated(["date", "from_station_id", "to_station_id"]).any() and (plan.bikes > 0).all()
    places = trip_jobs.station_directory(spark, root).where("lat IS NOT NULL AND lon IS NOT NULL")
    drift = trip_jobs.station_dock_needs(spark, root).join(places, "station_id", "left_semi").toPandas()
    change = drift.set_index(["date", "station_id"]).net_change
    given, taken = (plan.groupby(["date", side]).bikes.sum().rename_axis(["date", "station_id"])
                    for side in ("from_station_id", "to_station_id"))
    assert (given <= change.reindex(given.index)).all() and (taken <= -change.reindex(taken.index)).all()
    smaller = np.minimum(change.clip(lower=0).groupby("date").sum(), (-change).clip(lower=0).groupby("date").sum())
    moved = plan.groupby("date").bikes.sum()
    assert moved.to_dict() == smaller[smaller > 0].to_dict()
