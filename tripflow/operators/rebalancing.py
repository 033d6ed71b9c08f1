"""Which stations give bikes to which others, so that a day ends as it began.

Days are planned apart from each other, many at a time. A day's plan needs one row for each
station, however many trips there were, and a table of distances between the stations that
have bikes to give and those that lack some.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

EARTH_RADIUS_KM = 6371.0
PLAN = "date DATE, from_station_id BIGINT, to_station_id BIGINT, bikes BIGINT, distance_km DOUBLE"
UNREACHED = np.iinfo(np.int64).max // 4


def distances_km(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
    """Great-circle distances from each place of ``a`` to each of ``b``, both with lat and lon in degrees."""
    lat_a, lon_a = np.radians(a[["lat", "lon"]].to_numpy(float)).T[:, :, None]
    lat_b, lon_b = np.radians(b[["lat", "lon"]].to_numpy(float)).T[:, None, :]
    half = np.sin((lat_a - lat_b) / 2) ** 2 + np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_a - lon_b) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.clip(half, 0, 1)))


def _cheapest_way(extra: np.ndarray, ahead: np.ndarray, moved: np.ndarray, spare: np.ndarray,
                  missing: np.ndarray) -> tuple[list[tuple[int, int]], np.ndarray, np.ndarray, int]:
    """The cheapest way to bring one more bike to a taker that misses some, and what it cost to get everywhere.

    The way is (giver, taker) pairs, last one first. Between two pairs, the giver of the later one
    stops giving to the taker of the earlier one. Places that cost more than the way's end aren't searched.
    """
    to_giver, to_taker = np.where(spare > 0, 0, UNREACHED), np.full(len(missing), UNREACHED)
    giver_of, freed_by = np.full(len(missing), -1), np.full(len(spare), -1)
    givers, every_taker = np.flatnonzero(spare > 0), np.arange(len(missing))
    while givers.size:
        new = to_giver[givers, None] + extra[givers]
        best = new.argmin(axis=0)
        new = new[best, every_taker]
        takers = np.flatnonzero(new < to_taker)
        to_taker[takers], giver_of[takers] = new[takers], givers[best[takers]]
        ends = np.where(missing > 0, to_taker + ahead, UNREACHED)
        end = int(ends.argmin())
        takers = takers[to_taker[takers] < ends[end]]
        if not takers.size:
            break
        # Giving up a move that was cheapest costs nothing extra.
        back = np.where(moved[:, takers] > 0, to_taker[takers], UNREACHED)
        best = back.argmin(axis=1)
        back = back[np.arange(len(spare)), best]
        givers = np.flatnonzero(back < to_giver)
        to_giver[givers], freed_by[givers] = back[givers], takers[best[givers]]
    way, taker = [], end
    while taker >= 0:
        giver = int(giver_of[taker])
        way.append((giver, taker))
        taker = int(freed_by[giver])
    return way, np.minimum(to_giver, ends[end]), np.minimum(to_taker, ends[end]), int(ends[end])


def cheapest_moves(cost: np.ndarray, spare: np.ndarray, missing: np.ndarray) -> np.ndarray:
    """Bikes to move from each giver to each taker: as many as possible, at the least total cost.

    Costs are whole numbers, so that sums compare exactly. Each step takes the cheapest way left,
    which may redirect bikes moved before; so every total on the way is the least for its number of bikes.
    """
    moved, spare, missing = np.zeros(cost.shape, np.int64), spare.copy(), missing.copy()
    # What a pair costs beyond the cheapest way to its taker, and a taker beyond the cheapest one so far.
    extra, ahead = cost.copy(), np.zeros(len(missing), np.int64)
    while spare.any() and missing.any():
        way, to_giver, to_taker, to_end = _cheapest_way(extra, ahead, moved, spare, missing)
        extra += to_giver[:, None] - to_taker
        ahead += to_taker - to_end
        redirected = [(giver, taker) for (giver, _), (_, taker) in zip(way, way[1:])]
        bikes = min(spare[way[-1][0]], missing[way[0][1]], *(moved[pair] for pair in redirected))
        for pair in way:
            moved[pair] += bikes
        for pair in redirected:
            moved[pair] -= bikes
        spare[way[-1][0]] -= bikes
        missing[way[0][1]] -= bikes
    return moved


def _plan_day(stations: pd.DataFrame) -> pd.DataFrame:
    stations = stations.sort_values("station_id")
    givers, takers = stations[stations.net_change > 0], stations[stations.net_change < 0]
    km = distances_km(givers, takers)
    moved = cheapest_moves(np.rint(km * 1e6).astype(np.int64), givers.net_change.to_numpy(), -takers.net_change.to_numpy())
    giver, taker = moved.nonzero()
    return pd.DataFrame({
        "date": stations.date.iloc[0], "from_station_id": givers.station_id.to_numpy()[giver],
        "to_station_id": takers.station_id.to_numpy()[taker], "bikes": moved[giver, taker], "distance_km": km[giver, taker]})


def rebalancing_plan(needs: DataFrame, directory: DataFrame) -> DataFrame:
    """Per date, the bikes to move between stations over the least total distance.

    ``needs`` has station_id, date and net_change, the bikes that a station gained over the day;
    ``directory`` has each station's lat and lon. Stations without a place are left out. If more
    bikes are spare than missing, or the other way round, the smaller number moves.
    """
    placed = directory.where("abs(lat) + abs(lon) < double('infinity')").select("station_id", "lat", "lon")
    drift = needs.where("net_change <> 0").select("date", "station_id", "net_change").join(placed, "station_id")
    # Planning is work for processors on few bytes; a fixed number of partitions keeps days from being put together.
    tasks = int(needs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return drift.repartition(tasks, "date").groupBy("date").applyInPandas(_plan_day, PLAN)
