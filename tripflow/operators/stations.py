"""Per-station counts over valid trips.

A trip is an edge from its departure station to its return station, so
departures are out-degree and returns in-degree. Counting both sides reads the
trips once: each trip becomes two (station, side) rows that a single
aggregation sums, with partial aggregation before the shuffle, so a station
taking a large share of all trips costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tripflow.functions.names import present_name
from tripflow.operators.trips import PERIOD, departure_date


def _sides(dep_name: str, ret_name: str) -> Column:
    """Two rows per trip: (name, 1, 0) for the departure and (name, 0, 1) for the return."""
    return F.inline(F.array(
        F.struct(present_name(dep_name).alias("station_name"), F.lit(1).alias("_dep"), F.lit(0).alias("_ret")),
        F.struct(present_name(ret_name).alias("station_name"), F.lit(0).alias("_dep"), F.lit(1).alias("_ret")),
    ))


def station_counts(valid: DataFrame, by: str | Column = PERIOD,
                   dep_name: str = "departure_name", ret_name: str = "return_name",
                   by_name: str = PERIOD, keep_side: bool = False) -> DataFrame:
    """Departures and returns per ``by`` and station name, in one scan and one shuffle.

    A return belongs to its trip's ``by`` value (the departure month or date).
    A missing name (NULL or empty) gives up to two NULL-name rows per ``by``:
    one holding the departures without a name and one holding the returns
    without a name, the result of an outer join on names. ``keep_side`` keeps
    the column telling those two apart (``side``: 0 departures, 1 returns, NULL
    for named rows), which makes (by, station_name, side) a key.
    """
    by_col = F.col(by) if isinstance(by, str) else by
    sides = valid.select(by_col.alias(by_name), _sides(dep_name, ret_name))
    # Unnamed departures and unnamed returns stay apart: they group on their side.
    null_side = F.when(F.col("station_name").isNull(), F.col("_ret"))
    counts = (sides.groupBy(by_name, "station_name", null_side.alias("side"))
              .agg(F.sum("_dep").cast("bigint").alias("departure_count"),
                   F.sum("_ret").cast("bigint").alias("return_count")))
    return counts if keep_side else counts.drop("side")


def station_metrics(valid: DataFrame) -> DataFrame:
    """Monthly departures and returns per station name (the flagship count)."""
    return station_counts(valid).select(PERIOD, "station_name", "departure_count", "return_count")


def station_metrics_join_form(valid: DataFrame) -> DataFrame:
    """Same result as ``station_metrics`` as two aggregates under a full outer join.

    Kept to check the one-scan form against; it reads the trips twice.
    """
    dep = (valid.groupBy(PERIOD, present_name("departure_name").alias("station_name"))
           .agg(F.count(F.lit(1)).alias("departure_count")).alias("d"))
    ret = (valid.groupBy(PERIOD, present_name("return_name").alias("station_name"))
           .agg(F.count(F.lit(1)).alias("return_count")).alias("r"))
    cond = (F.col("d.period") == F.col("r.period")) & (F.col("d.station_name") == F.col("r.station_name"))
    joined = dep.join(ret, cond, "full")
    return joined.select(
        F.coalesce(F.col("d.period"), F.col("r.period")).alias(PERIOD),
        F.coalesce(F.col("d.station_name"), F.col("r.station_name")).alias("station_name"),
        F.coalesce(F.col("departure_count"), F.lit(0)).cast("bigint").alias("departure_count"),
        F.coalesce(F.col("return_count"), F.lit(0)).cast("bigint").alias("return_count"),
    )


def with_net_flow(counts: DataFrame) -> DataFrame:
    named = counts.where(F.col("station_name").isNotNull())
    return named.withColumn("net_flow", F.col("departure_count") - F.col("return_count"))


def station_net_flow(valid: DataFrame) -> DataFrame:
    """Departures minus returns per month and named station."""
    return with_net_flow(station_metrics(valid))


def daily_station_net_flow(valid: DataFrame) -> DataFrame:
    """Departures, returns and their difference per departure date and named station."""
    counts = station_counts(valid, by=departure_date(), by_name="date")
    return with_net_flow(counts).select("date", "station_name", "departure_count", "return_count", "net_flow")


def top_stations_per_month(metrics: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest departure stations of each month, ranked from 1.

    The rank filter lets Spark keep only the top rows of each month before the
    window's shuffle (a window group limit).
    """
    w = Window.partitionBy(PERIOD).orderBy(F.col("departure_count").desc(), F.col("station_name").asc())
    ranked = (metrics.where(F.col("station_name").isNotNull())
              .withColumn("rank", F.row_number().over(w)))
    return ranked.where(F.col("rank") <= k).select(PERIOD, "rank", "station_name", "departure_count")


def station_pair_counts(valid: DataFrame) -> DataFrame:
    """Trips per month between each pair of named stations (origin-destination matrix)."""
    dep, ret = present_name("departure_name"), present_name("return_name")
    return (valid.where(dep.isNotNull() & ret.isNotNull())
            .groupBy(PERIOD, "departure_name", "return_name")
            .agg(F.count(F.lit(1)).alias("trip_count")))


def top_routes_per_month(pairs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most travelled directed routes of each month, ranked from 1."""
    w = Window.partitionBy(PERIOD).orderBy(F.col("trip_count").desc(), F.col("departure_name").asc(),
                                           F.col("return_name").asc())
    ranked = pairs.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(PERIOD, "rank", "departure_name", "return_name", "trip_count")


def round_trip_share(valid: DataFrame) -> DataFrame:
    """Per named departure station: trips, trips back to the same station, and the share."""
    dep = present_name("departure_name")
    return (valid.where(dep.isNotNull())
            .groupBy(F.col("departure_name").alias("station_name"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(F.col("return_name") == F.col("departure_name")).alias("round_trips"))
            .withColumn("share", F.col("round_trips") / F.col("trips")))


def hourly_departures(valid: DataFrame) -> DataFrame:
    """Departures per named station and hour of day over the whole history."""
    return (valid.where(present_name("departure_name").isNotNull())
            .groupBy(F.col("departure_name").alias("station_name"), F.hour("departure").alias("hour"))
            .agg(F.count(F.lit(1)).alias("departures")))


def distinct_stations(valid: DataFrame) -> DataFrame:
    """Distinct named departure stations per month (exact)."""
    return valid.groupBy(PERIOD).agg(F.count_distinct(present_name("departure_name")).alias("stations"))


def approx_distinct_stations(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct named departure stations per month with HyperLogLog++ (fixed memory per month)."""
    return valid.groupBy(PERIOD).agg(
        F.approx_count_distinct(present_name("departure_name"), rsd).alias("approx_stations"))


def busiest_stations(valid: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Departure stations taking at least ``min_share`` of all valid trips.

    Counts are exact per name. The per-name counts (unnamed trips as one
    row) are checkpointed, and the total is their sum, so the trips are read
    once.
    """
    counts = (valid.groupBy(present_name("departure_name").alias("station_name"))
              .agg(F.count(F.lit(1)).alias("est_departures"))).checkpoint()
    total = counts.select(F.sum("est_departures")).scalar()
    return (counts.where(F.col("station_name").isNotNull() & (F.col("est_departures") >= F.lit(min_share) * total))
            .withColumn("share_est", F.col("est_departures") / total))


def station_month_over_month(metrics: DataFrame) -> DataFrame:
    """Each station's monthly departures next to the previous calendar month's.

    Each (month, station) row is sent to its own month as the current count
    and to the following calendar month as that month's previous count; one
    aggregation pairs them, so the counts are not joined with themselves.
    Months with no row (April after the previous October) give NULL.
    """
    cur = metrics.where(F.col("station_name").isNotNull() & (F.col("departure_count") > 0))
    month_start = F.to_date(F.concat(F.col(PERIOD), F.lit("-01")))
    following = F.date_format(F.add_months(month_start, 1), "yyyy-MM")
    sent = cur.select("station_name", F.inline(F.array(
        F.struct(F.col(PERIOD).alias(PERIOD), F.col("departure_count").alias("_cur"),
                 F.lit(None).cast("bigint").alias("_prev")),
        F.struct(following.alias(PERIOD), F.lit(None).cast("bigint").alias("_cur"),
                 F.col("departure_count").alias("_prev")))))
    paired = sent.groupBy(PERIOD, "station_name").agg(F.max("_cur").alias("departure_count"),
                                                      F.max("_prev").alias("prev_departure_count"))
    return (paired.where(F.col("departure_count").isNotNull())
            .select(PERIOD, "station_name", "departure_count", "prev_departure_count",
                    (F.col("departure_count") - F.col("prev_departure_count")).alias("change")))
