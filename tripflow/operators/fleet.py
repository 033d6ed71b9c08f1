"""How many bikes and docks the trips need at once.

Starts and ends of trips become changes of a balance. Changes at one instant are
summed before the shuffle, and balances run within a day, so no window holds more
than the instants of one day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from tripflow.functions.times import parse_timestamp


def bikes_in_use(trips: DataFrame) -> DataFrame:
    """Per date: the most bikes in use at once, the first instant of that, and hours ridden.

    A bike is in use from its departure up to, but not including, its return. Trips
    without both times, or that don't end after they begin, are left out. A trip over
    midnight counts in each of its days with its part of it.
    """
    timed = trips.select(parse_timestamp("departure").alias("start"), parse_timestamp("return_time").alias("end"))
    last_day = F.to_date(F.col("end") - F.expr("INTERVAL '0.000001' SECOND"))
    days = timed.where("end > start").select(
        "start", "end", F.explode(F.sequence(F.to_date("start"), last_day)).alias("date"))
    midnight = F.col("date").cast("timestamp_ntz")
    parts = days.select("date", F.greatest("start", midnight).alias("start"),
                        F.least("end", F.date_add("date", 1).cast("timestamp_ntz")).alias("end"))
    seconds = F.expr("timestampdiff(MICROSECOND, start, end)")
    changes = parts.select("date", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), seconds.alias("used")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("bigint").alias("used")))))
    instants = changes.groupBy("date", "at").agg(F.sum("change").alias("change"), F.sum("used").alias("used"))
    in_use = F.sum("change").over(Window.partitionBy("date").orderBy("at"))
    return (instants.select("date", "at", "used", in_use.alias("bikes")).groupBy("date")
            .agg(F.max("bikes").alias("peak_bikes"), F.max_by("at", F.struct("bikes", -F.unix_micros(
                F.col("at").cast("timestamp")))).alias("peak_at"), (F.sum("used") / 3.6e9).alias("bike_hours")))


def dock_needs(trips: DataFrame) -> DataFrame:
    """Per station and date: bikes needed at midnight, free docks needed, and the change over the day.

    The balance is arrivals minus departures since midnight. An event without a
    station or a time is left out; the trip's other event still counts.
    """
    events = trips.select(F.inline(F.array(
        F.struct(F.col("departure_id").alias("station_id"), parse_timestamp("departure").alias("at"),
                 F.lit(-1).alias("change")),
        F.struct(F.col("return_id").alias("station_id"), parse_timestamp("return_time").alias("at"),
                 F.lit(1).alias("change"))))).dropna()
    instants = events.groupBy("station_id", F.to_date("at").alias("date"), "at").agg(F.sum("change").alias("change"))
    balance = F.sum("change").over(Window.partitionBy("station_id", "date").orderBy("at"))
    zero = F.lit(0).cast("bigint")
    return (instants.select("station_id", "date", "change", balance.alias("balance")).groupBy("station_id", "date")
            .agg(F.greatest(-F.min("balance"), zero).alias("bikes_needed"),
                 F.greatest(F.max("balance"), zero).alias("docks_needed"), F.sum("change").alias("net_change")))
