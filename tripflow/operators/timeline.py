"""Questions about what came before: the latest temperature, and departures in quick succession.

Neither runs one window over a whole series. Rows are first counted by instant, then judged
within a day, and only what is left of each day meets across midnight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from tripflow.functions.names import present_name
from tripflow.functions.times import parse_timestamp

TRIP_KEY = ["departure", "return_time", "departure_id", "return_id", "departure_name", "return_name", "distance_m",
            "duration_s"]
GAP = "30 minutes"


def fill_temperatures(valid: DataFrame) -> DataFrame:
    """Trips with ``air_temp_c`` filled in, and ``reading_at``, when that temperature was measured.

    Every trip with a temperature is a reading for the whole city. A trip without one takes the
    latest at or before its departure, the lowest of those at one instant, however long ago; both
    columns are NULL if there is none. Trips with a temperature stay as they are and aren't shuffled.
    """
    reading = F.when(F.col("reading").isNotNull(), F.struct("reading", "departure"))
    instants = (valid.groupBy("departure").agg(F.min("air_temp_c").alias("reading"))
                .select("departure", F.to_date("departure").alias("date"), reading.alias("reading")))
    in_day = Window.partitionBy("date").orderBy("departure")
    # One row for each day carries its last reading on to later ones.
    last = F.last("last", True).over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1))
    days = instants.groupBy("date").agg(F.max_by("reading", F.col("reading.departure")).alias("last"))
    known = (instants.withColumn("in_day", F.last("reading", True).over(in_day))
             .join(days.select("date", last.alias("before")), "date")
             .select(F.col("departure").alias("asked_at"), F.coalesce("in_day", "before").alias("known")))
    columns = [c for c in valid.columns if c != "air_temp_c"]
    measured = valid.where(F.col("air_temp_c").isNotNull()).select(
        *columns, "air_temp_c", F.col("departure").alias("reading_at"))
    filled = valid.where(F.col("air_temp_c").isNull()).join(known, F.col("departure") == F.col("asked_at")).select(
        *columns, F.col("known.reading").alias("air_temp_c"), F.col("known.departure").alias("reading_at"))
    return measured.unionByName(filled)


def busy_spells(trips: DataFrame, gap: str = GAP) -> DataFrame:
    """Spells of two or more departures from a station, each less than ``gap`` after the one before.

    A trip that was delivered more than once counts once. Spells run on across midnight. A day
    of a station leaves at most one spell for each ``gap`` that fits into it, so few rows meet in
    the second step, however busy the station is.
    """
    named = trips.where(present_name("departure_name").isNotNull()).dropDuplicates(TRIP_KEY)
    instants = (named.select(F.col("departure_name").alias("station_name"), parse_timestamp("departure").alias("started_at"))
                .dropna().groupBy("station_name", "started_at").agg(F.count(F.lit(1)).alias("departures"))
                .withColumn("ended_at", F.col("started_at")))
    in_day = joined(instants.withColumn("date", F.to_date("started_at")), ["station_name", "date"], gap)
    return joined(in_day, ["station_name"], gap).where("departures > 1").select(
        "station_name", "started_at", "ended_at", "departures")


def joined(spells: DataFrame, by: list[str], gap: str) -> DataFrame:
    """Joins spells within ``by`` of which one starts less than ``gap`` after the other ends."""
    order = Window.partitionBy(*by).orderBy("started_at")
    apart = F.col("started_at") - F.lag("ended_at").over(order) >= F.expr(f"INTERVAL {gap}")
    numbered = spells.withColumn("apart", apart.cast("int")).withColumn("spell", F.coalesce(F.sum("apart").over(order), F.lit(0)))
    return numbered.groupBy(*by, "spell").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("departures").alias("departures"))
