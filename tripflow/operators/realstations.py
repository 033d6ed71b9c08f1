"""Monthly counts per real station, known by its id and not by how its name is spelt."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tripflow.functions.names import folded_name
from tripflow.operators.trips import PERIOD


def counts_by_id(valid: DataFrame, directory: DataFrame) -> DataFrame:
    """Departures and returns per month and station id, with the name that ``directory`` has for it.

    A side of a trip without an id belongs to the station whose id is the only one that its name
    occurs with anywhere, spelling apart. Sides that belong to none are counted in one row a month
    without id and name. Sides are reduced to counts before names are folded and matched.
    """
    def side(kind: str, out: int) -> F.Column:
        return F.struct(F.col(f"{kind}_id").alias("station_id"), F.col(f"{kind}_name").alias("name"),
                        F.lit(out).alias("departs"), F.lit(1 - out).alias("returns"))

    sides = valid.select(PERIOD, F.inline(F.array(side("departure", 1), side("return", 0))))
    spelt = sides.groupBy(PERIOD, "station_id", "name").agg(F.sum("departs").alias("departs"), F.sum("returns").alias("returns"))
    folded = folded_name("name")
    counts = spelt.withColumn("name", F.when(folded != "", folded))
    owners = (counts.dropna(subset=["station_id", "name"]).groupBy("name")
              .agg(F.min("station_id").alias("owner"), F.max("station_id").alias("other")).where("owner = other"))
    found = counts.join(owners.select("name", "owner"), "name", "left").groupBy(
        PERIOD, F.coalesce("station_id", "owner").alias("station_id")).agg(
        F.sum("departs").alias("departure_count"), F.sum("returns").alias("return_count"))
    return found.join(directory.select("station_id", F.col("name").alias("station_name")), "station_id", "left").select(
        PERIOD, "station_id", "station_name", "departure_count", "return_count")
