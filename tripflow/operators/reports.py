"""Trip reports: daily figures, distributions, profiles and audits.

Every report is one or two aggregations over the valid trips; totals used for
shares are scalar subqueries rather than joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tripflow.functions.names import folded_name, present_name
from tripflow.functions.times import parse_timestamp
from tripflow.operators.trips import PERIOD, departure_date

# Trip columns averaged into the daily figures, by output name.
DAILY_MEASURES = {
    "avg_distance": "distance_m",
    "avg_duration": "duration_s",
    "avg_speed": "avg_speed_kmh",
    "avg_temperature": "air_temp_c",
}


def _means(measures: dict[str, str]) -> list[Column]:
    return [F.avg(F.col(src)).alias(out) for out, src in measures.items()]


def daily_metrics(valid: DataFrame, measures: dict[str, str] | None = None) -> DataFrame:
    """Mean of each measure per departure date, ignoring NULLs (the BI workbook's table)."""
    return valid.groupBy(departure_date().alias("date")).agg(*_means(measures or DAILY_MEASURES))


def station_daily_metrics(valid: DataFrame) -> DataFrame:
    """Daily trips and means per named departure station."""
    return (valid.where(present_name("departure_name").isNotNull())
            .groupBy(departure_date().alias("date"), F.col("departure_name").alias("station_name"))
            .agg(F.count(F.lit(1)).alias("trips"), *_means(DAILY_MEASURES)))


def trip_periods(valid: DataFrame) -> DataFrame:
    return valid.groupBy(PERIOD).agg(F.count(F.lit(1)).alias("trip_count"))


def duration_percentiles(valid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of duration per month.

    ``percentile_approx`` keeps a bounded sketch per month, so a busy month
    costs no more memory than a quiet one; rank error is at most n/accuracy.
    """
    q = F.percentile_approx("duration_s", [0.5, 0.9], accuracy)
    return (valid.where(F.col("duration_s").isNotNull())
            .groupBy(PERIOD)
            .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
            .select(PERIOD, "trips", F.col("_q")[0].alias("p50_duration_s"), F.col("_q")[1].alias("p90_duration_s")))


def distance_histogram(valid: DataFrame, width: int = 500, bins: int = 20) -> DataFrame:
    """Trips per month in ``width``-metre distance bins; the last bin is open, -1 is negative."""
    d = F.col("distance_m")
    b = (F.when(d < 0, F.lit(-1))
         .when(d >= width * bins, F.lit(bins))
         .otherwise(F.floor(d / width)).cast("int"))
    return (valid.where(d.isNotNull())
            .groupBy(PERIOD, b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("trips"))
            .select(PERIOD, "bin", F.when(F.col("bin") >= 0, F.col("bin") * width).cast("int").alias("bin_start_m"),
                    "trips"))


def temperature_bands(valid: DataFrame, width: int = 5) -> DataFrame:
    """Trips and mean duration per month and ``width``-degree air temperature band."""
    band = (F.floor(F.col("air_temp_c") / width) * width).cast("int")
    return (valid.groupBy(PERIOD, band.alias("band_c"))
            .agg(F.count(F.lit(1)).alias("trips"), F.avg("duration_s").alias("avg_duration_s")))


def file_month(path: str | Column) -> Column:
    """The first path segment of the form yyyy-MM, or NULL."""
    p = F.col(path) if isinstance(path, str) else path
    m = F.regexp_extract(p, r"(^|/)(\d{4}-\d{2})(/|$)", 2)
    return F.when(m != "", m)


def late_trips(valid: DataFrame) -> DataFrame:
    """Per month: valid trips, those that landed in a later month's export, last landing time."""
    late = file_month("src_file") > F.col(PERIOD)
    return valid.groupBy(PERIOD).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_trips"),
        F.max("loaded_at").alias("last_loaded_at"))


def weekday_hour_profile(valid: DataFrame) -> DataFrame:
    """Trips per ISO weekday (1 = Monday) and hour, with each cell's share of all trips.

    There are at most 7 x 24 cells, so the total is a window over all cells:
    the trips are read once and the window sees at most 168 rows.
    """
    weekday = (F.weekday("departure") + 1).cast("int")
    cells = (valid.groupBy(weekday.alias("weekday"), F.hour("departure").alias("hour"))
             .agg(F.count(F.lit(1)).alias("trips")))
    return cells.withColumn("share", F.col("trips") / F.sum("trips").over(Window.partitionBy()))


def daily_trip_counts_rolling(valid: DataFrame, days: int = 7) -> DataFrame:
    """Trips per date with a trailing ``days``-day average (missing days count 0).

    Each date's count is sent to the ``days`` dates whose window holds it
    (offset 0 is the date itself) and one aggregation sums them, so no window
    runs over the whole series in one task and the counts are not joined back.
    """
    daily = valid.groupBy(departure_date().alias("_day")).agg(F.count(F.lit(1)).alias("_n"))
    spread = daily.select("_n", F.posexplode(F.sequence(F.col("_day"), F.date_add(F.col("_day"), days - 1)))
                          .alias("_offset", "date"))
    sums = spread.groupBy("date").agg(F.sum("_n").alias("_sum"),
                                      F.max(F.when(F.col("_offset") == 0, F.col("_n"))).alias("trip_count"))
    return (sums.where(F.col("trip_count").isNotNull())
            .select("date", "trip_count", (F.col("_sum") / F.lit(float(days))).alias("avg_7d")))


def monthly_kpis(valid: DataFrame) -> DataFrame:
    """One summary row per month."""
    dep = present_name("departure_name")
    round_trip = present_name("return_name") == F.col("departure_name")
    return valid.groupBy(PERIOD).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_distinct(dep).alias("stations"),
        (F.coalesce(F.sum("distance_m"), F.lit(0.0)) / 1000.0).alias("total_distance_km"),
        F.avg("duration_s").alias("avg_duration_s"),
        F.avg("avg_speed_kmh").alias("avg_speed_kmh"),
        F.count_if(F.coalesce(round_trip, F.lit(False))).alias("round_trips"),
    )


def route_duration_stats(valid: DataFrame) -> DataFrame:
    """Trips and mean duration and distance per directed pair of named stations."""
    named = present_name("departure_name").isNotNull() & present_name("return_name").isNotNull()
    return (valid.where(named)
            .groupBy("departure_name", "return_name")
            .agg(F.count(F.lit(1)).alias("trips"), F.avg("duration_s").alias("avg_duration_s"),
                 F.avg("distance_m").alias("avg_distance_m")))


def trip_file_audit(trips: DataFrame) -> DataFrame:
    """Per export file: rows, valid and dropped rows, repeated lines, landing times."""
    valid = parse_timestamp("departure").isNotNull()
    return (trips.groupBy("src_file")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(valid).alias("valid_rows"),
                 F.count_distinct("src_line").alias("_lines"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"))
            .select("src_file", "rows", "valid_rows", (F.col("rows") - F.col("valid_rows")).alias("dropped_rows"),
                    (F.col("rows") - F.col("_lines")).alias("repeated_rows"), "first_loaded_at", "last_loaded_at"))


# Identity of a trip when the same trip is delivered more than once.
TRIP_IDENTITY = ["departure", "return_time", "departure_id", "return_id", "departure_name", "return_name",
                 "distance_m", "duration_s"]


def dedup_trips(trips: DataFrame) -> DataFrame:
    """One row per distinct trip: the first landed copy and the number of copies.

    Grouping treats NULLs as equal; the first copy is the smallest
    (loaded_at, src_file, src_line).
    """
    first = F.min(F.struct("loaded_at", "src_file", "src_line")).alias("_first")
    agg = trips.groupBy(*TRIP_IDENTITY).agg(first, F.count(F.lit(1)).alias("copies"))
    return agg.select(F.col("_first.src_file").alias("src_file"), F.col("_first.src_line").alias("src_line"),
                      "departure", "return_time", "departure_id", "return_id", "departure_name", "return_name",
                      "distance_m", "duration_s", F.col("_first.loaded_at").alias("loaded_at"), "copies")


def station_directory(trips: DataFrame) -> DataFrame:
    """Per station id: most common name and coordinates, trips out and in.

    Each trip is read once and counted as its departure side and its return
    side. The sides are reduced to (id, name, lat, lon) counts; one
    grouping-sets aggregation then counts names per id and coordinates per id
    together, and a last aggregation per id picks the modes and totals.
    """
    sides = trips.select(F.inline(F.array(
        F.struct(F.col("departure_id").alias("station_id"), F.col("departure_name").alias("name"),
                 F.col("departure_lat").alias("lat"), F.col("departure_lon").alias("lon"),
                 F.lit(1).alias("_out"), F.lit(0).alias("_in")),
        F.struct(F.col("return_id").alias("station_id"), F.col("return_name").alias("name"),
                 F.col("return_lat").alias("lat"), F.col("return_lon").alias("lon"),
                 F.lit(0).alias("_out"), F.lit(1).alias("_in")))))
    combos = (sides.where(F.col("station_id").isNotNull())
              .groupBy("station_id", "name", "lat", "lon")
              .agg(F.sum("_out").alias("_out"), F.sum("_in").alias("_in"), F.count(F.lit(1)).alias("_n")))
    # ``_by_name`` is 0 for (station_id, name) groups and 1 for (station_id, lat, lon) groups.
    sets = (combos.groupingSets([["station_id", "name"], ["station_id", "lat", "lon"]], "station_id", "name",
                                "lat", "lon")
            .agg(F.sum("_out").alias("_out"), F.sum("_in").alias("_in"), F.sum("_n").alias("_n"),
                 F.grouping("name").alias("_by_name")))
    by_name = F.col("_by_name") == 0
    by_place = F.col("_by_name") == 1
    named = by_name & present_name("name").isNotNull()
    placed = by_place & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    name_rank = F.when(named, F.struct((-F.col("_n")).alias("_k"), F.col("name").alias("_t")))
    place_rank = F.when(placed, F.struct((-F.col("_n")).alias("_k"), F.col("lat").alias("_a"),
                                         F.col("lon").alias("_b")))
    return (sets.groupBy("station_id")
            .agg(F.min_by(F.col("name"), name_rank).alias("name"),
                 F.min_by(F.struct("lat", "lon"), place_rank).alias("_ll"),
                 F.sum(F.when(by_name, F.col("_out"))).cast("bigint").alias("trips_out"),
                 F.sum(F.when(by_name, F.col("_in"))).cast("bigint").alias("trips_in"))
            .select("station_id", "name", F.col("_ll.lat").alias("lat"), F.col("_ll.lon").alias("lon"),
                    "trips_out", "trips_in"))


def station_name_variants(trips: DataFrame) -> DataFrame:
    """Per departure station id: exact spellings, folded spellings, and the top name.

    Rows are first reduced to (id, name) counts; only those distinct pairs are
    folded (NFC, trimmed, lower-cased).
    """
    pairs = (trips.where(F.col("departure_id").isNotNull() & present_name("departure_name").isNotNull())
             .groupBy("departure_id", "departure_name").agg(F.count(F.lit(1)).alias("_n")))
    folded = pairs.withColumn("_folded", folded_name("departure_name"))
    top = F.min_by(F.struct(F.col("departure_name").alias("name"), F.col("_n").alias("rows")),
                   F.struct((-F.col("_n")).alias("_k"), F.col("departure_name").alias("_t")))
    return (folded.groupBy("departure_id")
            .agg(F.count(F.lit(1)).alias("variants"), F.count_distinct("_folded").alias("normalized_variants"),
                 top.alias("_top"))
            .select("departure_id", "variants", "normalized_variants", F.col("_top.name").alias("top_name"),
                    F.col("_top.rows").alias("top_name_rows")))
