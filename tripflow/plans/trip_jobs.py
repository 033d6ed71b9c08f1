"""Trip jobs: each reads the input tables below a root folder and returns a DataFrame.

Jobs whose purpose includes persisting a result (a month-partitioned dataset,
metrics CSVs, a quarantine table, the BI file) write it below a fresh folder
of the session's shared checkpoint location and return what was written,
read back with an explicit schema.
"""

from __future__ import annotations

import logging
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from tripflow.functions.keys import metrics_key, raw_key
from tripflow.functions.times import month_of_valid_text, parse_timestamp
from tripflow.operators import fleet, realstations, rebalancing, reports, stations, timeline, trips
from tripflow.session import apply_job_settings, work_dir
from tripflow.sinks.files import (
    ensure_apart, read_by_month, read_single_csv, write_by_month, write_single_csv,
)
from tripflow.sources.tables import read_table

log = logging.getLogger(__name__)

TRIPS_TABLE = "bike_trips"

SPLIT_SCHEMA = ("src_file STRING, src_line BIGINT, departure TIMESTAMP_NTZ, return_time STRING, departure_id BIGINT, "
                "departure_name STRING, return_id BIGINT, return_name STRING, distance_m DOUBLE, duration_s DOUBLE, "
                "avg_speed_kmh DOUBLE, departure_lat DOUBLE, departure_lon DOUBLE, return_lat DOUBLE, "
                "return_lon DOUBLE, air_temp_c DOUBLE, loaded_at TIMESTAMP_NTZ, period STRING")
METRICS_SCHEMA = "station_name STRING, departure_count BIGINT, return_count BIGINT, period STRING"
DAILY_SCHEMA = "date DATE, avg_distance DOUBLE, avg_duration DOUBLE, avg_speed DOUBLE, avg_temperature DOUBLE"


def _trips(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    apply_job_settings(spark)
    return read_table(spark, root, TRIPS_TABLE, columns)


def _valid(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return trips.valid_trips(_trips(spark, root, columns))


# --- splitting --------------------------------------------------------------

def split_by_month(raw: DataFrame, dst: str, fmt: str = "parquet") -> dict[str, int]:
    """Parse departures, drop rows without a valid one, write by month; report counts.

    Only the months present in this run are replaced. The counts are taken
    while writing, in the same pass.
    """
    trips.require_columns(raw, [trips.DEPARTURE])
    ensure_apart(raw, dst)
    obs = Observation("split_by_month")
    parsed = raw.withColumn("_ts", parse_timestamp(trips.DEPARTURE))
    observed = parsed.observe(obs, F.count(F.lit(1)).alias("rows_loaded"),
                              F.count_if(F.col("_ts").isNull()).alias("rows_dropped"))
    valid = (observed.where(F.col("_ts").isNotNull())
             .withColumn(trips.PERIOD, month_of_valid_text(trips.DEPARTURE))
             .withColumn(trips.DEPARTURE, F.col("_ts")).drop("_ts"))
    write_by_month(valid, dst, fmt)
    counts = {k: int(v) for k, v in obs.get.items()}
    counts["rows_kept"] = counts.get("rows_loaded", 0) - counts.get("rows_dropped", 0)
    log.info("split_by_month into %s: %s", dst, counts)
    return counts


def split_trips_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Valid trips of the whole table, written as a month-partitioned dataset and read back."""
    dst = work_dir(spark, "monthly-trips")
    split_by_month(_trips(spark, root), dst)
    return read_by_month(spark, dst, SPLIT_SCHEMA)


def split_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return trips.split_counts(_trips(spark, root, ["departure"]))


def trip_periods(spark: SparkSession, root: str) -> DataFrame:
    return reports.trip_periods(_valid(spark, root, ["departure"]))


def trips_for_period(spark: SparkSession, root: str, period: str = "2019-07") -> DataFrame:
    """Valid trips of one month. A trip of month ``period`` has departure text containing
    it, so that cheap test (pushed to the Parquet reader) runs before the parse."""
    raw = _trips(spark, root).where(F.col(trips.DEPARTURE).contains(period))
    return trips.filter_period(trips.valid_trips(raw), period)


def parse_departure_times(spark: SparkSession, root: str) -> DataFrame:
    df = _trips(spark, root, ["src_file", "src_line", "departure", "return_time"])
    return df.select("src_file", "src_line", "departure", parse_timestamp("departure").alias("departure_ts"),
                     parse_timestamp("return_time").alias("return_ts"))


def object_keys_for_periods(spark: SparkSession, root: str) -> DataFrame:
    periods = _valid(spark, root, ["departure"]).select(trips.PERIOD).distinct()
    return periods.select(trips.PERIOD, raw_key(trips.PERIOD).alias("raw_key"),
                          metrics_key(trips.PERIOD).alias("metrics_key"))


def quarantine_bad_departures(spark: SparkSession, root: str) -> DataFrame:
    """Rows dropped for a missing or unparseable departure, written to a quarantine table."""
    bad = trips.invalid_trips(_trips(spark, root, ["src_file", "src_line", "departure"]))
    dst = work_dir(spark, "quarantine")
    bad.write.mode("overwrite").parquet(dst)
    return bad.sparkSession.read.parquet(dst)


def rewrite_selected_months(spark: SparkSession, root: str, cutoff: str = "2020-01-01 00:00:00",
                            periods: tuple[str, ...] = ("2019-09", "2019-10")) -> DataFrame:
    """Split rows landed before ``cutoff``, then re-split only ``periods`` from all rows.

    The second write uses dynamic partition overwrite restricted to the
    chosen months, so every other month's files stay as first written.
    """
    raw = _trips(spark, root)
    dst = work_dir(spark, "rewrite-months")
    split_by_month(raw.where(F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz")), dst)
    # A chosen month with rows from the first pass has valid trips in the full
    # table too, so the dynamic overwrite replaces every such month.
    # Departure text holds its month, so that cheap test picks rows before the parse.
    likely = reduce(or_, (F.col(trips.DEPARTURE).contains(p) for p in periods))
    late = trips.valid_trips(raw.where(likely)).where(F.col(trips.PERIOD).isin(list(periods)))
    write_by_month(late, dst)
    return read_by_month(spark, dst, SPLIT_SCHEMA).select(
        "src_file", "src_line", "departure", "departure_name", "return_name", "loaded_at", "period")


# --- station counts ---------------------------------------------------------

NAME_COLUMNS = ["departure", "departure_name", "return_name"]


def write_metrics_csv(metrics: DataFrame, dst: str) -> None:
    """One header CSV per month under ``dst`` in ``period=yyyy-MM`` folders, replacing those months."""
    write_by_month(metrics, dst, fmt="csv", one_file_per_month=True)


def station_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Monthly departures and returns per station, published as metrics CSVs and read back."""
    metrics = stations.station_metrics(_valid(spark, root, NAME_COLUMNS))
    dst = work_dir(spark, "metrics") + "/metrics"
    write_metrics_csv(metrics.select("station_name", "departure_count", "return_count", trips.PERIOD), dst)
    back = read_by_month(spark, dst, METRICS_SCHEMA, fmt="csv")
    return back.select(trips.PERIOD, "station_name", "departure_count", "return_count")


def republish_metrics(spark: SparkSession, dataset: str, dst: str, periods: list[str]) -> DataFrame:
    """Recompute station metrics for ``periods`` from the month-partitioned trip dataset at
    ``dataset`` and republish them under ``dst``, replacing only those months.

    Only the chosen months' partitions are read.
    """
    monthly = read_by_month(spark, dataset, SPLIT_SCHEMA, periods=periods)
    metrics = stations.station_metrics(monthly)
    write_metrics_csv(metrics.select("station_name", "departure_count", "return_count", trips.PERIOD), dst)
    return read_by_month(spark, dst, METRICS_SCHEMA, fmt="csv", periods=periods).select(
        trips.PERIOD, "station_name", "departure_count", "return_count")


def station_metrics_for_periods(spark: SparkSession, root: str,
                                periods: tuple[str, ...] = ("2019-09", "2019-10")) -> DataFrame:
    """Split the trips of ``periods`` by month, then compute and publish the metrics of each."""
    base = work_dir(spark, "metrics-for-periods")
    likely = reduce(or_, (F.col(trips.DEPARTURE).contains(p) for p in periods))
    split_by_month(_trips(spark, root).where(likely), f"{base}/monthly")
    return republish_metrics(spark, f"{base}/monthly", f"{base}/metrics", list(periods))


def station_metrics_counts(spark: SparkSession, root: str) -> DataFrame:
    """The station counts alone, without publishing them (one scan, one shuffle)."""
    return stations.station_metrics(_valid(spark, root, NAME_COLUMNS))


def station_net_flow(spark: SparkSession, root: str) -> DataFrame:
    return stations.station_net_flow(_valid(spark, root, NAME_COLUMNS))


def daily_station_net_flow(spark: SparkSession, root: str) -> DataFrame:
    return stations.daily_station_net_flow(_valid(spark, root, NAME_COLUMNS))


def top_stations_per_month(spark: SparkSession, root: str) -> DataFrame:
    return stations.top_stations_per_month(stations.station_metrics(_valid(spark, root, NAME_COLUMNS)))


def station_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    return stations.station_pair_counts(_valid(spark, root, NAME_COLUMNS))


def top_routes_per_month(spark: SparkSession, root: str) -> DataFrame:
    return stations.top_routes_per_month(stations.station_pair_counts(_valid(spark, root, NAME_COLUMNS)))


def round_trip_share(spark: SparkSession, root: str) -> DataFrame:
    return stations.round_trip_share(_valid(spark, root, NAME_COLUMNS))


def hourly_departures_by_station(spark: SparkSession, root: str) -> DataFrame:
    return stations.hourly_departures(_valid(spark, root, ["departure", "departure_name"]))


def distinct_stations_per_month(spark: SparkSession, root: str) -> DataFrame:
    return stations.distinct_stations(_valid(spark, root, ["departure", "departure_name"]))


def approx_distinct_stations_per_month(spark: SparkSession, root: str) -> DataFrame:
    return stations.approx_distinct_stations(_valid(spark, root, ["departure", "departure_name"]))


def approx_busiest_stations(spark: SparkSession, root: str) -> DataFrame:
    return stations.busiest_stations(_valid(spark, root, ["departure", "departure_name"]))


def station_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    return stations.station_month_over_month(stations.station_metrics(_valid(spark, root, NAME_COLUMNS)))


# --- daily figures and reports ----------------------------------------------

def daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Daily means written as one CSV file for the BI workbook, and read back."""
    daily = reports.daily_metrics(_valid(spark, root))
    dst = work_dir(spark, "daily-metrics")
    write_single_csv(daily, dst)
    return read_single_csv(spark, dst, DAILY_SCHEMA)


def station_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    return reports.station_daily_metrics(_valid(spark, root))


def duration_percentiles_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.duration_percentiles(_valid(spark, root, ["departure", "duration_s"]))


def distance_histogram(spark: SparkSession, root: str) -> DataFrame:
    return reports.distance_histogram(_valid(spark, root, ["departure", "distance_m"]))


def trips_by_temperature_band(spark: SparkSession, root: str) -> DataFrame:
    return reports.temperature_bands(_valid(spark, root, ["departure", "air_temp_c", "duration_s"]))


def late_trips_by_period(spark: SparkSession, root: str) -> DataFrame:
    return reports.late_trips(_valid(spark, root, ["departure", "src_file", "loaded_at"]))


def weekday_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekday_hour_profile(_valid(spark, root, ["departure"]))


def daily_trip_counts_rolling(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_trip_counts_rolling(_valid(spark, root, ["departure"]))


def monthly_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_kpis(_valid(spark, root))


def route_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    return reports.route_duration_stats(_valid(spark, root))


def trip_file_audit(spark: SparkSession, root: str) -> DataFrame:
    return reports.trip_file_audit(_trips(spark, root, ["src_file", "src_line", "departure", "loaded_at"]))


def dedup_trips(spark: SparkSession, root: str) -> DataFrame:
    return reports.dedup_trips(_trips(spark, root))


def bikes_in_use_by_day(spark: SparkSession, root: str) -> DataFrame:
    return fleet.bikes_in_use(dedup_trips(spark, root))


def station_dock_needs(spark: SparkSession, root: str) -> DataFrame:
    return fleet.dock_needs(dedup_trips(spark, root))


def rebalancing_plan(spark: SparkSession, root: str) -> DataFrame:
    """Which stations give bikes to which others at the end of each day, to undo the day's drift."""
    return rebalancing.rebalancing_plan(station_dock_needs(spark, root), station_directory(spark, root))


def station_directory(spark: SparkSession, root: str) -> DataFrame:
    return reports.station_directory(_trips(spark, root))


def station_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return reports.station_name_variants(_trips(spark, root, ["departure_id", "departure_name"]))


def fill_missing_temperatures(spark: SparkSession, root: str) -> DataFrame:
    """Every valid trip with the temperature at its start, or the latest one measured before."""
    valid = _valid(spark, root, ["src_file", "src_line", "departure", "air_temp_c"])
    return timeline.fill_temperatures(valid.drop(trips.PERIOD))


def station_busy_spells(spark: SparkSession, root: str) -> DataFrame:
    """When bikes leave each station in quick succession, for timing refills and staff."""
    return timeline.busy_spells(_trips(spark, root, timeline.TRIP_KEY))


def station_metrics_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Monthly counts per real station, whatever its name is spelt like."""
    columns = ["departure", "departure_id", "departure_name", "return_id", "return_name"]
    return realstations.counts_by_id(_valid(spark, root, columns), station_directory(spark, root))
