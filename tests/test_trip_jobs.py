"""Trip jobs against their reference SQL, on the small scale and on the odd-rows copy."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duckdb_result
from tests.conftest import TABLES, data_root
from tripflow.plans import trip_jobs as J, trip_sql as S, workbook_jobs as W

CASES = [
    ("split_trips_by_month", J.split_trips_by_month, S.SPLIT_TRIPS_BY_MONTH_SQL),
    ("station_metrics", J.station_metrics, S.STATION_METRICS_SQL),
    ("station_metrics_counts", J.station_metrics_counts, S.STATION_METRICS_SQL),
    ("trip_periods", J.trip_periods, S.TRIP_PERIODS_SQL),
    ("split_row_counts", J.split_row_counts, S.SPLIT_ROW_COUNTS_SQL),
    ("trips_for_period", J.trips_for_period, S.TRIPS_FOR_PERIOD_SQL),
    ("parse_departure_times", J.parse_departure_times, S.PARSE_DEPARTURE_TIMES_SQL),
    ("object_keys_for_periods", J.object_keys_for_periods, S.OBJECT_KEYS_FOR_PERIODS_SQL),
    ("quarantine_bad_departures", J.quarantine_bad_departures, S.QUARANTINE_BAD_DEPARTURES_SQL),
    ("daily_metrics", J.daily_metrics, S.DAILY_METRICS_SQL),
    ("station_daily_metrics", J.station_daily_metrics, S.STATION_DAILY_METRICS_SQL),
    ("distinct_stations_per_month", J.distinct_stations_per_month, S.DISTINCT_STATIONS_PER_MONTH_SQL),
    ("distance_histogram", J.distance_histogram, S.DISTANCE_HISTOGRAM_SQL),
    ("trips_by_temperature_band", J.trips_by_temperature_band, S.TRIPS_BY_TEMPERATURE_BAND_SQL),
    ("late_trips_by_period", J.late_trips_by_period, S.LATE_TRIPS_BY_PERIOD_SQL),
    ("station_net_flow", J.station_net_flow, S.STATION_NET_FLOW_SQL),
    ("daily_station_net_flow", J.daily_station_net_flow, S.DAILY_STATION_NET_FLOW_SQL),
    ("top_stations_per_month", J.top_stations_per_month, S.TOP_STATIONS_PER_MONTH_SQL),
    ("station_pair_counts", J.station_pair_counts, S.STATION_PAIR_COUNTS_SQL),
    ("top_routes_per_month", J.top_routes_per_month, S.TOP_ROUTES_PER_MONTH_SQL),
    ("round_trip_share", J.round_trip_share, S.ROUND_TRIP_SHARE_SQL),
    ("hourly_departures_by_station", J.hourly_departures_by_station, S.HOURLY_DEPARTURES_BY_STATION_SQL),
    ("weekday_hour_profile", J.weekday_hour_profile, S.WEEKDAY_HOUR_PROFILE_SQL),
    ("daily_trip_counts_rolling", J.daily_trip_counts_rolling, S.DAILY_TRIP_COUNTS_ROLLING_SQL),
    ("station_month_over_month", J.station_month_over_month, S.STATION_MONTH_OVER_MONTH_SQL),
    ("monthly_kpis", J.monthly_kpis, S.MONTHLY_KPIS_SQL),
    ("route_duration_stats", J.route_duration_stats, S.ROUTE_DURATION_STATS_SQL),
    ("trip_file_audit", J.trip_file_audit, S.TRIP_FILE_AUDIT_SQL),
    ("dedup_trips", J.dedup_trips, S.DEDUP_TRIPS_SQL),
    ("station_directory", J.station_directory, S.STATION_DIRECTORY_SQL),
    ("station_name_variants", J.station_name_variants, S.STATION_NAME_VARIANTS_SQL),
    ("distance_by_day_of_month", W.distance_by_day_of_month, W.DISTANCE_BY_DAY_OF_MONTH_SQL),
    ("temperature_speed_by_day_of_month", W.temperature_speed_by_day_of_month,
     W.TEMPERATURE_SPEED_BY_DAY_OF_MONTH_SQL),
    ("measures_by_year", W.measures_by_year, W.MEASURES_BY_YEAR_SQL),
    ("rewrite_selected_months", J.rewrite_selected_months, S.REWRITE_SELECTED_MONTHS_SQL),
    ("station_metrics_for_periods", J.station_metrics_for_periods, S.STATION_METRICS_FOR_PERIODS_SQL),
    ("fill_missing_temperatures", J.fill_missing_temperatures, S.FILL_MISSING_TEMPERATURES_SQL),
    ("station_busy_spells", J.station_busy_spells, S.STATION_BUSY_SPELLS_SQL),
    ("station_metrics_by_id", J.station_metrics_by_id, S.STATION_METRICS_BY_ID_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, scale, name, job, sql):
    root = data_root(scale)
    actual = job(spark, root).toPandas()
    expected = duckdb_result(root, sql, TABLES)
    assert_same_rows(actual, expected)


def test_republish_reads_only_chosen_months(spark):
    import tempfile

    root = data_root("sf0.01")
    base = tempfile.mkdtemp(prefix="republish-")
    J.split_by_month(spark.read.parquet(f"{root}/bike_trips.parquet"), f"{base}/monthly")
    monthly = J.read_by_month(spark, f"{base}/monthly", J.SPLIT_SCHEMA, periods=["2019-09"])
    plan = monthly._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(period" in plan and "2019-09" in plan
    out = J.republish_metrics(spark, f"{base}/monthly", f"{base}/metrics", ["2019-09"])
    assert {r.period for r in out.select("period").distinct().collect()} == {"2019-09"}
