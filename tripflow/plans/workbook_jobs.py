"""The BI workbook's views over the daily figures file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import workbook
from tripflow.session import apply_job_settings
from tripflow.sources.tables import read_table

DAY_FIGURES_TABLE = "day_figures"

DISTANCE_BY_DAY_OF_MONTH_SQL = """
SELECT CAST(day(date) AS INTEGER) AS day_of_month, sum(avg_distance) AS sum_avg_distance
FROM day_figures GROUP BY 1
"""

TEMPERATURE_SPEED_BY_DAY_OF_MONTH_SQL = """
SELECT CAST(day(date) AS INTEGER) AS day_of_month, sum(avg_temperature) AS sum_avg_temperature,
       sum(avg_speed) AS sum_avg_speed
FROM day_figures GROUP BY 1
"""

MEASURES_BY_YEAR_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, sum(avg_distance) AS sum_avg_distance,
       sum(avg_duration) AS sum_avg_duration, sum(avg_speed) AS sum_avg_speed,
       sum(avg_temperature) AS sum_avg_temperature, count(*) AS row_count
FROM day_figures GROUP BY 1
"""


def _daily(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    apply_job_settings(spark)
    return read_table(spark, root, DAY_FIGURES_TABLE, columns)


def distance_by_day_of_month(spark: SparkSession, root: str) -> DataFrame:
    return workbook.distance_by_day_of_month(_daily(spark, root, ["date", "avg_distance"]))


def temperature_speed_by_day_of_month(spark: SparkSession, root: str) -> DataFrame:
    return workbook.temperature_speed_by_day_of_month(_daily(spark, root, ["date", "avg_temperature", "avg_speed"]))


def measures_by_year(spark: SparkSession, root: str) -> DataFrame:
    return workbook.measures_by_year(
        _daily(spark, root, ["date", "avg_distance", "avg_duration", "avg_speed", "avg_temperature"]))
