"""The BI workbook's views over the daily figures table.

The workbook sums daily averages (it does not average them again) and pools
all months by day of month; these functions state those views as Spark
aggregations so the figures can be produced without the desktop tool.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

DAY_FIGURES_DDL = ("date DATE, avg_distance DOUBLE, avg_duration DOUBLE, avg_speed DOUBLE, "
                   "avg_temperature DOUBLE")


def distance_by_day_of_month(daily: DataFrame) -> DataFrame:
    """Sheet one: sum of daily average distance by day of month, ascending."""
    return (daily.groupBy(F.dayofmonth("date").cast("int").alias("day_of_month"))
            .agg(F.sum("avg_distance").alias("sum_avg_distance"))
            .orderBy("day_of_month"))


def temperature_speed_by_day_of_month(daily: DataFrame) -> DataFrame:
    """Sheet two: sums of daily average temperature and speed by day of month, two measures."""
    return (daily.groupBy(F.dayofmonth("date").cast("int").alias("day_of_month"))
            .agg(F.sum("avg_temperature").alias("sum_avg_temperature"), F.sum("avg_speed").alias("sum_avg_speed"))
            .orderBy("day_of_month"))


def measures_by_year(daily: DataFrame) -> DataFrame:
    """The data source's default view: measures summed and rows counted per year."""
    return (daily.groupBy(F.year("date").cast("int").alias("year"))
            .agg(F.sum("avg_distance").alias("sum_avg_distance"), F.sum("avg_duration").alias("sum_avg_duration"),
                 F.sum("avg_speed").alias("sum_avg_speed"), F.sum("avg_temperature").alias("sum_avg_temperature"),
                 F.count(F.lit(1)).alias("row_count")))
