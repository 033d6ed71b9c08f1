"""Reading the input tables.

Tables are Parquet files or folders named after the table below one root
(any Hadoop file-system URI). Selecting columns here lets the scan read only
those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


# Columns of the trip table as landed exports deliver them.
TRIP_COLUMNS = ["src_file", "src_line", "departure", "return_time", "departure_id", "departure_name",
                "return_id", "return_name", "distance_m", "duration_s", "avg_speed_kmh", "departure_lat",
                "departure_lon", "return_lat", "return_lon", "air_temp_c", "loaded_at"]
