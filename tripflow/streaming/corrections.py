"""Monthly trips that follow their files when those are written again.

A corrected file replaces all trips of its key's earlier version, in whatever months they lie.
For each key the version in force and its months are remembered, so only those months are
rewritten. An older version that arrives late changes nothing, so batches may come in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.sinks.files import working_tables, write_by_month, written
from tripflow.sources import landing
from tripflow.sources.csvrecords import content_lines, csv_records
from tripflow.streaming.jobs import batch_path, exists, start

TRIPS = ("object_key STRING, line_no BIGINT, departure TIMESTAMP_NTZ, departure_name STRING, return_name STRING, "
         "extra ARRAY<STRUCT<name: STRING, value: STRING>>, period STRING")
VERSIONS = "object_key STRING, version STRUCT<written_at: TIMESTAMP_NTZ, version_id: STRING>, periods ARRAY<STRING>"
COLUMNS = ["object_key", "line_no", "departure", "departure_name", "return_name", "extra", "period"]
RAW_PREFIX = "raw/"


def trips_in_force(spark: SparkSession, path: str, periods: list[str] | None = None) -> DataFrame:
    """The monthly trips below ``path``; their files' other columns are in ``extra`` as names and values."""
    trips = spark.read.schema(TRIPS).parquet(f"{path}/trips")
    return trips if periods is None else trips.where(F.col("period").isin(periods))


def _versions_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """The version in force of each key, with the months that it has trips of."""
    if not exists(spark, f"{path}/versions"):
        return spark.createDataFrame([], VERSIONS)
    stored = spark.read.schema(f"{VERSIONS}, batch_id BIGINT").parquet(f"{path}/versions")
    latest = F.max_by(F.struct("version", "periods"), "version").alias("latest")
    return stored.where(F.col("batch_id") < batch_id).groupBy("object_key").agg(latest).select("object_key", "latest.*")


def corrected_files_stream(puts: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keeps the trips in force below ``path`` current while files are written and written again.

    ``puts`` is a stream of whole files: object_key, version_id, written_at, content. Keys that
    begin with raw/ and end with .csv hold trips. A file that can't be read changes nothing and
    is reported below ``path``/skipped; one without a valid trip withdraws the key's trips.
    """
    @working_tables()
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        trip_files = F.col("object_key").startswith(RAW_PREFIX) & F.col("object_key").endswith(landing.CSV_SUFFIX)
        files = written(batch.where(trip_files).select(
            F.concat_ws("/", "version_id", "object_key").alias("file_path"), "object_key",
            F.struct("written_at", "version_id").alias("version"), "content"), "trip-files")
        lines = csv_records(content_lines(files))
        facts = written(landing.file_facts(files, lines), "file-facts")
        skipped = landing.unreadable_files(files, facts).join(files.select("file_path", "object_key", "version"), "file_path")
        skipped.select("object_key", "version.version_id", "reason").write.mode("overwrite").parquet(
            batch_path(f"{path}/skipped", batch_id))

        readable = landing.readable_facts(facts)
        latest = files.join(readable.select("file_path"), "file_path").groupBy("object_key").agg(
            F.max("version").alias("version"), F.max_by("file_path", "version").alias("file_path"))
        before = _versions_before(spark, path, batch_id).withColumnRenamed("version", "old")
        newer = written(latest.join(before, "object_key", "left").where("old IS NULL OR version > old"), "newer-files")
        new = written(landing.merged_trips(lines, readable.join(newer.select("file_path"), "file_path", "left_semi"))
                      .join(newer.select("file_path", "object_key"), "file_path").drop("file_path"), "new-trips", by="period")

        months = new.select("period").union(newer.select(F.explode("periods"))).distinct()
        periods = [r.period for r in months.collect()]
        merged = new.select(*COLUMNS)
        if exists(spark, f"{path}/trips"):
            others = trips_in_force(spark, path, periods).join(newer.select("object_key"), "object_key", "left_anti")
            merged = others.select(*COLUMNS).unionByName(merged)
        merged = written(merged, "merged-trips", by="period")
        write_by_month(merged, f"{path}/trips")
        left = {r.period for r in merged.select("period").distinct().collect()}
        for period in set(periods) - left:  # nothing overwrites a month that has no trips any more
            merged.limit(0).drop("period").write.mode("overwrite").parquet(f"{path}/trips/period={period}")

        held = new.groupBy("object_key").agg(F.collect_set("period").alias("periods"))
        newer.select("object_key", "version").join(held, "object_key", "left").write.mode("overwrite").parquet(
            batch_path(f"{path}/versions", batch_id))

    return start(puts, checkpoint, apply, available_now=available_now)

