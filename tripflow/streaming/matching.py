"""Pairing notices with the files they announce, whichever comes first.

Both streams are one query, so they share a checkpoint. What has not found its partner waits in
a table of its own, which each batch reads and writes anew. It waits until the other stream has
come further than the limit allows; then it is reported without a partner. So the waiting rows
cover a time of about the limit, however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.sinks.files import working_tables, written
from tripflow.sources.notices import decoded_notices
from tripflow.streaming.jobs import batch_path, start

WAITING = ("is_notice BOOLEAN, message_id STRING, event_index INT, object_key STRING, version_id STRING, at TIMESTAMP_NTZ, "
           "announced BOOLEAN")
CLOCKS = "is_notice BOOLEAN, at TIMESTAMP_NTZ"
REPORT = ("message_id STRING, event_index INT, object_key STRING, version_id STRING, received_at TIMESTAMP_NTZ, "
          "written_at TIMESTAMP_NTZ, state STRING")
LIMIT = "6 hours"


def _events(notices: DataFrame, puts: DataFrame) -> DataFrame:
    """Announced writes and written files as rows of one kind."""
    announced = decoded_notices(notices, prefix="").where("outcome = 'event'").select(
        F.lit(True).alias("is_notice"), "message_id", "event_index", "object_key", "version_id",
        F.col("received_at").alias("at"), F.lit(False).alias("announced"))
    landed = puts.select(F.lit(False).alias("is_notice"), F.lit(None).cast("string").alias("message_id"),
                         F.lit(None).cast("int").alias("event_index"), "object_key", "version_id",
                         F.col("written_at").alias("at"), F.lit(False).alias("announced"))
    return announced.unionByName(landed)


def _matched(rows: DataFrame, limit: str) -> DataFrame:
    """The rows, notices with the time at which their file was written, files with whether they were announced."""
    span = F.expr(f"INTERVAL {limit}")
    notices = rows.where("is_notice")
    files = rows.where("NOT is_notice").select(
        F.col("object_key").alias("key"), F.col("version_id").alias("version"), F.col("at").alias("written_at"))
    near = ((F.col("object_key") == F.col("key")) & (F.col("version_id") == F.col("version"))
            & (F.col("written_at") <= F.col("at") + span) & (F.col("at") <= F.col("written_at") + span))
    found = notices.join(files, near, "left").drop("key", "version")
    heard = found.where("written_at IS NOT NULL").select("object_key", "version_id", F.lit(True).alias("heard")).distinct()
    known = rows.where("NOT is_notice").join(heard, ["object_key", "version_id"], "left").withColumn(
        "announced", F.col("announced") | F.coalesce("heard", F.lit(False))).drop("heard")
    return found.unionByName(known.withColumn("written_at", F.lit(None).cast("timestamp_ntz")))


def _report(rows: DataFrame) -> DataFrame:
    """Rows as they are reported; announced files have been, with their notices."""
    notice = F.col("is_notice")
    state = F.when(~notice, F.lit("unannounced")).when(F.col("written_at").isNull(), F.lit("overdue")).otherwise(F.lit("landed"))
    return rows.where(notice | ~F.col("announced")).select(
        "message_id", "event_index", "object_key", "version_id", F.when(notice, F.col("at")).alias("received_at"),
        F.when(notice, F.col("written_at")).otherwise(F.col("at")).alias("written_at"), state.alias("state"))


def notice_matching_stream(notices: DataFrame, puts: DataFrame, path: str, checkpoint: str, limit: str = LIMIT,
                           available_now: bool = True) -> StreamingQuery:
    """Reports each announced write as ``landed`` or ``overdue``, and files that were ``unannounced``.

    ``notices`` and ``puts`` are streams, each in order of time. An event and a file match if they
    agree in key and version and are at most ``limit`` apart. Reports, waiting rows and the times
    reached lie below ``path``, a folder for each batch, so a batch that is run again replaces its
    own. `matches` reads the result.
    """
    def before(spark: SparkSession, name: str, batch_id: int, schema: str) -> DataFrame:
        if not batch_id:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(batch_path(f"{path}/{name}", batch_id - 1))

    @working_tables()
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = written(batch, "notices-and-files")
        clocks = (new.select("is_notice", "at").unionByName(before(spark, "clocks", batch_id, CLOCKS))
                  .groupBy("is_notice").agg(F.max("at").alias("at")))
        clocks.write.mode("overwrite").parquet(batch_path(f"{path}/clocks", batch_id))
        reached = {r.is_notice: r["at"] for r in spark.read.parquet(batch_path(f"{path}/clocks", batch_id)).collect()}
        rows = written(_matched(before(spark, "waiting", batch_id, WAITING).unionByName(new), limit), "matched")

        def over(other: bool) -> Column:
            """Whether the other stream has come too far for a partner."""
            latest = F.lit(reached.get(other)).cast("timestamp_ntz")
            return F.coalesce(latest > F.col("at") + F.expr(f"INTERVAL {limit}"), F.lit(False))

        done = F.when(F.col("is_notice"), F.col("written_at").isNotNull() | over(False)).otherwise(over(True))
        _report(rows.where(done)).write.mode("overwrite").parquet(batch_path(f"{path}/reports", batch_id))
        rows.where(~done).drop("written_at").write.mode("overwrite").parquet(batch_path(f"{path}/waiting", batch_id))

    return start(_events(notices, puts), checkpoint, apply, available_now=available_now)


def matches(spark: SparkSession, path: str) -> DataFrame:
    """All reports, and what still waits as if nothing more came: as ``overdue`` or ``unannounced``."""
    reports = spark.read.schema(REPORT).parquet(f"{path}/reports")
    batches = spark.read.schema(f"{WAITING}, batch_id BIGINT").parquet(f"{path}/waiting")
    last = spark.read.schema(f"{CLOCKS}, batch_id BIGINT").parquet(f"{path}/clocks").agg(F.max("batch_id")).first()[0]
    waiting = batches.where(F.col("batch_id") == last).withColumn("written_at", F.lit(None).cast("timestamp_ntz"))
    return reports.drop("batch_id").unionByName(_report(waiting))
