"""Bucket notifications: queue messages announcing new metrics objects.

A message body is JSON text: a bare event list ``{"Records": [...]}``, or a
topic envelope whose ``Message`` field holds that list as JSON text. A NULL or
empty body means the queue record is itself the event. Bodies are parsed into
Spark's VARIANT type, so malformed JSON is detected per row (NULL) instead of
failing the job, and every event in a list is used in order.

Decoding yields one row per outcome: an event to load, a rejected message or
event (with a reason), or nothing for messages that are skipped by design
(test events, bodies without ``Records``, keys outside ``metrics/``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tripflow.functions.keys import METRICS_PREFIX, period_from_key

# Bucket that holds the metrics objects the notifications announce.
STAGE_BUCKET = "citybike-stage-7f3a"
TEST_EVENT = "s3:TestEvent"


def _outcome(index: Column, bucket: Column, key: Column, version: Column, outcome: Column) -> Column:
    return F.struct(index.cast("int").alias("event_index"), bucket.alias("bucket"), key.alias("raw_key"),
                    version.cast("string").alias("version_id"), outcome.alias("outcome"))


def decoded_notices(notices: DataFrame, first_only: bool = False, prefix: str = METRICS_PREFIX) -> DataFrame:
    """One row per event or rejected message: ``outcome`` is ``event`` or a reject reason.

    Columns: message_id, received_at, event_index, bucket, object_key, version_id (NULL if the event
    names none), period, outcome. Events whose keys don't begin with ``prefix`` are left out.
    Each message is classified and turned into its list of outcomes in one
    projection, then exploded once. ``first_only`` keeps only the first event
    of each list, for consumers that read one event per message.
    """
    body = F.col("body")
    has_body = body.isNotNull() & (body != "")
    outer = F.try_parse_json(body)
    # Only a text field wraps an event list; a number or an object is no envelope.
    inner = F.try_variant_get(outer, "$.Message", "variant")
    message = F.when(F.schema_of_variant(inner) == "STRING", F.try_variant_get(outer, "$.Message", "string"))
    doc = F.when(message.isNotNull(), F.try_parse_json(message)).otherwise(outer)
    staged = notices.select("message_id", "received_at", "record", has_body.alias("_has_body"),
                            message.alias("_message"), outer.alias("_outer"), doc.alias("_doc"))
    bad_json = F.col("_has_body") & (F.col("_outer").isNull()
                                     | (F.col("_message").isNotNull() & F.col("_doc").isNull()))
    is_test = F.coalesce(F.try_variant_get("_doc", "$.Event", "string") == TEST_EVENT, F.lit(False))
    records = F.try_variant_get("_doc", "$.Records", "array<variant>")
    if first_only:
        records = F.when(F.size(records) > 0, F.slice(records, 1, 1)).otherwise(records)
    no_value = F.lit(None).cast("string")
    inline = notices.schema["record"].dataType["s3"].dataType["object"].dataType
    inline_version = F.col("record.s3.object.versionId") if "versionId" in inline.names else no_value
    outcomes = (
        # The queue record is the event.
        F.when(~F.col("_has_body"), F.array(_outcome(F.lit(0), F.col("record.s3.bucket.name"),
                                                     F.col("record.s3.object.key"), inline_version, F.lit("event"))))
        .when(bad_json, F.array(_outcome(F.lit(None), no_value, no_value, no_value, F.lit("bad_json"))))
        # Test events and bodies without a list are skipped: no outcome.
        .when(is_test | records.isNull(), F.lit(None))
        .when(F.size(records) == 0, F.array(_outcome(F.lit(None), no_value, no_value, no_value, F.lit("empty_records"))))
        # Every event of the list, in order.
        .otherwise(F.transform(records, lambda e, i: _outcome(
            i, F.try_variant_get(e, "$.s3.bucket.name", "string"), F.try_variant_get(e, "$.s3.object.key", "string"),
            F.try_variant_get(e, "$.s3.object.versionId", "string"), F.lit("event")))))
    rows = staged.select("message_id", "received_at", F.explode(outcomes).alias("_o")).select(
        "message_id", "received_at", "_o.event_index", "_o.bucket", "_o.raw_key", "_o.version_id", "_o.outcome")
    lacking = (F.col("outcome") == "event") & (F.col("bucket").isNull() | F.col("raw_key").isNull())
    decoded_key = F.try_url_decode("raw_key")
    outcome = (F.when(lacking, F.lit("no_event"))
               .when((F.col("outcome") == "event") & decoded_key.isNull(), F.lit("bad_key"))
               .otherwise(F.col("outcome")))
    in_scope = (outcome != "event") | F.coalesce(decoded_key.startswith(prefix), F.lit(False))
    return (rows.where(in_scope)
            .select("message_id", "received_at", "event_index", "bucket", decoded_key.alias("object_key"), "version_id",
                    F.when(outcome == "event", period_from_key(decoded_key)).alias("period"),
                    outcome.alias("outcome")))


def notification_events(decoded: DataFrame) -> DataFrame:
    """Announced metrics objects, one row per event."""
    return (decoded.where(F.col("outcome") == "event")
            .select("message_id", "received_at", "event_index", "bucket", "object_key", "period"))


def first_arrivals(metric_files: DataFrame) -> DataFrame:
    """Earliest arrival of each object key (the object exists from then on)."""
    return metric_files.groupBy("file_key").agg(F.min("arrived_at").alias("_first_arrival"))


def with_object_check(decoded: DataFrame, metric_files: DataFrame, bucket: str = STAGE_BUCKET) -> DataFrame:
    """Decoded rows with ``exists``: for events, the bucket is the stage bucket and the
    object had arrived by the time of the notice (NULL for rejected messages)."""
    arrivals = first_arrivals(metric_files)
    joined = decoded.join(arrivals, decoded["object_key"] == arrivals["file_key"], "left")
    exists = ((F.col("bucket") == bucket) & F.col("_first_arrival").isNotNull()
              & (F.col("_first_arrival") <= F.col("received_at")))
    return joined.select(*[decoded[c] for c in decoded.columns],
                         F.when(F.col("outcome") == "event", F.coalesce(exists, F.lit(False))).alias("exists"))


def notification_rejects(decoded: DataFrame, metric_files: DataFrame, bucket: str = STAGE_BUCKET) -> DataFrame:
    """Messages and events that cannot be loaded, each with a reason."""
    checked = with_object_check(decoded, metric_files, bucket)
    reason = (F.when(F.col("outcome") != "event", F.col("outcome"))
              .when(~F.col("exists"), F.lit("missing_object")))
    return checked.select("message_id", "event_index", reason.alias("reason")).where(F.col("reason").isNotNull())


def announced_versions(events: DataFrame, metric_files: DataFrame, bucket: str = STAGE_BUCKET) -> DataFrame:
    """The metrics file version each event loads: same key, latest arrival not after receipt.

    Versions are joined on the key (an equi-join) and the latest qualifying
    arrival is kept per event; a key has few versions, so no event meets many
    rows. Events in other buckets or without a version are left out.
    """
    versions = metric_files.select("file_key", "arrived_at").distinct()
    candidates = (events.where(F.col("bucket") == bucket)
                  .join(versions, events["object_key"] == versions["file_key"])
                  .where(F.col("arrived_at") <= F.col("received_at")))
    return (candidates.groupBy("message_id", "received_at", "event_index", "file_key")
            .agg(F.max("arrived_at").alias("arrived_at")))
