"""Bucket notification jobs: decoded events and rejected notices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.session import apply_job_settings
from tripflow.sources import notices
from tripflow.sources.tables import read_table


def _decoded(spark: SparkSession, root: str) -> DataFrame:
    apply_job_settings(spark)
    return notices.decoded_notices(read_table(spark, root, "bucket_notices"))


def notification_events(spark: SparkSession, root: str) -> DataFrame:
    return notices.notification_events(_decoded(spark, root))


def notification_rejects(spark: SparkSession, root: str) -> DataFrame:
    return notices.notification_rejects(_decoded(spark, root), read_table(spark, root, "metric_files"))


# --- reference SQL (DuckDB) ---------------------------------------------------

# Notices classified and expanded into events (bucket, raw and URL-decoded key).
DECODED_NOTICES_CTE = r"""
WITH _n AS (
  SELECT message_id, received_at, body, record, body IS NOT NULL AND body <> '' AS has_body,
         CASE WHEN json_valid(body) THEN body END AS outer_json
  FROM bucket_notices),
_d AS (SELECT *, json_extract_string(outer_json, '$.Message') AS msg FROM _n),
_doc AS (SELECT *, CASE WHEN msg IS NOT NULL THEN (CASE WHEN json_valid(msg) THEN msg END) ELSE outer_json END AS doc
         FROM _d),
_k AS (
  SELECT *, CASE WHEN NOT has_body THEN 'inline'
                 WHEN outer_json IS NULL OR (msg IS NOT NULL AND doc IS NULL) THEN 'bad_json'
                 WHEN coalesce(json_extract_string(doc, '$.Event') = 's3:TestEvent', false)
                      OR json_type(doc, '$.Records') IS DISTINCT FROM 'ARRAY' THEN 'skip'
                 WHEN json_array_length(doc, '$.Records') = 0 THEN 'empty_records'
                 ELSE 'records' END AS kind
  FROM _doc),
_events AS (
  SELECT message_id, received_at, 0 AS event_index, record.s3.bucket.name AS bucket, record.s3.object.key AS raw_key
  FROM _k WHERE kind = 'inline'
  UNION ALL
  SELECT message_id, received_at, i, json_extract_string(doc, '$.Records[' || i || '].s3.bucket.name'),
         json_extract_string(doc, '$.Records[' || i || '].s3.object.key')
  FROM (SELECT *, unnest(range(CAST(json_array_length(doc, '$.Records') AS BIGINT))) AS i FROM _k WHERE kind = 'records')),
_ev AS (SELECT *, url_decode(replace(raw_key, '+', '%20')) AS object_key FROM _events),
_metric_events AS (
  SELECT message_id, received_at, CAST(event_index AS INTEGER) AS event_index, bucket, object_key,
         CASE WHEN regexp_matches(object_key, '(^|/)period=([^/]*)(/|$)')
              THEN regexp_extract(object_key, '(^|/)period=([^/]*)(/|$)', 2)
              ELSE replace(replace(regexp_extract(object_key, '[^/]*$'), 'metrics_', ''), '.csv', '') END AS period
  FROM _ev WHERE bucket IS NOT NULL AND raw_key IS NOT NULL AND starts_with(object_key, 'metrics/'))
"""

NOTIFICATION_EVENTS_SQL = DECODED_NOTICES_CTE + "SELECT * FROM _metric_events"

NOTIFICATION_REJECTS_SQL = DECODED_NOTICES_CTE + """
SELECT message_id, CAST(NULL AS INTEGER) AS event_index, kind AS reason FROM _k
WHERE kind IN ('bad_json', 'empty_records')
UNION ALL
SELECT message_id, CAST(event_index AS INTEGER), 'no_event' FROM _ev WHERE bucket IS NULL OR raw_key IS NULL
UNION ALL
SELECT e.message_id, e.event_index, 'missing_object' FROM _metric_events e
WHERE e.bucket <> 'citybike-stage-7f3a'
   OR NOT EXISTS (SELECT 1 FROM metric_files m WHERE m.file_key = e.object_key AND m.arrived_at <= e.received_at)
"""
