"""Reference SQL for the upload-notification jobs, written for DuckDB over the same tables."""

# Every record of every parsable payload, with its position and decoded key.
_RECORDS = """
WITH ev AS (
  SELECT event_id, received_at, payload FROM upload_events
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload, '$.Records') = 'ARRAY'
), raw AS (
  SELECT event_id, received_at, unnest(json_extract(payload, '$.Records[*]')) AS rec,
         generate_subscripts(json_extract(payload, '$.Records[*]'), 1) - 1 AS position
  FROM ev
), records AS (
  SELECT event_id, received_at, position::INTEGER AS position,
         (rec->>'$.eventTime')::TIMESTAMPTZ AS event_time,
         rec->>'$.eventName' AS event_name,
         rec->>'$.s3.bucket.name' AS bucket,
         rec->>'$.s3.object.key' AS raw_key,
         CASE WHEN regexp_replace(rec->>'$.s3.object.key', '%[0-9A-Fa-f]{2}', '', 'g') LIKE '%\\%%' ESCAPE '\\' THEN NULL
              ELSE url_decode(replace(rec->>'$.s3.object.key', '+', ' ')) END AS key,
         (rec->>'$.s3.object.size')::BIGINT AS size,
         rec->>'$.s3.object.eTag' AS etag,
         rec->>'$.s3.object.sequencer' AS sequencer,
         rec->>'$.userIdentity.principalId' AS principal
  FROM raw
), distinct_records AS (
  SELECT DISTINCT ON (event_id, position) * FROM records
)
"""

PARSE_UPLOAD_EVENTS = _RECORDS + """
SELECT event_id, position, event_time, event_name, bucket, raw_key, key, size, etag, sequencer, principal
FROM distinct_records
"""

FIRST_RECORD_PER_EVENT = _RECORDS + """
SELECT DISTINCT event_id, bucket, raw_key AS key FROM records WHERE position = 0
"""

DEDUPE_EVENT_DELIVERIES = _RECORDS + """
SELECT bucket, raw_key, event_name, sequencer,
       arg_min(event_id, (received_at, event_id)) AS event_id, min(received_at) AS received_at,
       count(*)::BIGINT AS deliveries
FROM records GROUP BY bucket, raw_key, event_name, sequencer
"""

LATEST_UPLOAD_PER_KEY = _RECORDS + """
, created AS (
  SELECT * FROM records WHERE event_name LIKE 'ObjectCreated%'
), latest AS (
  SELECT bucket, key, event_time, size, etag, sequencer FROM created
  QUALIFY row_number() OVER (PARTITION BY bucket, key ORDER BY sequencer DESC, event_time DESC, etag DESC, size DESC) = 1
)
SELECT l.bucket, l.key, l.event_time, l.size, l.etag, l.sequencer,
       (SELECT count(DISTINCT c.sequencer) FROM created c WHERE c.bucket IS NOT DISTINCT FROM l.bucket AND c.key IS NOT DISTINCT FROM l.key)::BIGINT AS uploads,
       EXISTS (SELECT 1 FROM records r WHERE r.event_name LIKE 'ObjectRemoved%' AND r.bucket IS NOT DISTINCT FROM l.bucket
               AND r.key IS NOT DISTINCT FROM l.key AND r.sequencer > l.sequencer) AS deleted
FROM latest l
"""

UPLOADS_PER_KEY = _RECORDS + """
SELECT bucket, key, count(*)::BIGINT AS uploads, min(event_time) AS first_time, max(event_time) AS last_time
FROM distinct_records WHERE event_name LIKE 'ObjectCreated%' GROUP BY bucket, key
"""

LATE_ARRIVAL_REPORT = _RECORDS + """
SELECT DISTINCT event_id, event_time, received_at,
       (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS delay_seconds
FROM records WHERE position = 0 AND (epoch_us(received_at) - epoch_us(event_time)) / 1e6 > 3600
"""

UPSERT_OBJECT_CATALOG = _RECORDS + """
SELECT bucket, key, size, etag, event_time AS last_modified FROM (
  SELECT * FROM records WHERE event_name LIKE 'ObjectCreated%' OR event_name LIKE 'ObjectRemoved%'
  QUALIFY row_number() OVER (PARTITION BY bucket, key ORDER BY sequencer DESC, event_name DESC, etag DESC, size DESC, event_time DESC) = 1
) WHERE event_name LIKE 'ObjectCreated%'
"""

FETCH_EVENT_OBJECTS = _RECORDS + """
, refs AS (
  SELECT DISTINCT bucket, key FROM records
  WHERE event_name LIKE 'ObjectCreated%' AND bucket IS NOT NULL AND key IS NOT NULL
)
SELECT r.bucket, r.key, o.key IS NOT NULL AS found, o.size, o.content_type, md5(o.content) AS md5
FROM refs r LEFT JOIN stored_objects o ON o.bucket = r.bucket AND o.key = r.key
"""

HOURLY_UPLOAD_COUNTS_STREAM = _RECORDS + """
SELECT bucket, time_bucket(INTERVAL 1 HOUR, event_time) AS window_start, count(*)::BIGINT AS uploads, sum(size)::BIGINT AS bytes
FROM distinct_records WHERE event_name LIKE 'ObjectCreated%' AND event_time IS NOT NULL
GROUP BY 1, 2
"""

RECONCILE_UPLOADS_WITH_STORE = _RECORDS + """
, last AS (
  SELECT * FROM records WHERE bucket = 'photo-inbox-east' AND key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY sequencer DESC NULLS LAST, event_time DESC NULLS LAST, event_name DESC) = 1
), held AS (
  SELECT DISTINCT ON (key) key, size, etag, modified_at FROM stored_objects WHERE bucket = 'photo-inbox-east'
), compared AS (
  SELECT coalesce(l.key, o.key) AS key,
         CASE WHEN l.key IS NULL THEN 'unannounced'
              WHEN o.key IS NULL THEN CASE WHEN l.event_name LIKE 'ObjectCreated%' THEN 'missing' END
              WHEN l.event_name LIKE 'ObjectRemoved%' THEN 'not_deleted'
              WHEN o.size <> l.size OR lower(replace(o.etag, '"', '')) <> lower(replace(l.etag, '"', '')) THEN 'changed' END AS problem,
         l.event_time, o.modified_at
  FROM last l FULL JOIN held o ON o.key = l.key
)
SELECT * FROM compared WHERE problem IS NOT NULL
"""

ERASE_USER_UPLOADS = _RECORDS + """
, held AS (
  SELECT bucket, key, 1 AS o, 0 AS a, 0 AS r FROM stored_objects
  UNION ALL SELECT bucket, key, 0, 1, 0 FROM label_responses
  UNION ALL SELECT bucket, coalesce(key, raw_key), 0, 0, 1 FROM records
)
SELECT bucket, key, sum(o)::BIGINT AS objects, sum(a)::BIGINT AS answers, sum(r)::BIGINT AS records
FROM held WHERE starts_with(key, 'users/u00001/') OR starts_with(key, 'users/u00002/') GROUP BY bucket, key
"""
