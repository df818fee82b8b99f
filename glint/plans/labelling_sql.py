"""Reference SQL for the labelling jobs, written for DuckDB over the same tables.

Each constant states independently (window functions and UNNEST instead of
array functions) what one job of :mod:`glint.plans.labelling` returns; the
test-suite runs both and compares the rows.
"""

# Latest answer per image, its entries ranked and cut (shared by the constants below).
_KEPT = """
WITH latest AS (
  SELECT * FROM label_responses
  QUALIFY row_number() OVER (PARTITION BY bucket, key ORDER BY requested_at DESC, response_id DESC) = 1
), latest_ok AS (
  SELECT * FROM latest WHERE error IS NULL
), entries AS (
  SELECT bucket, key, u.e.name AS label, u.e.confidence AS conf, u.e.categories AS categories
  FROM latest_ok, UNNEST(labels) AS u(e)
), kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY bucket, key ORDER BY conf DESC, label ASC) AS rank
    FROM entries WHERE conf >= 70
  ) WHERE rank <= 10
)
"""

FILTER_LABELS_THRESHOLD = """
SELECT response_id, (pos - 1)::INTEGER AS position, e.name AS label, e.confidence::DOUBLE AS confidence FROM (
  SELECT response_id, generate_subscripts(labels, 1) AS pos, unnest(labels) AS e
  FROM label_responses WHERE error IS NULL AND labels IS NOT NULL
) WHERE e.confidence >= 70
"""

TOP_LABELS_PER_IMAGE = """
SELECT response_id, rank::INTEGER AS rank, label, conf::DOUBLE AS confidence FROM (
  SELECT response_id, u.e.name AS label, u.e.confidence AS conf,
         row_number() OVER (PARTITION BY response_id ORDER BY u.e.confidence DESC, u.e.name ASC) AS rank
  FROM label_responses, UNNEST(labels) AS u(e)
  WHERE error IS NULL AND u.e.confidence >= 70
) WHERE rank <= 10
"""

FLATTEN_LABEL_RECORDS = _KEPT + """
SELECT key AS image, rank::INTEGER AS rank, label, round_even(conf::DOUBLE, 2) AS confidence FROM kept
"""

BUILD_LABEL_RECORDS = _KEPT + """
SELECT l.key AS image,
       regexp_replace(strftime(l.requested_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f'), '\\.000000$', '') AS analyzed_at,
       coalesce((SELECT list({'name': k.label, 'confidence': round_even(k.conf::DOUBLE, 2)} ORDER BY k.rank)
                 FROM kept k WHERE k.bucket = l.bucket AND k.key = l.key), []) AS labels
FROM latest l WHERE l.error IS NULL
"""

SPLIT_LABEL_FAILURES = _KEPT + """
SELECT key AS image, error, requested_at FROM latest WHERE error IS NOT NULL
"""

LABEL_BUCKET_IMAGES = _KEPT + """
SELECT k.key AS image, k.rank::INTEGER AS rank, k.label, round_even(k.conf::DOUBLE, 2) AS confidence,
       regexp_replace(strftime(l.requested_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f'), '\\.000000$', '') AS analyzed_at
FROM kept k
JOIN latest l ON l.bucket = k.bucket AND l.key = k.key AND l.error IS NULL
JOIN stored_objects o ON o.bucket = k.bucket AND o.key = k.key
WHERE o.bucket = 'photo-inbox-east'
  AND (lower(o.key) LIKE '%.jpg' OR lower(o.key) LIKE '%.jpeg' OR lower(o.key) LIKE '%.png')
"""

LABEL_FREQUENCY = _KEPT + """
SELECT label, count(DISTINCT k.key)::BIGINT AS images, avg(conf::DOUBLE) AS avg_confidence
FROM kept k JOIN stored_objects o ON o.bucket = k.bucket AND o.key = k.key
WHERE o.bucket = 'photo-inbox-east'
  AND (lower(o.key) LIKE '%.jpg' OR lower(o.key) LIKE '%.jpeg' OR lower(o.key) LIKE '%.png')
GROUP BY label
"""

ANALYSIS_ERROR_REPORT = """
SELECT error, count(*)::BIGINT AS responses, count(DISTINCT (bucket, key))::BIGINT AS images,
       min(requested_at) AS first_at, max(requested_at) AS last_at
FROM label_responses WHERE error IS NOT NULL GROUP BY error
"""

LABEL_COOCCURRENCE_PAIRS = _KEPT + """
, names AS (SELECT DISTINCT bucket, key, label FROM kept)
SELECT a.label AS label_a, b.label AS label_b, count(*)::BIGINT AS images
FROM names a JOIN names b ON a.bucket = b.bucket AND a.key = b.key AND a.label < b.label
GROUP BY 1, 2
"""

LABEL_CATEGORY_ROLLUP = _KEPT + """
SELECT c.category, count(DISTINCT (k.bucket, k.key))::BIGINT AS images, count(DISTINCT k.label)::BIGINT AS labels
FROM kept k, UNNEST(k.categories) AS c(category)
GROUP BY c.category
"""

MODEL_VERSION_LABEL_DRIFT = """
WITH latest AS (
  SELECT * FROM label_responses
  WHERE error IS NULL AND model_version IN ('vision-2024.06', 'vision-2025.11')
  QUALIFY row_number() OVER (PARTITION BY bucket, key, model_version ORDER BY requested_at DESC, response_id DESC) = 1
), kept AS (
  SELECT bucket, key, model_version, label FROM (
    SELECT bucket, key, model_version, u.e.name AS label,
           row_number() OVER (PARTITION BY bucket, key, model_version ORDER BY u.e.confidence DESC, u.e.name) AS rank
    FROM latest, UNNEST(labels) AS u(e) WHERE u.e.confidence >= 70
  ) WHERE rank <= 10
), imgs AS (
  SELECT bucket, key FROM latest GROUP BY bucket, key HAVING count(DISTINCT model_version) = 2
), a AS (SELECT DISTINCT bucket, key, label FROM kept WHERE model_version = 'vision-2024.06'),
   b AS (SELECT DISTINCT bucket, key, label FROM kept WHERE model_version = 'vision-2025.11')
SELECT i.key AS image,
  CASE WHEN (SELECT count(*) FROM (SELECT label FROM a WHERE a.bucket = i.bucket AND a.key = i.key
                                   UNION SELECT label FROM b WHERE b.bucket = i.bucket AND b.key = i.key)) = 0 THEN 1.0
       ELSE (SELECT count(*) FROM (SELECT label FROM a WHERE a.bucket = i.bucket AND a.key = i.key
                                   INTERSECT SELECT label FROM b WHERE b.bucket = i.bucket AND b.key = i.key))::DOUBLE
          / (SELECT count(*) FROM (SELECT label FROM a WHERE a.bucket = i.bucket AND a.key = i.key
                                   UNION SELECT label FROM b WHERE b.bucket = i.bucket AND b.key = i.key)) END AS jaccard,
  coalesce((SELECT list(label ORDER BY label) FROM b WHERE b.bucket = i.bucket AND b.key = i.key
            AND label NOT IN (SELECT label FROM a WHERE a.bucket = i.bucket AND a.key = i.key)), []) AS added,
  coalesce((SELECT list(label ORDER BY label) FROM a WHERE a.bucket = i.bucket AND a.key = i.key
            AND label NOT IN (SELECT label FROM b WHERE b.bucket = i.bucket AND b.key = i.key)), []) AS removed
FROM imgs i
"""

LABEL_INVERTED_INDEX = _KEPT + """
SELECT label, count(DISTINCT key)::BIGINT AS count, list(DISTINCT key ORDER BY key) AS images
FROM kept GROUP BY label
"""

TOP_IMAGES_PER_LABEL = _KEPT + """
SELECT label, rank::INTEGER AS rank, image, confidence FROM (
  SELECT label, key AS image, conf::DOUBLE AS confidence,
         row_number() OVER (PARTITION BY label ORDER BY conf DESC, key ASC) AS rank
  FROM kept
) WHERE rank <= 5
"""

LABEL_SEARCH_ALL_OF = _KEPT + """
SELECT key AS image, min(conf)::DOUBLE AS min_confidence
FROM kept WHERE label IN ('Human', 'Outdoors')
GROUP BY bucket, key HAVING count(DISTINCT label) = 2
"""

EXPORT_LABEL_RECORDS_JSON = BUILD_LABEL_RECORDS

EXPORT_LABELS_CSV = _KEPT + """
SELECT key AS image, label, round_even(conf::DOUBLE, 2) AS confidence FROM kept
"""

LABEL_ANCESTOR_CLOSURE = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT u.e.name AS label, p.parent
  FROM label_responses, UNNEST(labels) AS u(e), UNNEST(u.e.parents) AS p(parent)
  WHERE u.e.name IS NOT NULL AND p.parent IS NOT NULL
), walk(label, ancestor, depth) AS (
  SELECT label, parent, 1 FROM edges
  UNION
  SELECT w.label, e.parent, w.depth + 1 FROM walk w JOIN edges e ON w.ancestor = e.label WHERE w.depth < 64
)
SELECT label, ancestor, min(depth)::INTEGER AS depth FROM walk WHERE label <> ancestor GROUP BY label, ancestor
"""

UPLOAD_PROCESSING_DAILY = """
WITH images AS (
  SELECT bucket, key, modified_at AS uploaded, EXISTS (
           SELECT 1 FROM stored_objects t
           WHERE t.bucket = 'photo-thumbs-east' AND t.key = o.key AND t.modified_at >= o.modified_at) AS resized
  FROM stored_objects o WHERE bucket = 'photo-inbox-east' AND regexp_matches(lower(key), '\\.(jpg|jpeg|png)\\z')
), answers AS (
  SELECT i.key, r.error, row_number() OVER (PARTITION BY i.key ORDER BY requested_at DESC, response_id DESC) AS n,
         min(requested_at) FILTER (WHERE error IS NULL) OVER (PARTITION BY i.key) AS labelled_at
  FROM images i JOIN label_responses r ON r.bucket = i.bucket AND r.key = i.key AND r.requested_at >= i.uploaded
), states AS (SELECT i.*, a.n IS NOT NULL AS answered, a.error, a.labelled_at FROM images i LEFT JOIN answers a ON a.key = i.key AND a.n = 1)
SELECT uploaded::DATE AS day, count(*)::BIGINT AS images, count(*) FILTER (WHERE resized)::BIGINT AS resized,
       count(*) FILTER (WHERE answered AND error IS NULL)::BIGINT AS labelled, count(error)::BIGINT AS failed,
       count(*) FILTER (WHERE NOT answered)::BIGINT AS waiting,
       avg(epoch(labelled_at - uploaded) / 3600) FILTER (WHERE answered AND error IS NULL) AS avg_label_hours
FROM states GROUP BY 1
"""
