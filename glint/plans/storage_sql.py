"""Reference SQL for the object-store jobs, written for DuckDB over the same tables.

Formats are read from the hex of the first 12 bytes; header sizes from the
PNG IHDR and GIF screen descriptor (JPEG frame headers need a marker walk, so
queries that depend on them have no entry here and are checked in Python).
"""

_SNIFF = """
CASE
  WHEN substring(hex(content), 1, 6) = 'FFD8FF' THEN 'JPEG'
  WHEN substring(hex(content), 1, 16) = '89504E470D0A1A0A' THEN 'PNG'
  WHEN substring(hex(content), 1, 12) IN ('474946383761', '474946383961') THEN 'GIF'
  WHEN substring(hex(content), 1, 8) = '52494646' AND substring(hex(content), 17, 8) = '57454250' THEN 'WEBP'
  WHEN substring(hex(content), 9, 8) = '66747970' AND substring(hex(content), 17, 8) = '68656963' THEN 'HEIC'
END
"""

_IMAGE_KEY = "(lower(key) LIKE '%.jpg' OR lower(key) LIKE '%.jpeg' OR lower(key) LIKE '%.png')"

LIST_BUCKET_OBJECTS = """
SELECT key, size, modified_at FROM stored_objects WHERE bucket = 'photo-inbox-east'
"""

SUMMARIZE_BUCKET_LISTING = f"""
SELECT b.bucket, count(o.key)::BIGINT AS objects,
       count(o.key) FILTER (WHERE {_IMAGE_KEY.replace('key', 'o.key')})::BIGINT AS images,
       CASE WHEN count(o.key) = 0 THEN 'empty'
            WHEN count(o.key) FILTER (WHERE {_IMAGE_KEY.replace('key', 'o.key')}) = 0 THEN 'no_images' ELSE 'ok' END AS status
FROM (VALUES ('photo-inbox-east'), ('photo-thumbs-east')) AS b(bucket)
LEFT JOIN stored_objects o ON o.bucket = b.bucket
GROUP BY b.bucket
"""

FILTER_IMAGE_KEYS = f"""
SELECT key, content_type FROM stored_objects WHERE bucket = 'photo-inbox-east' AND {_IMAGE_KEY}
"""

CONTENT_TYPE_MISMATCH_REPORT = f"""
WITH s AS (SELECT key, content_type, {_SNIFF} AS format FROM stored_objects WHERE bucket = 'photo-inbox-east'),
e AS (SELECT *, CASE format WHEN 'JPEG' THEN 'image/jpeg' WHEN 'PNG' THEN 'image/png' WHEN 'GIF' THEN 'image/gif'
                            WHEN 'WEBP' THEN 'image/webp' WHEN 'HEIC' THEN 'image/heic' END AS expected_type FROM s)
SELECT key, content_type, format, expected_type FROM e
WHERE format IS NOT NULL
  AND (content_type IS NULL OR lower(regexp_replace(content_type, '^\\s+|\\s+$', '', 'g')) <> expected_type)
"""

DUPLICATE_CONTENT_GROUPS = """
SELECT etag, max(size)::BIGINT AS size, count(*)::BIGINT AS objects, list(key ORDER BY key) AS keys
FROM stored_objects WHERE bucket = 'photo-inbox-east' AND size > 0
GROUP BY etag HAVING count(*) >= 2
"""

UNSUPPORTED_IMAGE_REPORT = f"""
WITH s AS (SELECT key, size, {_SNIFF} AS format FROM stored_objects WHERE bucket = 'photo-inbox-east' AND {_IMAGE_KEY})
SELECT key, CASE WHEN size = 0 THEN 'EMPTY' WHEN format IN ('GIF', 'WEBP', 'HEIC') THEN format ELSE 'UNKNOWN' END AS detected, size
FROM s WHERE format IS NULL OR format NOT IN ('JPEG', 'PNG')
"""

ORPHAN_RESIZED_OBJECTS = """
SELECT t.key, t.size, t.modified_at FROM stored_objects t
WHERE t.bucket = 'photo-thumbs-east'
  AND NOT EXISTS (SELECT 1 FROM stored_objects u WHERE u.bucket = 'photo-inbox-east' AND u.key = t.key)
"""

STORAGE_USAGE_ROLLUP = """
SELECT 'type' AS level, bucket, content_type, count(*)::BIGINT AS objects, sum(size)::BIGINT AS bytes
FROM stored_objects GROUP BY bucket, content_type
UNION ALL
SELECT 'bucket', bucket, NULL, count(*)::BIGINT, sum(size)::BIGINT FROM stored_objects GROUP BY bucket
UNION ALL
SELECT 'all', NULL, NULL, count(*)::BIGINT, sum(size)::BIGINT FROM stored_objects
"""

PURGE_BEFORE_CUTOFF_DRY_RUN = """
SELECT key, size, modified_at FROM stored_objects
WHERE bucket = 'photo-thumbs-east' AND modified_at <= TIMESTAMPTZ '2026-03-20 00:00:00+00'
"""
