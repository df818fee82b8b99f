"""Reference SQL for the stateful and streaming jobs, written for DuckDB over the same tables."""

UPSERT_LABEL_RESULTS = """
WITH latest AS (
  SELECT * FROM label_responses
  QUALIFY row_number() OVER (PARTITION BY bucket, key ORDER BY requested_at DESC, response_id DESC) = 1
)
SELECT l.key AS image, l.response_id,
       regexp_replace(strftime(l.requested_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f'), '\\.000000$', '') AS analyzed_at,
       CASE WHEN l.error IS NULL THEN least(10, (SELECT count(*) FROM UNNEST(l.labels) AS u(e) WHERE u.e.confidence >= 70))::INTEGER END AS kept,
       l.error
FROM latest l
"""

SENTIMENT_STREAM = """
WITH lex_posts AS (
  SELECT DISTINCT ON (text_id) text_id, tweet FROM texts
  WHERE tweet IS NOT NULL AND length(regexp_replace(tweet, '^\\s+|\\s+$', '', 'g')) > 0
), hits AS (
  SELECT p.text_id,
         count(*) FILTER (WHERE w.polarity = 'positive') AS p,
         count(*) FILTER (WHERE w.polarity = 'negative') AS n
  FROM lex_posts p LEFT JOIN (SELECT text_id, unnest(regexp_extract_all(lower(tweet), '\\p{L}+')) AS tok FROM lex_posts) t
       ON t.text_id = p.text_id
  LEFT JOIN opinion_words w ON w.word = t.tok
  GROUP BY p.text_id
), s AS (
  SELECT text_id, greatest(p - n, 0) / (p + n + 0.5) AS positive, greatest(n - p, 0) / (p + n + 0.5) AS negative,
         0.5 / (p + n + 0.5) AS neutral, 2.0 * least(p, n) / (p + n + 0.5) AS mixed
  FROM hits
)
SELECT text_id,
       CASE WHEN positive >= negative AND positive >= neutral AND positive >= mixed THEN 'POSITIVE'
            WHEN negative >= neutral AND negative >= mixed THEN 'NEGATIVE'
            WHEN neutral >= mixed THEN 'NEUTRAL' ELSE 'MIXED' END AS sentiment,
       positive, negative, neutral, mixed
FROM s
"""
