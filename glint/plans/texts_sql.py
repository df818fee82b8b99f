"""Reference SQL for the text and sentiment jobs, written for DuckDB over the same tables."""

_DAY = "((posted_at AT TIME ZONE 'UTC')::DATE)"
_LANG = "coalesce(split_part(lower(trim(lang)), '-', 1), 'unknown')"

# Latest error-free model answer per post (ties to the larger positive score).
_LATEST_OK = """
latest_ok AS (
  SELECT * FROM sentiment_responses WHERE error IS NULL
  QUALIFY row_number() OVER (PARTITION BY text_id ORDER BY scored_at DESC, scores.positive DESC,
                                   sentiment DESC, scores.negative DESC, scores.neutral DESC, scores.mixed DESC) = 1
), posts AS (
  SELECT DISTINCT ON (text_id) text_id, posted_at, author, lang FROM texts
)
"""

# Lexicon hit counts per distinct non-blank post.
_LEXICON = """
lex_posts AS (
  SELECT DISTINCT ON (text_id) text_id, tweet FROM texts
  WHERE tweet IS NOT NULL AND length(regexp_replace(tweet, '^\\s+|\\s+$', '', 'g')) > 0
), hits AS (
  SELECT p.text_id,
         count(*) FILTER (WHERE w.polarity = 'positive')::INTEGER AS positive_hits,
         count(*) FILTER (WHERE w.polarity = 'negative')::INTEGER AS negative_hits
  FROM lex_posts p LEFT JOIN (SELECT text_id, unnest(regexp_extract_all(lower(tweet), '\\p{L}+')) AS tok FROM lex_posts) t
       ON t.text_id = p.text_id
  LEFT JOIN opinion_words w ON w.word = t.tok
  GROUP BY p.text_id
), lex AS (
  SELECT text_id, positive_hits, negative_hits,
         greatest(positive_hits - negative_hits, 0) / (positive_hits + negative_hits + 0.5) AS positive,
         greatest(negative_hits - positive_hits, 0) / (positive_hits + negative_hits + 0.5) AS negative,
         0.5 / (positive_hits + negative_hits + 0.5) AS neutral,
         2.0 * least(positive_hits, negative_hits) / (positive_hits + negative_hits + 0.5) AS mixed
  FROM hits
), lex_class AS (
  SELECT *, CASE WHEN positive >= negative AND positive >= neutral AND positive >= mixed THEN 'POSITIVE'
                 WHEN negative >= neutral AND negative >= mixed THEN 'NEGATIVE'
                 WHEN neutral >= mixed THEN 'NEUTRAL' ELSE 'MIXED' END AS sentiment
  FROM lex
)
"""

# Majority human label per post.
_MAJORITY = """
votes AS (
  SELECT text_id, annotator, upper(trim(label)) AS label FROM text_annotations
  WHERE upper(trim(label)) IN ('POSITIVE', 'NEGATIVE', 'NEUTRAL', 'MIXED')
  QUALIFY row_number() OVER (PARTITION BY text_id, annotator ORDER BY annotated_at DESC, annotation_id DESC) = 1
), counted AS (
  SELECT text_id, label, count(*) AS n FROM votes GROUP BY text_id, label
), majority AS (
  SELECT text_id,
         CASE WHEN count(*) FILTER (WHERE n = max_n) = 1 THEN arg_max(label, n) END AS label,
         max(n)::INTEGER AS votes, sum(n)::INTEGER AS annotators
  FROM (SELECT *, max(n) OVER (PARTITION BY text_id) AS max_n FROM counted)
  GROUP BY text_id
)
"""

READ_TEXT_EXPORT = "SELECT text_id, posted_at, author, lang, tweet FROM texts"

BUILD_SENTIMENT_RECORDS = """
SELECT text_id, sentiment, round_even(scores.positive::DOUBLE, 4) AS positive, round_even(scores.negative::DOUBLE, 4) AS negative,
       round_even(scores.neutral::DOUBLE, 4) AS neutral, round_even(scores.mixed::DOUBLE, 4) AS mixed
FROM sentiment_responses WHERE error IS NULL
"""

DETECT_SENTIMENT_LEXICON = "WITH " + _LEXICON + """
SELECT text_id, positive_hits, negative_hits, sentiment, positive, negative, neutral, mixed FROM lex_class
"""

SENTIMENT_CLASS_DISTRIBUTION = "WITH " + _LATEST_OK + f"""
SELECT {_DAY} AS day, {_LANG} AS lang, l.sentiment, count(*)::BIGINT AS posts
FROM posts p JOIN latest_ok l USING (text_id) GROUP BY 1, 2, 3
"""

SENTIMENT_SCORE_CONSISTENCY = """
WITH s AS (
  SELECT text_id, sentiment,
         scores.positive::DOUBLE + scores.negative::DOUBLE + scores.neutral::DOUBLE + scores.mixed::DOUBLE AS score_sum,
         CASE WHEN scores.positive >= scores.negative AND scores.positive >= scores.neutral AND scores.positive >= scores.mixed THEN 'POSITIVE'
              WHEN scores.negative >= scores.neutral AND scores.negative >= scores.mixed THEN 'NEGATIVE'
              WHEN scores.neutral >= scores.mixed THEN 'NEUTRAL' ELSE 'MIXED' END AS top_class
  FROM sentiment_responses WHERE error IS NULL
)
SELECT text_id, sentiment, score_sum, top_class,
       coalesce(sentiment = top_class AND abs(score_sum - 1) <= 0.001, false) AS agrees FROM s
"""

TEXT_VALIDATION_QUARANTINE = """
SELECT text_id, reason FROM (
  SELECT DISTINCT ON (text_id) text_id,
    CASE WHEN tweet IS NULL THEN 'null_text'
         WHEN length(regexp_replace(tweet, '^\\s+|\\s+$', '', 'g')) = 0 THEN 'blank'
         WHEN octet_length(encode(tweet)) > 5000 THEN 'too_long'
         WHEN lang IS NOT NULL AND split_part(lower(trim(lang)), '-', 1) <> 'en' THEN 'unsupported_language'
    END AS reason
  FROM texts
) WHERE reason IS NOT NULL
"""

UPSERT_LATEST_SENTIMENT = """
SELECT text_id, scored_at, sentiment,
       round_even(scores.positive::DOUBLE, 4) AS positive, round_even(scores.negative::DOUBLE, 4) AS negative,
       round_even(scores.neutral::DOUBLE, 4) AS neutral, round_even(scores.mixed::DOUBLE, 4) AS mixed, error
FROM sentiment_responses
QUALIFY row_number() OVER (PARTITION BY text_id ORDER BY scored_at DESC, (error IS NULL) DESC, scores.positive DESC NULLS LAST,
                                 sentiment DESC, scores.negative DESC, error DESC) = 1
"""

OPINION_WORD_HITS = """
WITH posts AS (SELECT DISTINCT ON (text_id) text_id, tweet FROM texts WHERE tweet IS NOT NULL),
toks AS (SELECT text_id, unnest(regexp_extract_all(lower(tweet), '\\p{L}+')) AS tok FROM posts)
SELECT w.word, w.polarity, count(t.tok)::BIGINT AS hits, count(DISTINCT t.text_id)::BIGINT AS posts
FROM opinion_words w LEFT JOIN toks t ON t.tok = w.word
GROUP BY w.word, w.polarity
"""

MAJORITY_ANNOTATION = "WITH " + _MAJORITY + "SELECT text_id, label, votes, annotators FROM majority"

ANNOTATOR_AGREEMENT = """
WITH votes AS (
  SELECT text_id, annotator, upper(trim(label)) AS label FROM text_annotations
  QUALIFY row_number() OVER (PARTITION BY text_id, annotator ORDER BY annotated_at DESC, annotation_id DESC) = 1
), pairs AS (
  SELECT a.annotator AS annotator_a, b.annotator AS annotator_b, a.label AS la, b.label AS lb
  FROM votes a JOIN votes b ON a.text_id = b.text_id AND a.annotator < b.annotator
), g AS (
  SELECT annotator_a, annotator_b, count(*) AS shared, count(*) FILTER (WHERE la = lb) AS agree,
         sum(CASE WHEN la = 'POSITIVE' THEN 1 ELSE 0 END) AS ap, sum(CASE WHEN lb = 'POSITIVE' THEN 1 ELSE 0 END) AS bp,
         sum(CASE WHEN la = 'NEGATIVE' THEN 1 ELSE 0 END) AS an, sum(CASE WHEN lb = 'NEGATIVE' THEN 1 ELSE 0 END) AS bn,
         sum(CASE WHEN la = 'NEUTRAL' THEN 1 ELSE 0 END) AS au, sum(CASE WHEN lb = 'NEUTRAL' THEN 1 ELSE 0 END) AS bu,
         sum(CASE WHEN la = 'MIXED' THEN 1 ELSE 0 END) AS am, sum(CASE WHEN lb = 'MIXED' THEN 1 ELSE 0 END) AS bm
  FROM pairs GROUP BY 1, 2
), k AS (
  SELECT *, agree / shared AS po,
         (ap / shared) * (bp / shared) + (an / shared) * (bn / shared) + (au / shared) * (bu / shared) + (am / shared) * (bm / shared) AS pe
  FROM g
)
SELECT annotator_a, annotator_b, shared::BIGINT AS shared, po AS agreement,
       CASE WHEN pe = 1 THEN NULL ELSE (po - pe) / (1 - pe) END AS kappa
FROM k
"""

SENTIMENT_VS_ANNOTATION_CONFUSION = "WITH " + _MAJORITY + ", " + _LATEST_OK + """
SELECT m.label AS actual, l.sentiment AS predicted, count(*)::BIGINT AS posts
FROM majority m JOIN latest_ok l USING (text_id) WHERE m.label IS NOT NULL GROUP BY 1, 2
"""

SENTIMENT_MODEL_VS_LEXICON_AGREEMENT = "WITH " + _LATEST_OK + ", " + _LEXICON + f"""
SELECT {_LANG} AS lang, count(*)::BIGINT AS posts, count(*) FILTER (WHERE l.sentiment = x.sentiment)::BIGINT AS agree,
       count(*) FILTER (WHERE l.sentiment = x.sentiment) / count(*) AS share
FROM posts p JOIN latest_ok l USING (text_id) JOIN lex_class x USING (text_id)
GROUP BY 1
"""

AUTHOR_SENTIMENT_DAILY = "WITH " + _LATEST_OK + f"""
SELECT author, {_DAY} AS day, count(*)::BIGINT AS posts,
       count(*) FILTER (WHERE l.sentiment = 'POSITIVE')::BIGINT AS positive,
       count(*) FILTER (WHERE l.sentiment = 'NEGATIVE')::BIGINT AS negative,
       avg(l.scores.positive::DOUBLE) AS avg_positive
FROM posts p JOIN latest_ok l USING (text_id) GROUP BY 1, 2
"""

ROLLING_SENTIMENT_7DAY = "WITH " + _LATEST_OK + f"""
, d AS (SELECT {_DAY} AS d, l.sentiment FROM posts p JOIN latest_ok l USING (text_id)),
cal AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS day FROM d)
SELECT c.day, count(d.d)::BIGINT AS posts_7d, count(d.d) FILTER (WHERE d.sentiment = 'POSITIVE')::BIGINT AS positive_7d,
       CASE WHEN count(d.d) = 0 THEN NULL ELSE count(d.d) FILTER (WHERE d.sentiment = 'POSITIVE') / count(d.d) END AS positive_share
FROM cal c LEFT JOIN d ON d.d BETWEEN c.day - 6 AND c.day
GROUP BY c.day
"""

ANALYZE_TEXT_SENTIMENT = """
WITH latest AS (
  SELECT * FROM sentiment_responses
  QUALIFY row_number() OVER (PARTITION BY text_id ORDER BY scored_at DESC, (error IS NULL) DESC, scores.positive DESC NULLS LAST,
                                   sentiment DESC, scores.negative DESC, error DESC) = 1
)
SELECT t.text_id, t.tweet, l.sentiment,
       round_even(l.scores.positive::DOUBLE, 4) AS positive, round_even(l.scores.negative::DOUBLE, 4) AS negative,
       round_even(l.scores.neutral::DOUBLE, 4) AS neutral, round_even(l.scores.mixed::DOUBLE, 4) AS mixed
FROM texts t JOIN latest l USING (text_id)
WHERE l.error IS NULL AND t.tweet IS NOT NULL AND length(regexp_replace(t.tweet, '^\\s+|\\s+$', '', 'g')) > 0
"""

DUPLICATE_TEXT_GROUPS = """
WITH n AS (
  SELECT DISTINCT text_id, posted_at,
         regexp_replace(regexp_replace(lower(nfc_normalize(tweet)), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') AS norm
  FROM texts WHERE tweet IS NOT NULL AND length(regexp_replace(tweet, '^\\s+|\\s+$', '', 'g')) > 0
)
SELECT norm, count(DISTINCT text_id)::BIGINT AS posts, list(DISTINCT text_id ORDER BY text_id) AS text_ids,
       min(posted_at) AS first_posted_at
FROM n GROUP BY norm HAVING count(DISTINCT text_id) >= 2
"""

SENTIMENT_DRIVER_WORDS = "WITH " + _LATEST_OK + """
, p AS (
  SELECT DISTINCT text_id, tweet, sentiment = 'POSITIVE' AS good
  FROM texts JOIN latest_ok l USING (text_id) WHERE tweet IS NOT NULL AND sentiment IN ('POSITIVE', 'NEGATIVE')
), n AS (SELECT count(*) FILTER (WHERE good) AS good, count(*) FILTER (WHERE NOT good) AS bad FROM p),
w AS (SELECT DISTINCT text_id, good, unnest(regexp_extract_all(lower(tweet), '\\p{L}+')) AS word FROM p),
c AS (SELECT word, count(*) FILTER (WHERE good) AS pos, count(*) FILTER (WHERE NOT good) AS neg FROM w GROUP BY 1)
SELECT word, pos::BIGINT AS positive_posts, neg::BIGINT AS negative_posts,
       ln((pos + 0.5) / (n.good + 1)) - ln((neg + 0.5) / (n.bad + 1)) AS score
FROM c, n
"""

TRENDING_WORDS_DAILY = f"""
WITH p AS (SELECT DISTINCT ON (text_id) text_id, {_DAY} AS day, tweet FROM texts WHERE tweet IS NOT NULL),
w AS (SELECT DISTINCT text_id, day, unnest(regexp_extract_all(lower(tweet), '\\p{{L}}+')) AS word FROM p),
c AS (SELECT day, word, count(*) AS x FROM w GROUP BY ALL),
t AS (SELECT day, count(*) AS n FROM p GROUP BY day),
d AS (SELECT t.day, t.n::DOUBLE AS n, sum(b.n)::DOUBLE AS m FROM t JOIN t b ON b.day BETWEEN t.day - 7 AND t.day - 1 GROUP BY ALL),
j AS (
  SELECT c.day, c.word, c.x, n, m, coalesce(sum(b.x), 0) AS y
  FROM c JOIN d ON d.day = c.day LEFT JOIN c b ON b.word = c.word AND b.day BETWEEN c.day - 7 AND c.day - 1 GROUP BY ALL
), s AS (
  SELECT *, (x / n - y / m) / sqrt((x + y) / (n + m) * (1 - (x + y) / (n + m)) * (1 / n + 1 / m)) AS score FROM j WHERE x + y < n + m
)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY score DESC, word))::INTEGER AS rank, word,
       x::BIGINT AS posts, y::BIGINT AS posts_before, score
FROM s WHERE score > 0 QUALIFY rank <= 10
"""

NEXT_POSTS_TO_ANNOTATE = "WITH " + _LATEST_OK + """
, t AS (
  SELECT DISTINCT ON (text_id) text_id, tweet FROM texts
  WHERE tweet IS NOT NULL AND length(regexp_replace(tweet, '^\\s+|\\s+$', '', 'g')) > 0
), m AS (
  SELECT text_id, list_reverse_sort([scores.positive::DOUBLE, scores.negative::DOUBLE, scores.neutral::DOUBLE, scores.mixed::DOUBLE]) AS s
  FROM latest_ok
  WHERE scores.positive IS NOT NULL AND scores.negative IS NOT NULL AND scores.neutral IS NOT NULL AND scores.mixed IS NOT NULL
), c AS (
  SELECT text_id, tweet, s[1] - s[2] AS margin FROM t JOIN m USING (text_id)
  WHERE tweet NOT IN (SELECT tweet FROM t JOIN text_annotations USING (text_id))
  QUALIFY row_number() OVER (PARTITION BY tweet ORDER BY s[1] - s[2], text_id) = 1
)
SELECT (row_number() OVER (ORDER BY margin, text_id))::INTEGER AS rank, text_id, tweet, margin FROM c ORDER BY rank LIMIT 1000
"""
