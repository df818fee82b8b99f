"""Text-sentiment operators: lexicon scorer, model-answer shaping, validation, reports.

The default scorer counts opinion-word hits (after Hu and Liu, 2004) and turns
the counts ``p`` and ``n`` into four class scores that sum to one, with
``d = p + n + 0.5``: positive ``max(p-n, 0)/d``, negative ``max(n-p, 0)/d``,
mixed ``2*min(p, n)/d`` and neutral ``0.5/d``.  The word list is small and
fixed, so it is embedded in the expression after a size check and every post is
scored where it is read, without a join or shuffle.  A larger list is joined to the
posts' words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glint.functions.text import is_blank, language_or_unknown, letter_tokens, normalized_text
from glint.functions.timefmt import utc_date
from glint.operators.labels import latest_per_key

CLASSES = ("POSITIVE", "NEGATIVE", "NEUTRAL", "MIXED")
# Largest word list embedded in expressions; a bigger one is joined.
MAX_LEXICON_WORDS = 100_000


def load_lexicon(words: DataFrame) -> tuple[list[str], list[str]]:
    """Positive and negative words of an opinion-word table, after checking its size."""
    rows = (
        words.select(F.lower(F.col("word")).alias("w"), F.lower(F.col("polarity")).alias("p"))
        .limit(MAX_LEXICON_WORDS + 1)
        .collect()
    )
    if len(rows) > MAX_LEXICON_WORDS:
        raise ValueError(f"opinion word list has more than {MAX_LEXICON_WORDS} rows")
    pos = sorted({r.w for r in rows if r.p == "positive" and r.w})
    neg = sorted({r.w for r in rows if r.p == "negative" and r.w})
    return pos, neg


def hit_count(tokens: Column, words: list[str]) -> Column:
    """Number of tokens equal to one of ``words``, with repetition."""
    return F.size(F.filter(tokens, lambda t: t.isin(words))).cast("int")


def top_class(pos: Column, neg: Column, neu: Column, mix: Column) -> Column:
    """Class with the largest score; ties go in the order POSITIVE, NEGATIVE, NEUTRAL, MIXED."""
    return (
        F.when((pos >= neg) & (pos >= neu) & (pos >= mix), F.lit("POSITIVE"))
        .when((neg >= neu) & (neg >= mix), F.lit("NEGATIVE"))
        .when(neu >= mix, F.lit("NEUTRAL"))
        .otherwise(F.lit("MIXED"))
    )


def lexicon_scores(texts: DataFrame, positive: list[str], negative: list[str], text_col: str = "tweet") -> DataFrame:
    """Score every row with a non-blank text; copies of a text_id collapse after scoring.

    Columns: text_id, positive_hits, negative_hits, sentiment, positive,
    negative, neutral, mixed.
    """
    tokens = letter_tokens(F.col(text_col))
    scored = texts.filter(~is_blank(F.col(text_col))).select(
        "text_id",
        hit_count(tokens, positive).alias("positive_hits"),
        hit_count(tokens, negative).alias("negative_hits"),
    )
    return _with_scores(scored)


def score_by_word_table(texts: DataFrame, words: DataFrame, most_embedded: int = MAX_LEXICON_WORDS) -> DataFrame:
    """:func:`lexicon_scores` by an opinion-word table of any size, one row for each text_id.

    Above ``most_embedded`` rows the posts' words are joined to the table, which
    Spark broadcasts or shuffles as its size asks for.
    """
    if words.limit(most_embedded + 1).count() <= most_embedded:
        return lexicon_scores(texts, *load_lexicon(words)).dropDuplicates(["text_id"])
    tokens = texts.filter(~is_blank(F.col("tweet"))).select("text_id", F.posexplode_outer(letter_tokens(F.col("tweet"))).alias("at", "token"))
    listed = words.select(F.lower("word").alias("token"), F.lower("polarity").alias("polarity"))
    found = tokens.join(listed, "token", "left").groupBy("text_id")
    hits = (F.count_distinct(F.when(F.col("polarity") == p, F.col("at"))).cast("int").alias(f"{p}_hits") for p in ("positive", "negative"))
    return _with_scores(found.agg(*hits))


def _with_scores(scored: DataFrame) -> DataFrame:
    """Class and scores from the two numbers of hits."""
    p = F.col("positive_hits").cast("double")
    n = F.col("negative_hits").cast("double")
    d = p + n + F.lit(0.5)
    out = scored.select(
        "text_id",
        "positive_hits",
        "negative_hits",
        (F.greatest(p - n, F.lit(0.0)) / d).alias("positive"),
        (F.greatest(n - p, F.lit(0.0)) / d).alias("negative"),
        (F.lit(0.5) / d).alias("neutral"),
        (F.lit(2.0) * F.least(p, n) / d).alias("mixed"),
    )
    out = out.withColumn("sentiment", top_class(F.col("positive"), F.col("negative"), F.col("neutral"), F.col("mixed")))
    return out.select(
        "text_id", "positive_hits", "negative_hits", "sentiment", "positive", "negative", "neutral", "mixed"
    )


def score_columns(scores: Column, places: int | None = None) -> list[Column]:
    """The four scores widened to double (optionally rounded half-even) as named columns."""
    out = []
    for name in ("positive", "negative", "neutral", "mixed"):
        v = scores[name].cast("double")
        out.append((F.bround(v, places) if places is not None else v).alias(name))
    return out


def latest_ok_response(responses: DataFrame) -> DataFrame:
    """Latest error-free answer per text_id by scored_at, ties to the larger positive score."""
    ok = responses.filter(F.col("error").isNull()).withColumn("_pos", F.col("scores.positive"))
    return latest_per_key(
        ok, ["text_id"], ["scored_at", "_pos", "sentiment", "scores", "language_code"]
    ).drop("_pos")


def latest_response(responses: DataFrame) -> DataFrame:
    """Latest answer per text_id by scored_at; among ties an error-free one, then larger positive."""
    df = responses.withColumn("_ok", F.col("error").isNull()).withColumn("_pos", F.col("scores.positive"))
    return latest_per_key(
        df, ["text_id"], ["scored_at", "_ok", "_pos", "sentiment", "scores", "error", "language_code"]
    ).drop("_ok", "_pos")


def build_sentiment_records(responses: DataFrame) -> DataFrame:
    """Each successful answer as text_id, class and four scores rounded half-even to 4 places."""
    return responses.filter(F.col("error").isNull()).select("text_id", "sentiment", *score_columns(F.col("scores"), 4))


def sentiment_score_consistency(responses: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Per successful answer: score sum, top class, and whether the answer agrees with both."""
    s = F.col("scores")
    total = s["positive"].cast("double") + s["negative"].cast("double") + s["neutral"].cast("double") + s["mixed"].cast("double")
    top = top_class(s["positive"], s["negative"], s["neutral"], s["mixed"])
    out = responses.filter(F.col("error").isNull()).select("text_id", "sentiment", total.alias("score_sum"), top.alias("top_class"))
    agrees = (F.col("sentiment") == F.col("top_class")) & (F.abs(F.col("score_sum") - 1.0) <= F.lit(tolerance))
    return out.withColumn("agrees", F.coalesce(agrees, F.lit(False)))


def distinct_posts(texts: DataFrame) -> DataFrame:
    """One row per text_id (rows sharing a text_id are copies), without the text itself."""
    return texts.select("text_id", "posted_at", "author", "lang").dropDuplicates(["text_id"])


def sentiment_class_distribution(texts: DataFrame, responses: DataFrame) -> DataFrame:
    """Posts per UTC day, base language and model class."""
    latest = latest_ok_response(responses).select("text_id", "sentiment")
    posts = distinct_posts(texts).join(latest, "text_id")
    return posts.groupBy(
        utc_date(F.col("posted_at")).alias("day"), language_or_unknown(F.col("lang")).alias("lang"), "sentiment"
    ).agg(F.count(F.lit(1)).alias("posts"))


def validation_reason(text: Column, lang: Column, max_bytes: int = 5000) -> Column:
    """First failing rule: null_text, blank, too_long (UTF-8 bytes), unsupported_language."""
    base = F.split(F.lower(F.regexp_replace(lang, r"(?U)^\s+|\s+$", "")), "-").getItem(0)
    return (
        F.when(text.isNull(), F.lit("null_text"))
        .when(is_blank(text), F.lit("blank"))
        .when(F.octet_length(text) > int(max_bytes), F.lit("too_long"))
        .when(lang.isNotNull() & (base != F.lit("en")), F.lit("unsupported_language"))
    )


def validate_texts(texts: DataFrame, max_bytes: int = 5000) -> DataFrame:
    """Distinct posts with a ``reason`` column (null for posts that pass)."""
    return texts.withColumn("reason", validation_reason(F.col("tweet"), F.col("lang"), max_bytes)).dropDuplicates(
        ["text_id"]
    )


def opinion_word_hits(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Per opinion word: hits over all distinct posts and posts with at least one hit."""
    tokens = texts.filter(F.col("tweet").isNotNull()).select("text_id", F.posexplode(letter_tokens(F.col("tweet"))).alias("at", "word"))
    found = tokens.join(words.select("word"), "word", "left_semi")
    by_post = found.groupBy("word", "text_id").agg(F.count_distinct("at").alias("n"))  # copies of a post count once
    counts = by_post.groupBy("word").agg(F.sum("n").alias("hits"), F.count(F.lit(1)).alias("posts"))
    return words.select("word", "polarity").join(counts, "word", "left").select(
        "word", "polarity", F.coalesce("hits", F.lit(0)).cast("long").alias("hits"), F.coalesce("posts", F.lit(0)).cast("long").alias("posts")
    )


def sentiment_driver_words(texts: DataFrame, responses: DataFrame) -> DataFrame:
    """Per word, in how many positive and negative posts it occurs, and the log ratio of its two shares.

    Shares are smoothed by half a post, so a word of one class only has a
    finite score; above 0 it leans positive.  Classes are the model's latest.
    """
    classed = latest_ok_response(responses).filter(F.col("sentiment").isin("POSITIVE", "NEGATIVE"))
    words = texts.filter(F.col("tweet").isNotNull()).select(
        "text_id", F.array_distinct(letter_tokens(F.col("tweet"))).alias("words")
    )
    posts = (
        words.join(classed.select("text_id", (F.col("sentiment") == "POSITIVE").alias("good")), "text_id")
        .dropDuplicates(["text_id"])
        .select("words", "good")
        .checkpoint()
    )
    total = posts.agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).first()
    counts = posts.select(F.explode("words").alias("word"), "good").groupBy("word").agg(
        F.count_if("good").alias("positive_posts"), F.count_if(~F.col("good")).alias("negative_posts")
    )
    share = {c: F.log((F.col(c) + 0.5) / (n + 1)) for c, n in (("positive_posts", total.good), ("negative_posts", total.bad))}
    return counts.withColumn("score", share["positive_posts"] - share["negative_posts"])


def duplicate_text_groups(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """Posts sharing a normalised text (NFC, lower case, trimmed, single spaces)."""
    normed = texts.filter(~is_blank(F.col("tweet"))).select(
        "text_id", "posted_at", normalized_text(spark, F.col("tweet")).alias("norm")
    )
    return (
        normed.groupBy("norm")
        .agg(F.array_sort(F.collect_set("text_id")).alias("text_ids"), F.min("posted_at").alias("first_posted_at"))
        .withColumn("posts", F.size("text_ids").cast("long"))
        .filter(F.col("posts") >= 2)
        .select("norm", "posts", "text_ids", "first_posted_at")
    )


def author_sentiment_daily(texts: DataFrame, responses: DataFrame) -> DataFrame:
    """Per author and UTC day: posts, positive and negative posts, mean positive score."""
    latest = latest_ok_response(responses).select("text_id", "sentiment", F.col("scores.positive").cast("double").alias("pos"))
    posts = distinct_posts(texts).join(latest, "text_id")
    return posts.groupBy("author", utc_date(F.col("posted_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("sentiment") == "POSITIVE").alias("positive"),
        F.count_if(F.col("sentiment") == "NEGATIVE").alias("negative"),
        F.avg("pos").alias("avg_positive"),
    )


def rolling_sentiment_7day(texts: DataFrame, responses: DataFrame) -> DataFrame:
    """Trailing 7-day post count and positive share for every day from first to last, gaps included.

    Each day's counts are fanned out to the seven days whose window holds it
    and summed, so no window function has to see all days in one task.
    """
    latest = latest_ok_response(responses).select("text_id", "sentiment")
    posts = distinct_posts(texts).join(latest, "text_id").select(
        utc_date(F.col("posted_at")).alias("d"), (F.col("sentiment") == "POSITIVE").cast("long").alias("pos")
    )
    daily = posts.groupBy("d").agg(F.count(F.lit(1)).alias("n"), F.sum("pos").alias("p"))
    bounds = daily.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    spread = daily.select(F.explode(F.sequence(F.col("d"), F.date_add(F.col("d"), 6))).alias("day"), "n", "p")
    sums = spread.groupBy("day").agg(F.sum("n").alias("posts_7d"), F.sum("p").alias("positive_7d"))
    out = calendar.join(sums, "day", "left").select(
        "day",
        F.coalesce("posts_7d", F.lit(0)).cast("long").alias("posts_7d"),
        F.coalesce("positive_7d", F.lit(0)).cast("long").alias("positive_7d"),
    )
    share = F.when(F.col("posts_7d") == 0, F.lit(None).cast("double")).otherwise(F.col("positive_7d") / F.col("posts_7d"))
    return out.withColumn("positive_share", share)


def model_vs_lexicon_agreement(texts: DataFrame, responses: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per base language: posts with both a model and a lexicon class, and how often they agree."""
    model = latest_ok_response(responses).select("text_id", F.col("sentiment").alias("model"))
    lex = lexicon.select("text_id", F.col("sentiment").alias("lex")).dropDuplicates(["text_id"])
    langs = distinct_posts(texts).select("text_id", language_or_unknown(F.col("lang")).alias("lang"))
    both = langs.join(model, "text_id").join(lex, "text_id")
    return both.groupBy("lang").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(F.col("model") == F.col("lex")).alias("agree")
    ).withColumn("share", F.col("agree") / F.col("posts"))


def analyze_text_sentiment(texts: DataFrame, responses: DataFrame) -> DataFrame:
    """Per texts row the latest answer's class and rounded scores, or the ``reason`` why it has none.

    Reasons: blank_text (null or blank), no_response, or the answer's error code.
    """
    latest = latest_response(responses).select(
        "text_id", F.col("sentiment").alias("_cls"), F.col("scores").alias("_scores"), F.col("error").alias("_err"), F.lit(True).alias("_has")
    )
    joined = texts.join(latest, "text_id", "left")
    reason = (
        F.when(is_blank(F.col("tweet")), F.lit("blank_text"))
        .when(F.col("_has").isNull(), F.lit("no_response"))
        .when(F.col("_err").isNotNull(), F.col("_err"))
    )
    return joined.select(
        "text_id", "tweet", F.col("_cls").alias("sentiment"), *score_columns(F.col("_scores"), 4), reason.alias("reason")
    )


def sentiment_state(responses: DataFrame) -> DataFrame:
    """Answers shaped as rows of the current-sentiment table (scores rounded to 4 places)."""
    return responses.select(
        "text_id",
        "scored_at",
        "sentiment",
        *score_columns(F.col("scores"), 4),
        "error",
        F.col("error").isNull().alias("_ok"),
        F.col("scores.positive").alias("_pos"),
    )
