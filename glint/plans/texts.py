"""Text and sentiment jobs over a table root holding ``texts``, ``sentiment_responses``,
``text_annotations`` and ``opinion_words``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glint import session
from glint.operators import annotations as A
from glint.operators import sentiment as S
from glint.operators.labels import latest_per_key
from glint.operators.trends import trending_words
from glint.sources import exports
from glint.sources.batches import append_batch, read_batches

TEXT_SCHEMA = T.StructType(
    [
        T.StructField("text_id", T.LongType()),
        T.StructField("posted_at", T.TimestampType()),
        T.StructField("author", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("tweet", T.StringType()),
    ]
)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return session.read_table(spark, root, name)


def read_text_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the posts as CSV and load them back with the declared schema."""
    out = out or session.new_run_dir(spark, "texts-csv")
    exports.write_csv(_t(spark, root, "texts").select(*TEXT_SCHEMA.fieldNames()), out)
    return exports.read_csv(spark, out, TEXT_SCHEMA)


def build_sentiment_records(spark: SparkSession, root: str) -> DataFrame:
    """Successful model answers shaped as records with rounded scores."""
    return S.build_sentiment_records(_t(spark, root, "sentiment_responses"))


def detect_sentiment_lexicon(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon scores for every distinct non-blank post."""
    return S.score_by_word_table(_t(spark, root, "texts"), _t(spark, root, "opinion_words"))


def sentiment_class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Posts per day, language and class."""
    return S.sentiment_class_distribution(_t(spark, root, "texts"), _t(spark, root, "sentiment_responses"))


def sentiment_score_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Sum-to-one and top-class check of each successful answer."""
    return S.sentiment_score_consistency(_t(spark, root, "sentiment_responses"))


def text_validation_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Check posts; write passing posts to a clean table and the rest to quarantine; return quarantine."""
    out = out or session.new_run_dir(spark, "text-validation")
    checked = S.validate_texts(_t(spark, root, "texts"))
    checked.write.mode("overwrite").parquet(f"{out}/checked")
    done = spark.read.parquet(f"{out}/checked")
    done.filter(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(f"{out}/clean")
    done.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine").select("text_id", "reason")


def upsert_latest_sentiment(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Add the model's answers to a persistent table and return each post's current sentiment."""
    table = table or session.new_run_dir(spark, "latest-sentiment")
    answers = S.sentiment_state(_t(spark, root, "sentiment_responses"))
    append_batch(answers, table)
    order = ["scored_at", "_ok", "_pos", "sentiment", "positive", "negative", "neutral", "mixed", "error"]
    merged = latest_per_key(read_batches(spark, table, answers.schema), ["text_id"], order)
    return merged.select("text_id", "scored_at", "sentiment", "positive", "negative", "neutral", "mixed", "error")


def opinion_word_hits(spark: SparkSession, root: str) -> DataFrame:
    """Hits and posts per opinion word."""
    return S.opinion_word_hits(_t(spark, root, "texts"), _t(spark, root, "opinion_words"))


def duplicate_text_groups(spark: SparkSession, root: str) -> DataFrame:
    """Posts sharing a normalised text."""
    return S.duplicate_text_groups(spark, _t(spark, root, "texts"))


def majority_annotation(spark: SparkSession, root: str) -> DataFrame:
    """Majority human label per post."""
    return A.majority_annotation(_t(spark, root, "text_annotations"))


def annotator_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Agreement and kappa per rater pair."""
    return A.annotator_agreement(_t(spark, root, "text_annotations"))


def sentiment_vs_annotation_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Model class against human majority label."""
    majority = A.majority_annotation(_t(spark, root, "text_annotations"))
    model = S.latest_ok_response(_t(spark, root, "sentiment_responses"))
    return A.confusion(majority, model)


def sentiment_model_vs_lexicon_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Agreement of lexicon and model classes per language."""
    texts = _t(spark, root, "texts")
    scored = S.score_by_word_table(texts, _t(spark, root, "opinion_words"))
    return S.model_vs_lexicon_agreement(texts, _t(spark, root, "sentiment_responses"), scored)


def author_sentiment_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per author and day sentiment counts."""
    return S.author_sentiment_daily(_t(spark, root, "texts"), _t(spark, root, "sentiment_responses"))


def rolling_sentiment_7day(spark: SparkSession, root: str) -> DataFrame:
    """Trailing seven-day positive share per day."""
    return S.rolling_sentiment_7day(_t(spark, root, "texts"), _t(spark, root, "sentiment_responses"))


def sentiment_driver_words(spark: SparkSession, root: str) -> DataFrame:
    """Words that set positive posts apart from negative ones."""
    session.shared_dir(spark)
    return S.sentiment_driver_words(_t(spark, root, "texts"), _t(spark, root, "sentiment_responses"))


def trending_words_daily(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` words of each day that posts use far more often than in the week before."""
    return trending_words(_t(spark, root, "texts"), k)


def next_posts_to_annotate(spark: SparkSession, root: str, k: int = 1000) -> DataFrame:
    """The ``k`` posts that people should label next: the model is least sure of them."""
    return A.next_to_annotate(_t(spark, root, "texts"), _t(spark, root, "sentiment_responses"), _t(spark, root, "text_annotations"), k)


def analyze_text_sentiment(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Class and scores per post from the model's answers; writes JSON records and failures."""
    out = out or session.new_run_dir(spark, "text-sentiment")
    return write_sentiment(S.analyze_text_sentiment(_t(spark, root, "texts"), _t(spark, root, "sentiment_responses")), out)


def write_sentiment(judged: DataFrame, out: str) -> DataFrame:
    """Write posts with their scores or the ``reason`` of their failure; returns the scored ones.

    ``results`` holds all posts and is written first, so that they are judged
    once; JSON records (scores to 4 places) and ``failures`` are made from it.
    """
    judged.write.mode("overwrite").parquet(f"{out}/results")
    results = judged.sparkSession.read.parquet(f"{out}/results")
    done = results.where("reason is null").drop("reason")
    scores = [F.bround(c, 4).alias(c) for c in ("positive", "negative", "neutral", "mixed")]
    exports.write_json(done.select("tweet", "sentiment", F.struct(*scores).alias("scores")), f"{out}/records")
    results.where("reason is not null").select("text_id", "tweet", "reason").write.mode("overwrite").parquet(f"{out}/failures")
    return done
