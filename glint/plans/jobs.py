"""Jobs that keep state between runs or run on a stream, and the model-backed jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glint import session
from glint.functions.keys import is_image_key
from glint.functions.text import is_blank
from glint.functions.timefmt import utc_iso_text
from glint.operators import labels as L
from glint.operators import thumbnails as TH
from glint.operators.events import NOTIFICATION_SCHEMA
from glint.operators.objects import UPLOAD_BUCKET, in_bucket, named_objects
from glint.sources.batches import append_batch, read_batches


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return session.read_table(spark, root, name)


def label_result_rows(responses: DataFrame, min_confidence: float = 70.0, max_labels: int = 10) -> DataFrame:
    """Answers shaped as rows of the labelling-results table."""
    kept = F.when(
        F.col("error").isNull(),
        F.size(L.top_labels(F.coalesce(F.col("labels"), F.array()), min_confidence, max_labels)),
    )
    return responses.select(
        "bucket",
        F.col("key").alias("image"),
        "response_id",
        "requested_at",
        utc_iso_text(F.col("requested_at")).alias("analyzed_at"),
        kept.cast("int").alias("kept"),
        "error",
    )


def upsert_label_results(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Add the model's answers to a persistent results table and return each image's current outcome.

    The newest answer per (bucket, image) by requested_at, then response_id,
    wins whatever the batch order; replaying a batch changes nothing.
    """
    table = table or session.new_run_dir(spark, "label-results")
    answers = label_result_rows(_t(spark, root, "label_responses"))
    append_batch(answers, table)
    merged = L.latest_per_key(read_batches(spark, table, answers.schema), ["bucket", "image"], ["requested_at", "response_id"])
    return merged.select("image", "response_id", "analyzed_at", "kept", "error")


def resize_uploads_backfill(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Resize every upload named by the stored notifications into the thumbnail bucket."""
    out = session.new_run_dir(spark, "resize-backfill")
    store_root = store_root or f"{out}/store"
    keys = TH.uploaded_keys(_t(spark, root, "upload_events"))
    return TH.run_resize(spark, keys, _t(spark, root, "stored_objects"), store_root, f"{out}/run")


def resize_uploads_stream(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Resize uploads as notifications arrive on a stream; returns the final per-key results."""
    from glint.streaming.resize import run_resize_stream

    out = session.new_run_dir(spark, "resize-stream")
    store_root = store_root or f"{out}/store"
    stream = session.stream_table(spark, root, "upload_events", NOTIFICATION_SCHEMA)
    return run_resize_stream(spark, stream, lambda: _t(spark, root, "stored_objects"), store_root, out)


def sentiment_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score posts with the lexicon scorer as they arrive; returns the sink table."""
    from glint.streaming.sentiment import run_sentiment_stream
    from glint.plans.texts import TEXT_SCHEMA

    out = out or session.new_run_dir(spark, "sentiment-stream")
    stream = session.stream_table(spark, root, "texts", TEXT_SCHEMA)
    return run_sentiment_stream(spark, stream, _t(spark, root, "opinion_words"), f"{out}/sink", f"{out}/checkpoint")


def _training_rows(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    from glint.operators.annotations import majority_annotation

    posts = _t(spark, root, "texts").filter(~is_blank(F.col("tweet"))).select("text_id", "tweet").dropDuplicates(["text_id"])
    labels = majority_annotation(_t(spark, root, "text_annotations")).filter(F.col("label").isNotNull())
    return posts, posts.join(labels.select("text_id", "label"), "text_id")


def train_sentiment_classifier(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fit the text classifier on human majority labels, save it, report training accuracy,
    and return class probabilities for every distinct non-blank post."""
    from glint.operators import models as M

    out = out or session.new_run_dir(spark, "sentiment-classifier")
    posts, training = _training_rows(spark, root)
    training = training.checkpoint()
    model = M.train_sentiment_classifier(training)
    model.write().overwrite().save(f"{out}/model")
    predicted = M.predict_sentiment(model, posts)
    predicted.write.mode("overwrite").parquet(f"{out}/predictions")
    result = spark.read.parquet(f"{out}/predictions")
    report = (
        result.join(training.select("text_id", "label"), "text_id")
        .agg(
            F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("training_accuracy"),
            F.count(F.lit(1)).alias("training_posts"),
        )
    )
    report.write.mode("overwrite").json(f"{out}/report")
    return result


def detect_sentiment_pretrained(spark: SparkSession, root: str, model: str = "post-sentiment") -> DataFrame:
    """Score every distinct non-blank post with a trained model of the table ``model_files``.

    Columns: text_id, sentiment and the four class scores.
    """
    from glint.operators import models as M

    posts = _t(spark, root, "texts").filter(~is_blank(F.col("tweet"))).select("text_id", "tweet")
    scored = M.text_scores(spark, posts, M.load_model(_t(spark, root, "model_files"), model))
    return scored.drop("tweet").dropDuplicates(["text_id"])


def analyze_texts_by_model(
    spark: SparkSession, root: str, model: str = "post-sentiment", out: str | None = None
) -> DataFrame:
    """Score every post with a trained model; writes JSON records and the posts that can't be scored."""
    from glint.operators import models as M
    from glint.plans.texts import write_sentiment

    out = out or session.new_run_dir(spark, "text-sentiment-model")
    posts = _t(spark, root, "texts").select("text_id", "tweet")
    blank = is_blank(F.col("tweet"))
    scored = M.text_scores(spark, posts.filter(~blank), M.load_model(_t(spark, root, "model_files"), model))
    failed = posts.filter(blank).withColumn("reason", F.lit("blank_text"))
    return write_sentiment(scored.unionByName(failed, allowMissingColumns=True), out)


def near_duplicate_texts_approx(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of posts whose word sets are at least 0.7 similar (MinHash LSH, exact check)."""
    from glint.operators.similarity import near_duplicate_pairs

    session.shared_dir(spark)
    return near_duplicate_pairs(_t(spark, root, "texts"))


def detect_labels_pretrained(spark: SparkSession, root: str, model: str = "scene-labels") -> DataFrame:
    """Every label's confidence (0 to 100) for every decodable upload, by a trained model of ``model_files``."""
    from glint.operators import models as M

    uploads = in_bucket(_t(spark, root, "stored_objects"), UPLOAD_BUCKET).select("key", "content")
    answers = M.image_answers(spark, uploads, M.load_model(_t(spark, root, "model_files"), model), gif=True)
    return answers.select("key", F.inline("labels")).withColumnRenamed("name", "label")


def label_images_by_model(
    spark: SparkSession, root: str, model: str = "scene-labels", out: str | None = None
) -> DataFrame:
    """Run a trained model on the upload bucket's JPEG and PNG keys; one row per kept label and per failed image.

    Writes JSON records, CSV rows and failures like
    :func:`glint.plans.labelling.label_bucket_images`, with all images stamped
    with the start of the run.  Without image keys nothing is written.
    """
    from glint.operators import models as M
    from glint.plans.labelling import write_labels

    out = out or session.new_run_dir(spark, "label-model")
    images = in_bucket(_t(spark, root, "stored_objects"), UPLOAD_BUCKET).filter(is_image_key(F.col("key")))
    if images.select("key").isEmpty():
        return spark.createDataFrame([], "image string, label string, confidence double, error string")
    answers = M.image_answers(
        spark, images.select("bucket", "key", "content"), M.load_model(_t(spark, root, "model_files"), model)
    ).withColumn("requested_at", F.lit(dt.datetime.now(dt.timezone.utc)))
    done = write_labels(L.shape_outcomes(L.cut_labels(answers)), out).outcomes
    return done.select("image", F.inline_outer("kept"), "error").filter("name IS NOT NULL OR error IS NOT NULL").select(
        "image", F.col("name").alias("label"), "confidence", "error"
    )


_ANSWERS = "etag string, model string, labels array<struct<name: string, confidence: double>>, error string"


def fill_label_gaps(
    spark: SparkSession, root: str, model: str = "scene-labels", table: str | None = None, out: str | None = None
) -> DataFrame:
    """Labels for every JPEG or PNG key of the upload bucket, from stored answers where they still hold, else from a model.

    An answer holds if it succeeded and isn't older than the image.  The model's
    own answers are kept in ``table`` by etag and model, so it runs once on equal
    bytes, and a second run on unchanged images doesn't run it at all.  Failed
    images are written to ``out``.  Columns: image, label, confidence, source
    (answer or model), error; an image without labels has one row.
    """
    from glint.operators import models as M

    table, out = table or session.new_run_dir(spark, "model-answers"), out or session.new_run_dir(spark, "label-gaps")
    objects = _t(spark, root, "stored_objects")
    images = in_bucket(objects, UPLOAD_BUCKET).filter(is_image_key(F.col("key"))).select("bucket", "key", "modified_at", "etag")
    answers = _t(spark, root, "label_responses").withColumn("labels", L.top_labels(L.best_by_name(F.col("labels"))))
    answers = answers.select("bucket", "key", "requested_at", "response_id", "error", "labels")
    known = images.join(L.latest_response_per_image(answers), ["bucket", "key"], "left")
    holds = F.coalesce(F.col("error").isNull() & F.col("labels").isNotNull() & (F.col("requested_at") >= F.col("modified_at")), F.lit(False))
    pair = F.transform("labels", lambda x: F.struct(x["name"].alias("name"), x["confidence"].cast("double").alias("confidence")))
    known = known.select("key", "etag", F.when(holds, pair).alias("labels")).checkpoint()

    gaps = known.where("labels is null").select("key", "etag")
    stored = read_batches(spark, table, _ANSWERS).where(F.col("model") == model)
    new = gaps.join(stored, "etag", "left_anti").groupBy("etag").agg(F.min("key").alias("key")).checkpoint()
    if not new.isEmpty():
        found, _ = named_objects(new, objects, ["content"])
        judged = M.image_answers(spark, found, M.load_model(_t(spark, root, "model_files"), model), spread_rows=False)
        judged = judged.select("etag", F.lit(model).alias("model"), L.top_labels(L.best_by_name(F.col("labels"))).alias("labels"), "error")
        append_batch(judged, table)
        stored = read_batches(spark, table, _ANSWERS).where(F.col("model") == model)
    stored = stored.dropDuplicates(["etag"]).drop("model")

    filled = gaps.join(stored, "etag").select("key", "labels", F.lit("model").alias("source"), "error")
    filled.where("error is not null").select("key", "error").write.mode("overwrite").parquet(f"{out}/failed")
    kept = known.where("labels is not null").select("key", "labels", F.lit("answer").alias("source"), F.lit(None).cast("string").alias("error"))
    return kept.unionByName(filled).select(F.col("key").alias("image"), F.inline_outer("labels"), "source", "error").select(
        "image", F.col("name").alias("label"), "confidence", "source", "error"
    )
