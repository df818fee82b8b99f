"""Image-labelling jobs over a table root holding ``stored_objects`` and ``label_responses``.

Each function takes ``(spark, root)`` and returns a DataFrame.  The end-to-end
job :func:`label_bucket_images` also writes its JSON records, CSV rows and
failure table; the others are the building blocks and reports of that job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glint import session
from glint.functions.keys import is_image_key
from glint.operators import label_analytics as LA
from glint.operators import labels as L
from glint.sources import exports

UPLOAD_BUCKET = "photo-inbox-east"

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("image", T.StringType()),
        T.StructField("analyzed_at", T.StringType()),
        T.StructField(
            "labels",
            T.ArrayType(
                T.StructType([T.StructField("name", T.StringType()), T.StructField("confidence", T.DoubleType())])
            ),
        ),
    ]
)
FLAT_SCHEMA = T.StructType(
    [
        T.StructField("image", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("confidence", T.DoubleType()),
    ]
)


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return session.read_table(spark, root, "label_responses")


def image_keys(spark: SparkSession, root: str, bucket: str = UPLOAD_BUCKET) -> DataFrame:
    """(bucket, key) of the objects in ``bucket`` whose key names a JPEG or PNG."""
    objects = session.read_table(spark, root, "stored_objects")
    return objects.filter(F.col("bucket") == bucket).filter(is_image_key(F.col("key"))).select("bucket", "key")


def filter_labels_threshold(spark: SparkSession, root: str, min_confidence: float = 70.0) -> DataFrame:
    """Label candidates at or above the threshold on the unrounded value."""
    return L.filter_labels(_responses(spark, root), min_confidence)


def top_labels_per_image(spark: SparkSession, root: str, max_labels: int = 10, min_confidence: float = 70.0) -> DataFrame:
    """Each error-free response cut to its best labels, ranked."""
    return L.top_labels_per_response(_responses(spark, root), min_confidence, max_labels)


def build_label_records(spark: SparkSession, root: str) -> DataFrame:
    """One nested record per image whose latest answer succeeded."""
    return L.build_label_records(L.image_outcomes(_responses(spark, root)))


def flatten_label_records(spark: SparkSession, root: str) -> DataFrame:
    """The records flattened to one row per image and kept label."""
    return L.flatten_label_records(build_label_records(spark, root))


def split_label_failures(spark: SparkSession, root: str) -> DataFrame:
    """Images whose latest answer failed, with the error."""
    answers = _responses(spark, root).select("bucket", "key", "response_id", "requested_at", "error")
    return L.split_label_failures(L.latest_response_per_image(answers).withColumnRenamed("key", "image"))


def export_label_records_json(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the records as JSON Lines (overwriting) and return them read back."""
    out = out or session.new_run_dir(spark, "label-records-json")
    exports.write_json(build_label_records(spark, root), out)
    return exports.read_json(spark, out, RECORD_SCHEMA)


def export_labels_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the flat rows as CSV with header image,label,confidence and return them read back."""
    out = out or session.new_run_dir(spark, "labels-csv")
    exports.write_csv(flatten_label_records(spark, root).select("image", "label", "confidence"), out)
    return exports.read_csv(spark, out, FLAT_SCHEMA)


@dataclass
class LabelRun:
    """Outputs of one labelling run (DataFrames over written files)."""

    rows: DataFrame
    outcomes: DataFrame | None
    records_path: str | None
    csv_path: str | None
    failures_path: str | None


def label_images(
    spark: SparkSession,
    images: DataFrame,
    responses: DataFrame,
    out: str,
    min_confidence: float = 70.0,
    max_labels: int = 10,
) -> LabelRun:
    """Label every image of ``images`` (bucket, key) from the model's answers and write the results.

    An image without an answer is a failure (``no_response``).  With no image
    keys at all nothing is written.
    """
    if images.isEmpty():
        empty = spark.createDataFrame(
            [], "image string, rank int, label string, confidence double, analyzed_at string"
        )
        return LabelRun(empty, None, None, None, None)
    targets = images.select("bucket", "key").distinct()
    wanted = responses.join(targets, ["bucket", "key"], "left_semi")
    outcomes = L.image_outcomes(wanted, min_confidence, max_labels)
    per_image = targets.join(outcomes.withColumnRenamed("image", "key"), ["bucket", "key"], "left").select(
        "bucket",
        F.col("key").alias("image"),
        "analyzed_at",
        "kept",
        "labels",
        F.when(F.col("requested_at").isNull(), F.lit("no_response")).otherwise(F.col("error")).alias("error"),
        "requested_at",
    )
    return write_labels(per_image, out)


def write_labels(per_image: DataFrame, out: str) -> LabelRun:
    """Write one labelling run: JSON records, CSV rows and failures.

    The outcomes, one per image, are computed once and written to
    ``out/outcomes``; everything else is derived from that table.
    """
    per_image.write.mode("overwrite").parquet(f"{out}/outcomes")
    done = per_image.sparkSession.read.parquet(f"{out}/outcomes")
    records = L.build_label_records(done)
    exports.write_json(records, f"{out}/records")
    exports.write_csv(L.flatten_label_records(records).select("image", "label", "confidence"), f"{out}/labels_csv")
    L.split_label_failures(done).write.mode("overwrite").parquet(f"{out}/failures")
    rows = L.flatten_label_records(records, "analyzed_at")
    return LabelRun(
        rows.select("image", "rank", "label", "confidence", "analyzed_at"),
        done,
        f"{out}/records",
        f"{out}/labels_csv",
        f"{out}/failures",
    )


def label_bucket_images(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """End-to-end labelling of the upload bucket's JPEG/PNG keys; returns the flat rows."""
    out = out or session.new_run_dir(spark, "label-bucket")
    return label_images(spark, image_keys(spark, root), _responses(spark, root), out).rows


def _kept(spark: SparkSession, root: str) -> DataFrame:
    return L.kept_labels_per_image(_responses(spark, root))


def label_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Images and mean confidence per kept label, over the upload bucket's image keys."""
    kept = _kept(spark, root).withColumnRenamed("image", "key")
    kept = kept.join(image_keys(spark, root), ["bucket", "key"], "left_semi").withColumnRenamed("key", "image")
    return LA.label_frequency(kept)


def analysis_error_report(spark: SparkSession, root: str) -> DataFrame:
    """Failures by error code over all requests."""
    return LA.analysis_error_report(_responses(spark, root))


def label_cooccurrence_pairs(spark: SparkSession, root: str, min_images: int = 1) -> DataFrame:
    """Pairs of labels kept together, with image counts."""
    return LA.label_cooccurrence_pairs(_kept(spark, root), min_images)


def label_confidence_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50/p90/p99 of raw confidence per label name."""
    return LA.label_confidence_quantiles(_responses(spark, root))


def label_ancestor_closure(spark: SparkSession, root: str) -> DataFrame:
    """Transitive closure of the label hierarchy with shortest depths."""
    session.shared_dir(spark)
    return LA.label_ancestor_closure(_responses(spark, root))


def label_category_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Images and distinct labels per label category."""
    return LA.label_category_rollup(_kept(spark, root))


def model_version_label_drift(spark: SparkSession, root: str) -> DataFrame:
    """Kept-label set differences between the two model versions per image."""
    return LA.model_version_label_drift(_responses(spark, root))


def label_inverted_index(spark: SparkSession, root: str) -> DataFrame:
    """Label -> sorted image keys."""
    return LA.label_inverted_index(_kept(spark, root))


def top_images_per_label(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Best ``k`` images per label."""
    return LA.top_images_per_label(_kept(spark, root), k)


def label_search_all_of(spark: SparkSession, root: str, labels: list[str] | None = None) -> DataFrame:
    """Images keeping every queried label (default Human and Outdoors)."""
    query = ["Human", "Outdoors"] if labels is None else labels
    records = build_label_records(spark, root)
    return LA.label_search_all_of(records.withColumn("bucket", F.lit(None)), _kept(spark, root), query)


def upload_processing_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per upload day, how far resizing and labelling have come."""
    return LA.upload_processing_daily(session.read_table(spark, root, "stored_objects"), _responses(spark, root))
