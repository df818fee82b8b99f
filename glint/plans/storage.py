"""Object-store jobs over a table root holding ``stored_objects`` (and ``upload_events``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glint import session
from glint.operators import objects as O
from glint.operators.lookalikes import lookalike_images

DEFAULT_CUTOFF = dt.datetime(2026, 3, 20, 0, 0, 0, tzinfo=dt.timezone.utc)


def _objects(spark: SparkSession, root: str) -> DataFrame:
    return session.read_table(spark, root, "stored_objects")


def list_bucket_objects(spark: SparkSession, root: str, bucket: str = O.UPLOAD_BUCKET) -> DataFrame:
    """Full listing of one bucket."""
    return O.list_bucket_objects(_objects(spark, root), bucket)


def summarize_bucket_listing(spark: SparkSession, root: str, buckets: list[str] | None = None) -> DataFrame:
    """Object and image counts per bucket with a status."""
    return O.summarize_bucket_listing(spark, _objects(spark, root), buckets or [O.UPLOAD_BUCKET, O.THUMB_BUCKET])


def filter_image_keys(spark: SparkSession, root: str) -> DataFrame:
    """Upload keys that name a JPEG or PNG."""
    return O.filter_image_keys(_objects(spark, root))


def inspect_image_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Real format and header size of each upload."""
    return O.inspect_image_bytes(spark, _objects(spark, root))


def content_type_mismatch_report(spark: SparkSession, root: str) -> DataFrame:
    """Uploads whose declared type disagrees with their bytes."""
    return O.content_type_mismatch_report(_objects(spark, root))


def duplicate_content_groups(spark: SparkSession, root: str) -> DataFrame:
    """Uploads stored more than once with identical bytes."""
    return O.duplicate_content_groups(_objects(spark, root))


def image_dimension_profile(spark: SparkSession, root: str) -> DataFrame:
    """Pixel-size profile per image format."""
    return O.image_dimension_profile(spark, _objects(spark, root))


def unsupported_image_report(spark: SparkSession, root: str) -> DataFrame:
    """Image-named uploads labelling would reject."""
    return O.unsupported_image_report(_objects(spark, root))


def orphan_resized_objects(spark: SparkSession, root: str) -> DataFrame:
    """Thumbnails without a source upload."""
    return O.orphan_resized_objects(_objects(spark, root))


def storage_usage_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Counts and bytes per bucket and content type with subtotals."""
    return O.storage_usage_rollup(_objects(spark, root))


def purge_before_cutoff_dry_run(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Thumbnails a purge with cutoff ``as_of`` would delete; nothing is deleted."""
    return O.purge_candidates(_objects(spark, root), O.THUMB_BUCKET, as_of)


def resize_stored_images(spark: SparkSession, root: str, width: int = 300, height: int = 300) -> DataFrame:
    """Resize every upload; report status, format and sizes."""
    uploads = O.in_bucket(_objects(spark, root), O.UPLOAD_BUCKET).select("key", "content")
    out = O.resize_images(spark, uploads, width, height)
    return out.select(
        "key",
        "status",
        F.col("resized.format").alias("format"),
        F.col("resized.src_width").alias("src_width"),
        F.col("resized.src_height").alias("src_height"),
        F.col("resized.width").alias("width"),
        F.col("resized.height").alias("height"),
    )


def resize_output_verification(spark: SparkSession, root: str) -> DataFrame:
    """Check each thumbnail decodes at 300 x 300 in its source's format."""
    return O.resize_output_verification(spark, _objects(spark, root))


def resize_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Decodable uploads without a current thumbnail."""
    return O.resize_backlog(spark, _objects(spark, root))


def lookalike_uploads_approx(spark: SparkSession, root: str, max_distance: float = 10.0) -> DataFrame:
    """Uploads that show the same picture as another one, even in another size or format."""
    uploads = O.in_bucket(_objects(spark, root), O.UPLOAD_BUCKET).select("key", "content")
    return lookalike_images(spark, uploads, max_distance)


def detect_labels_color_model(spark: SparkSession, root: str) -> DataFrame:
    """Colour test-model labels for every valid PNG upload."""
    uploads = O.in_bucket(_objects(spark, root), O.UPLOAD_BUCKET).select("key", "content")
    return O.color_model_labels(spark, uploads)
