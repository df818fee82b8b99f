"""Thumbnail jobs: resize uploaded images into the thumbnail bucket.

Only keys travel through joins; image bytes are read where the object table
stores them, resized in the executor JVM, and written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glint.functions import image_bytes as IB
from glint.operators import events as E
from glint.operators.objects import THUMB_BUCKET, UPLOAD_BUCKET, named_objects
from glint.sources.objectstore import list_objects, object_types, read_objects, record_types, write_objects

RESULT_COLUMNS = ["key", "status", "format", "width", "height", "content_type"]


def uploaded_keys(events: DataFrame, bucket: str = UPLOAD_BUCKET) -> DataFrame:
    """Distinct URL-decoded keys of ObjectCreated records naming ``bucket``."""
    return (
        E.explode_records(events)
        .filter(E.is_created() & (F.col("bucket") == bucket) & F.col("key").isNotNull())
        .select("key")
        .distinct()
    )


def thumbnails_of(spark: SparkSession, found: DataFrame, width: int = 300, height: int = 300) -> DataFrame:
    """Resize rows of (key, content, content_type).

    A null content has the status ``missing``, or ``unreadable`` if a column
    read_error names another reason.
    """
    reason = F.col("read_error") if "read_error" in found.columns else F.lit(None).cast("string")
    shaped = found.select(
        "key", "content_type", F.when(F.col("content").isNull(), F.coalesce(reason, F.lit("missing"))).alias("read_error"),
        IB.resize(spark, F.col("content"), width, height).alias("r"),
    )
    ok = F.col("r.error").isNull()
    status = F.when(F.col("read_error") == "missing", "missing").when(F.col("read_error").isNotNull(), "unreadable")
    return shaped.select(
        "key",
        status.when(ok, "resized").otherwise("undecodable").alias("status"),
        F.when(ok, F.col("r.format")).alias("format"),
        F.when(ok, F.col("r.width")).alias("width"),
        F.when(ok, F.col("r.height")).alias("height"),
        "content_type",
        F.when(ok, F.col("r.content")).alias("thumb"),
        "read_error",
    )


def resize_keys(
    spark: SparkSession, keys: DataFrame, objects: DataFrame, width: int = 300, height: int = 300, index: DataFrame | None = None
) -> DataFrame:
    """Per key: status missing / resized / undecodable, output format and size, declared type,
    and the thumbnail bytes (``thumb``) for resized rows.

    Only the files that hold these keys are read, where they lie; see
    :func:`glint.operators.objects.named_objects`.
    """
    found, missing = named_objects(keys, objects, ["content", "content_type"], index)
    resized = thumbnails_of(spark, found, width, height)
    return resized.unionByName(missing.withColumn("status", F.lit("missing")), allowMissingColumns=True)


def run_resize(
    spark: SparkSession, keys: DataFrame, objects: DataFrame, store_root: str, run_dir: str, width: int = 300, height: int = 300,
    index: DataFrame | None = None,
) -> DataFrame:
    """Resize the given keys of an object table and store the thumbnails; see :func:`store_thumbnails`."""
    return store_thumbnails(resize_keys(spark, keys, objects, width, height, index), store_root, run_dir)


def store_thumbnails(resized: DataFrame, store_root: str, run_dir: str) -> DataFrame:
    """Store thumbnails under their source's key and content type, and record failures.

    One pass: each resized thumbnail is written to the store by the task that
    made it, and the per-key results (without bytes) are written to
    ``run_dir/results`` (overwritten on a retry); failures are derived from
    them.  A thumbnail that could not be stored has the status ``not_stored``.
    The store keeps the content types of those that were.  Returns the results.
    """
    named = resized.select(F.lit(THUMB_BUCKET).alias("bucket"), F.col("thumb").alias("content"), *RESULT_COLUMNS, "read_error")
    stored = write_objects(named, store_root, keep=["status", "format", "width", "height", "read_error"])
    lost = (F.col("status") == "resized") & ~F.col("written")
    stored.withColumn("status", F.when(lost, F.lit("not_stored")).otherwise(F.col("status"))).select(
        "bucket", *RESULT_COLUMNS, "written", F.coalesce("error", "read_error").alias("error")
    ).write.mode("overwrite").parquet(f"{run_dir}/results")
    results = resized.sparkSession.read.parquet(f"{run_dir}/results")
    record_types(results, store_root)
    results.filter(F.col("status") != "resized").select("key", "status", "error").write.mode("overwrite").parquet(
        f"{run_dir}/failed"
    )
    return results.select(*RESULT_COLUMNS)


def resize_object_store(
    spark: SparkSession, events: DataFrame, store_root: str, run_dir: str, width: int = 300, height: int = 300
) -> DataFrame:
    """Fetch each uploaded object that a notification names, store its thumbnail, and read the thumbnail bucket back.

    Thumbnails keep the content types that the store has recorded for their
    sources.  Returns key, content_type, format, width and height of what the
    bucket then holds, thumbnails of earlier runs included; ``run_dir/failed``
    has the keys without a thumbnail from this run and why.
    """
    named = uploaded_keys(events).withColumn("bucket", F.lit(UPLOAD_BUCKET))
    named = named.join(object_types(spark, store_root), ["bucket", "key"], "left")
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    # Without a column: the join has parted the keys already, and Spark would leave a second parting by key out and
    # put such short rows into a single task.
    found = read_objects(named.repartition(tasks), store_root)
    store_thumbnails(thumbnails_of(spark, found, width, height), store_root, run_dir)
    listed = list_objects(spark, store_root, THUMB_BUCKET).select("bucket", "key").repartition(tasks, "key")
    seen = read_objects(listed, store_root).select("bucket", "key", IB.probe(spark, F.col("content")).alias("p"))
    return seen.join(object_types(spark, store_root), ["bucket", "key"], "left").select(
        "key", "content_type", "p.format", "p.width", "p.height"
    )
