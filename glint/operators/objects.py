"""Operators over object tables: listings, byte inspection, storage reports, thumbnails.

An object table has one row per stored object: ``bucket, key, size,
modified_at, etag, content_type, content``.  Listing-only work selects no
``content``, so the Parquet scan never reads the bytes; byte work reads them
once, next to where they are stored, and moves only small results.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glint.functions import image_bytes as IB
from glint.functions.keys import is_image_key, suffix_format
from glint.functions.text import trim_space
from glint.session import shared_dir, spread

UPLOAD_BUCKET = "photo-inbox-east"
THUMB_BUCKET = "photo-thumbs-east"
DECODABLE = ("JPEG", "PNG", "GIF")


def in_bucket(objects: DataFrame, bucket: str) -> DataFrame:
    return objects.filter(F.col("bucket") == bucket)


def list_bucket_objects(objects: DataFrame, bucket: str = UPLOAD_BUCKET) -> DataFrame:
    """Every object of a bucket with size and write time, odd keys and empty objects included."""
    return in_bucket(objects, bucket).select("key", "size", "modified_at")


def summarize_bucket_listing(spark: SparkSession, objects: DataFrame, buckets: list[str]) -> DataFrame:
    """Objects and image-named objects per listed bucket; status empty / no_images / ok."""
    listed = spark.createDataFrame([(b,) for b in buckets], "bucket string")
    counts = (
        objects.filter(F.col("bucket").isin(buckets))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("objects"), F.count_if(is_image_key(F.col("key"))).alias("images"))
    )
    out = listed.join(counts, "bucket", "left").select(
        "bucket",
        F.coalesce("objects", F.lit(0)).cast("long").alias("objects"),
        F.coalesce("images", F.lit(0)).cast("long").alias("images"),
    )
    status = F.when(F.col("objects") == 0, "empty").when(F.col("images") == 0, "no_images").otherwise("ok")
    return out.withColumn("status", status)


def filter_image_keys(objects: DataFrame, bucket: str = UPLOAD_BUCKET) -> DataFrame:
    """Objects whose key names a JPEG or PNG by suffix (case ignored), with declared type."""
    return in_bucket(objects, bucket).filter(is_image_key(F.col("key"))).select("key", "content_type")


def inspect_image_bytes(spark: SparkSession, objects: DataFrame, bucket: str = UPLOAD_BUCKET) -> DataFrame:
    """Per object: sniffed format, header size, labelling support, suffix format and mismatch."""
    base = in_bucket(objects, bucket).select(
        "key", IB.sniff_format(F.col("content")).alias("format"), IB.header_size(spark, F.col("content")).alias("hdr")
    )
    decodable = F.col("format").isin(*DECODABLE)
    expected = suffix_format(F.col("key"))
    return base.select(
        "key",
        "format",
        F.when(decodable, F.col("hdr.width")).alias("width"),
        F.when(decodable, F.col("hdr.height")).alias("height"),
        F.coalesce(F.col("format").isin("JPEG", "PNG"), F.lit(False)).alias("supported"),
        expected.alias("expected"),
        (expected.isNotNull() & (F.col("format").isNull() | (F.col("format") != expected))).alias("mismatch"),
    )


def content_type_mismatch_report(objects: DataFrame, bucket: str = UPLOAD_BUCKET) -> DataFrame:
    """Objects with a recognised format whose declared type is missing or different."""
    sniffed = in_bucket(objects, bucket).select(
        "key", "content_type", IB.sniff_format(F.col("content")).alias("format")
    )
    exp = IB.expected_type(F.col("format"))
    declared = F.lower(trim_space(F.col("content_type")))
    return (
        sniffed.filter(F.col("format").isNotNull())
        .filter(F.col("content_type").isNull() | (declared != exp))
        .select("key", "content_type", "format", exp.alias("expected_type"))
    )


def duplicate_content_groups(objects: DataFrame, bucket: str = UPLOAD_BUCKET) -> DataFrame:
    """Groups of two or more non-empty objects with equal etag, keys sorted."""
    return (
        in_bucket(objects, bucket)
        .filter(F.col("size") > 0)
        .groupBy("etag")
        .agg(
            F.count(F.lit(1)).alias("objects"),
            F.max("size").alias("size"),
            F.array_sort(F.collect_list("key")).alias("keys"),
        )
        .filter(F.col("objects") >= 2)
        .select("etag", "size", "objects", "keys")
    )


def image_dimension_profile(
    spark: SparkSession, objects: DataFrame, bucket: str = UPLOAD_BUCKET, width: int = 300, height: int = 300
) -> DataFrame:
    """Per decodable format: count, size range, mean megapixels, and how many a resize shrinks or grows."""
    target = int(width) * int(height)
    sized = (
        in_bucket(objects, bucket)
        .select(IB.sniff_format(F.col("content")).alias("format"), IB.header_size(spark, F.col("content")).alias("h"))
        .filter(F.col("format").isin(*DECODABLE) & F.col("h.width").isNotNull() & F.col("h.height").isNotNull())
        .select("format", F.col("h.width").alias("w"), F.col("h.height").alias("h"))
    )
    px = F.col("w").cast("long") * F.col("h").cast("long")
    return sized.groupBy("format").agg(
        F.count(F.lit(1)).alias("images"),
        F.min("w").alias("min_width"),
        F.max("w").alias("max_width"),
        F.min("h").alias("min_height"),
        F.max("h").alias("max_height"),
        F.avg(px / F.lit(1_000_000.0)).alias("avg_megapixels"),
        F.count_if(px > target).alias("shrink"),
        F.count_if(px < target).alias("grow"),
    )


def unsupported_image_report(objects: DataFrame, bucket: str = UPLOAD_BUCKET) -> DataFrame:
    """Image-named objects whose bytes are neither JPEG nor PNG, with what they are."""
    sniffed = (
        in_bucket(objects, bucket)
        .filter(is_image_key(F.col("key")))
        .select("key", "size", IB.sniff_format(F.col("content")).alias("format"))
    )
    detected = (
        F.when(F.col("size") == 0, F.lit("EMPTY"))
        .when(F.col("format").isin("GIF", "WEBP", "HEIC"), F.col("format"))
        .otherwise(F.lit("UNKNOWN"))
    )
    return (
        sniffed.filter(F.col("format").isNull() | ~F.col("format").isin("JPEG", "PNG"))
        .select("key", detected.alias("detected"), "size")
    )


def orphan_resized_objects(objects: DataFrame) -> DataFrame:
    """Thumbnails whose key has no upload (exact, case-sensitive match)."""
    thumbs = in_bucket(objects, THUMB_BUCKET).select("key", "size", "modified_at")
    uploads = in_bucket(objects, UPLOAD_BUCKET).select("key")
    return thumbs.join(uploads, "key", "left_anti")


def storage_usage_rollup(objects: DataFrame) -> DataFrame:
    """Object counts and bytes per (bucket, content type), per bucket and overall."""
    agg = (
        objects.rollup("bucket", "content_type")
        .agg(F.count(F.lit(1)).alias("objects"), F.sum("size").alias("bytes"), F.grouping_id().alias("_g"))
    )
    level = F.when(F.col("_g") == 0, "type").when(F.col("_g") == 1, "bucket").otherwise("all")
    return agg.select(level.alias("level"), "bucket", "content_type", "objects", F.col("bytes").cast("long").alias("bytes"))


def purge_candidates(objects: DataFrame, bucket: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Objects of ``bucket`` a purge would delete: all, or those written at or before ``as_of``."""
    listing = in_bucket(objects, bucket)
    if as_of is not None:
        listing = listing.filter(F.col("modified_at") <= F.lit(as_of))
    return listing.select("key", "size", "modified_at")


def probe_images(spark: SparkSession, objects: DataFrame) -> DataFrame:
    """Add ``probe``: the full decode result (valid format, size, channel means, error)."""
    return spread(objects).withColumn("probe", IB.probe(spark, F.col("content")))


# Keys sent to the object table at a time.
KEYS_AT_ONCE = 1_000_000
# Up to so many files are named one by one in a scan's filter.
FILES_BY_NAME = 1_000


def index_keys(objects: DataFrame, bucket: str = UPLOAD_BUCKET) -> DataFrame:
    """Which file of an object table holds each key of a bucket: key, file.  Reads no object bytes.

    ``objects`` is a table as read from files.
    """
    return in_bucket(objects, bucket).select("key", F.col("_metadata.file_path").alias("file"))


def named_objects(
    keys: DataFrame, objects: DataFrame, columns: list[str], index: DataFrame | None = None, bucket: str = UPLOAD_BUCKET
) -> tuple[DataFrame, DataFrame]:
    """The bucket's objects with these keys, with ``columns`` of the object table, and the keys that have none.

    Files are found in an index (see :func:`index_keys`), and only those with a
    wanted key are read.  Keys go to the objects, up to ``KEYS_AT_ONCE`` at a time by
    file, so no object bytes are joined by a shuffle however many keys there
    are.  Other columns of ``keys`` are kept.
    """
    shared_dir(keys.sparkSession)
    index = index_keys(objects, bucket) if index is None else index
    placed = keys.dropDuplicates(["key"]).join(index, "key", "left").checkpoint()
    blocks = max(1, -(-placed.count() // KEYS_AT_ONCE))
    files = [r.file for r in placed.where("file is not null").select("file").distinct().limit(FILES_BY_NAME + 1).collect()]
    path, found = F.col("_metadata.file_path"), []
    for block in range(blocks):
        here = F.pmod(F.xxhash64(path), F.lit(blocks)) == block if blocks > 1 else F.lit(True)
        if len(files) <= FILES_BY_NAME:
            here = here & path.isin(files)
        wanted = placed.where(F.pmod(F.xxhash64("file"), F.lit(blocks)) == block).drop("file")
        rows = spread(in_bucket(objects, bucket).where(here).select("key", *columns))
        found.append(rows.join(F.broadcast(wanted), "key"))
    return reduce(DataFrame.unionByName, found), placed.where("file is null").drop("file")


def resize_backlog(spark: SparkSession, objects: DataFrame) -> DataFrame:
    """Decodable uploads with no thumbnail ('no_thumbnail') or an older one ('stale').

    The write times are compared first, so only uploads that would be reported
    are read and decoded.
    """
    uploads = in_bucket(objects, UPLOAD_BUCKET).select("key", "modified_at")
    thumbs = in_bucket(objects, THUMB_BUCKET).select("key", F.col("modified_at").alias("thumb_at"))
    joined = uploads.join(thumbs, "key", "left")
    reason = F.when(F.col("thumb_at").isNull(), "no_thumbnail").when(F.col("thumb_at") < F.col("modified_at"), "stale")
    late = joined.withColumn("reason", reason).filter(F.col("reason").isNotNull()).drop("thumb_at")
    flagged, _ = named_objects(late, objects, ["content"])
    return (
        flagged.withColumn("fmt", IB.probe(spark, F.col("content"))["format"])
        .filter(F.col("fmt").isNotNull())
        .select("key", "modified_at", "reason")
    )


def resize_output_verification(spark: SparkSession, objects: DataFrame, width: int = 300, height: int = 300) -> DataFrame:
    """Per thumbnail: decoded format and size, source format, and whether it is a good thumbnail."""
    thumbs = spread(in_bucket(objects, THUMB_BUCKET).select("key", "content")).select(
        "key", IB.probe(spark, F.col("content")).alias("p")
    )
    sources, _ = named_objects(in_bucket(objects, THUMB_BUCKET).select("key"), objects, ["content"])
    sources = sources.select("key", IB.probe(spark, F.col("content"))["format"].alias("source_format"))
    out = thumbs.join(sources, "key", "left").select(
        "key",
        F.col("p.format").alias("format"),
        F.col("p.width").alias("width"),
        F.col("p.height").alias("height"),
        "source_format",
    )
    ok = (
        F.col("format").isNotNull()
        & (F.col("width") == int(width))
        & (F.col("height") == int(height))
        & F.coalesce(F.col("format") == F.col("source_format"), F.lit(False))
    )
    return out.withColumn("ok", F.coalesce(ok, F.lit(False)))


def resize_images(spark: SparkSession, objects: DataFrame, width: int = 300, height: int = 300) -> DataFrame:
    """Resize each object's bytes; adds ``resized`` = struct(content, format, src_width, src_height,
    width, height, error) and ``status`` ('resized' or 'undecodable')."""
    out = spread(objects).withColumn("resized", IB.resize(spark, F.col("content"), width, height))
    return out.withColumn("status", F.when(F.col("resized.error").isNull(), "resized").otherwise("undecodable"))


def color_model_labels(spark: SparkSession, objects: DataFrame) -> DataFrame:
    """Deterministic colour test model on complete, valid PNG bytes.

    Red, Green, Blue = 100 * channel mean / 255; Bright = their mean; Dark =
    100 - Bright.  Only files with the PNG signature are decoded.  The model
    exercises the dataflow and does not recognise objects.
    """
    pngs = spread(objects.filter(IB.sniff_format(F.col("content")) == "PNG")).select(
        "key", IB.probe(spark, F.col("content")).alias("p")
    )
    valid = pngs.filter(F.col("p.format") == "PNG")
    r = F.col("p.mean_r") * 100.0 / 255.0
    g = F.col("p.mean_g") * 100.0 / 255.0
    b = F.col("p.mean_b") * 100.0 / 255.0
    bright = (r + g + b) / 3.0
    scores = F.array(
        F.struct(F.lit("Red").alias("label"), r.alias("confidence")),
        F.struct(F.lit("Green").alias("label"), g.alias("confidence")),
        F.struct(F.lit("Blue").alias("label"), b.alias("confidence")),
        F.struct(F.lit("Bright").alias("label"), bright.alias("confidence")),
        F.struct(F.lit("Dark").alias("label"), (F.lit(100.0) - bright).alias("confidence")),
    )
    return valid.select("key", F.explode(scores).alias("s")).select("key", "s.label", "s.confidence")
