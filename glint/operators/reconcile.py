"""Upload notifications against the objects that a bucket really holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glint.operators.events import explode_records, is_created, is_removed
from glint.operators.objects import UPLOAD_BUCKET, in_bucket


def bare_etag(etag: Column) -> Column:
    """Etag without its quotes, in lower case."""
    return F.lower(F.translate(etag, '"', ""))


def reconcile_uploads(events: DataFrame, objects: DataFrame, bucket: str = UPLOAD_BUCKET) -> DataFrame:
    """Keys of ``bucket`` where the last notification and the store disagree.

    ``problem`` is ``missing`` (uploaded last, but not there), ``not_deleted``
    (removed last, but there), ``unannounced`` (there, but never notified) or
    ``changed`` (size or etag differ from the last upload; facts that the
    notification lacks are not compared).  The greatest sequencer of a key is
    its last.  Both sides are reduced to one slim row per key before they meet.
    """
    records = explode_records(events).filter((F.col("bucket") == bucket) & F.col("key").isNotNull())
    last = records.groupBy("key").agg(F.max(F.struct("sequencer", "event_time", "event_name", "size", "etag")).alias("last"))
    notified = last.select("key", "last.event_time", "last.event_name", F.col("last.size").alias("told_size"), F.col("last.etag").alias("told_etag"))
    held = in_bucket(objects, bucket).select("key", "size", "etag", "modified_at").dropDuplicates(["key"])
    both = notified.withColumn("notified", F.lit(True)).join(held.withColumn("held", F.lit(True)), "key", "full")
    differs = (F.col("size") != F.col("told_size")) | (bare_etag(F.col("etag")) != bare_etag(F.col("told_etag")))
    problem = (
        F.when(F.col("notified").isNull(), "unannounced")
        .when(F.col("held").isNull() & is_created(), "missing")
        .when(F.col("held") & is_removed(), "not_deleted")
        .when(F.col("held") & is_created() & differs, "changed")
    )
    return both.select("key", problem.alias("problem"), "event_time", "modified_at").filter(F.col("problem").isNotNull())
