"""Upload-notification operators.

A notification row is ``(event_id, received_at, payload)`` where the payload is
the store's JSON: ``{"Records": [{eventTime, eventName, userIdentity,
requestParameters, s3: {bucket: {name}, object: {key, size, eTag,
sequencer}}}]}``.  Payloads are parsed with a declared schema (never inferred)
and every function here works the same on a batch or a streaming DataFrame
unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glint.functions.keys import url_decode_key
from glint.functions.timefmt import parse_iso_utc, utc_date
from glint.operators.labels import latest_per_key

RECORD_TYPE = T.StructType(
    [
        T.StructField("eventTime", T.StringType()),
        T.StructField("eventName", T.StringType()),
        T.StructField("userIdentity", T.StructType([T.StructField("principalId", T.StringType())])),
        T.StructField(
            "requestParameters", T.StructType([T.StructField("sourceIPAddress", T.StringType())])
        ),
        T.StructField(
            "s3",
            T.StructType(
                [
                    T.StructField("bucket", T.StructType([T.StructField("name", T.StringType())])),
                    T.StructField(
                        "object",
                        T.StructType(
                            [
                                T.StructField("key", T.StringType()),
                                T.StructField("size", T.LongType()),
                                T.StructField("eTag", T.StringType()),
                                T.StructField("sequencer", T.StringType()),
                            ]
                        ),
                    ),
                ]
            ),
        ),
    ]
)
PAYLOAD_TYPE = T.StructType([T.StructField("Records", T.ArrayType(RECORD_TYPE))])

NOTIFICATION_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)


def _parsed(events: DataFrame) -> DataFrame:
    return events.withColumn("_doc", F.from_json("payload", PAYLOAD_TYPE)).withColumn(
        "_valid", F.try_parse_json("payload").isNotNull()
    )


def reject_reason() -> Column:
    """Why a parsed notification holds no records: null, malformed, no_records, empty."""
    records = F.col("_doc.Records")
    return (
        F.when(F.col("payload").isNull(), F.lit("null"))
        .when(~F.col("_valid"), F.lit("malformed"))
        .when(records.isNull(), F.lit("no_records"))
        .when(F.size(records) == 0, F.lit("empty"))
    )


def rejected_notifications(events: DataFrame) -> DataFrame:
    """Notifications that give no records, with ``event_id`` and ``reason``."""
    return _parsed(events).select("event_id", reject_reason().alias("reason")).filter(F.col("reason").isNotNull())


def explode_records(events: DataFrame) -> DataFrame:
    """One row per record of every parsable payload.

    Columns: event_id, received_at, position (from 0), event_time, event_name,
    bucket, raw_key, key (URL-decoded; null for a bad escape), size, etag,
    sequencer, principal.  Null, malformed, record-less and empty payloads
    give no rows (see :func:`rejected_notifications`).
    """
    parsed = _parsed(events).filter(reject_reason().isNull())
    rec = F.col("r")
    return parsed.select("event_id", "received_at", F.posexplode("_doc.Records").alias("position", "r")).select(
        "event_id",
        "received_at",
        F.col("position").cast("int").alias("position"),
        parse_iso_utc(rec["eventTime"]).alias("event_time"),
        rec["eventName"].alias("event_name"),
        rec["s3"]["bucket"]["name"].alias("bucket"),
        rec["s3"]["object"]["key"].alias("raw_key"),
        url_decode_key(rec["s3"]["object"]["key"]).alias("key"),
        rec["s3"]["object"]["size"].alias("size"),
        rec["s3"]["object"]["eTag"].alias("etag"),
        rec["s3"]["object"]["sequencer"].alias("sequencer"),
        rec["userIdentity"]["principalId"].alias("principal"),
    )


def is_created() -> Column:
    return F.coalesce(F.col("event_name").startswith("ObjectCreated"), F.lit(False))


def is_removed() -> Column:
    return F.coalesce(F.col("event_name").startswith("ObjectRemoved"), F.lit(False))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (event_id, position): repeated deliveries of one notification collapse.

    Repeats of an event_id are exact copies, so any copy may stand for all.
    """
    return records.dropDuplicates(["event_id", "position"])


def parse_upload_events(events: DataFrame) -> DataFrame:
    """Records of every parsable payload, one per distinct (event_id, position)."""
    return distinct_records(explode_records(events)).select(
        "event_id",
        "position",
        "event_time",
        "event_name",
        "bucket",
        "raw_key",
        "key",
        "size",
        "etag",
        "sequencer",
        "principal",
    )


def first_record_per_event(events: DataFrame) -> DataFrame:
    """Bucket and undecoded key of each notification's first record (parity mode)."""
    first = F.get(F.col("_doc.Records"), 0)
    return (
        _parsed(events)
        .filter(reject_reason().isNull())
        .select(
            "event_id",
            first["s3"]["bucket"]["name"].alias("bucket"),
            first["s3"]["object"]["key"].alias("key"),
        )
        .dropDuplicates(["event_id"])
    )


def dedupe_event_deliveries(events: DataFrame) -> DataFrame:
    """One row per record identity (bucket, raw key, event name, sequencer).

    Keeps the earliest delivery (smallest received_at, then event_id) and counts
    the input rows carrying the identity, repeated rows included.
    """
    records = explode_records(events)
    return (
        records.groupBy("bucket", "raw_key", "event_name", "sequencer")
        .agg(
            F.min_by(F.struct("event_id", "received_at"), F.struct("received_at", "event_id")).alias("first"),
            F.count(F.lit(1)).alias("deliveries"),
        )
        .select("bucket", "raw_key", "event_name", "sequencer", "first.event_id", "first.received_at", "deliveries")
    )


def latest_upload_per_key(events: DataFrame) -> DataFrame:
    """Per uploaded (bucket, key): newest upload by sequencer, upload count, deleted-after flag.

    One aggregation: the latest created record is a ``max_by`` over created
    rows, upload count a distinct count of created sequencers, and deletion a
    comparison with the greatest removal sequencer.
    """
    records = explode_records(events)
    created = is_created()
    agg = records.groupBy("bucket", "key").agg(
        F.max_by(
            F.when(created, F.struct("event_time", "size", "etag", "sequencer")),
            F.when(created, F.struct("sequencer", "event_time", "etag", "size")),
        ).alias("latest"),
        F.count_distinct(F.when(created, F.col("sequencer"))).alias("uploads"),
        F.max(F.when(is_removed(), F.col("sequencer"))).alias("_removed_seq"),
        F.max(created.cast("int")).alias("_any_created"),
    )
    return agg.filter(F.col("_any_created") == 1).select(
        "bucket",
        "key",
        "latest.event_time",
        "latest.size",
        "latest.etag",
        "latest.sequencer",
        "uploads",
        F.coalesce(F.col("_removed_seq") > F.col("latest.sequencer"), F.lit(False)).alias("deleted"),
    )


def uploads_per_key(events: DataFrame) -> DataFrame:
    """Created-record count and first/last event time per (bucket, key)."""
    records = distinct_records(explode_records(events)).filter(is_created())
    return records.groupBy("bucket", "key").agg(
        F.count(F.lit(1)).alias("uploads"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def late_arrival_report(events: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    """Notifications received more than ``threshold_seconds`` after their first record's event time."""
    first = F.get(F.col("_doc.Records"), 0)
    base = (
        _parsed(events)
        .filter(reject_reason().isNull())
        .select("event_id", "received_at", parse_iso_utc(first["eventTime"]).alias("event_time"))
        .dropDuplicates(["event_id"])
    )
    delay = (F.unix_micros("received_at") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return (
        base.withColumn("delay_seconds", delay)
        .filter(F.col("delay_seconds") > F.lit(float(threshold_seconds)))
        .select("event_id", "event_time", "received_at", "delay_seconds")
    )


def approx_distinct_uploaders_daily(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct principals per UTC day of upload (HyperLogLog++, mergeable)."""
    records = explode_records(events).filter(is_created())
    return (
        records.groupBy(utc_date(F.col("event_time")).alias("day"))
        .agg(F.approx_count_distinct("principal", rsd).cast("double").alias("uploaders"))
    )


def approx_distinct_keys_daily(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct decoded keys per bucket and UTC day of upload."""
    records = explode_records(events).filter(is_created())
    return records.groupBy("bucket", utc_date(F.col("event_time")).alias("day")).agg(
        F.approx_count_distinct("key", rsd).cast("double").alias("keys")
    )


def catalog_changes(events: DataFrame) -> DataFrame:
    """Per (bucket, key) the deciding record of a set of notifications (greatest sequencer).

    Columns: bucket, key, sequencer, event_name, size, etag, last_modified.
    Removals are kept as tombstones so a late, older upload can never bring a
    deleted key back, whatever order batches are merged in.
    """
    records = explode_records(events).filter(is_created() | is_removed()).select(
        "bucket",
        "key",
        "sequencer",
        "event_name",
        "size",
        "etag",
        F.col("event_time").alias("last_modified"),
    )
    return latest_per_key(records, ["bucket", "key"], ["sequencer", "event_name", "etag", "size", "last_modified"])
