"""Streaming jobs over upload notifications.

The source is any streaming DataFrame of ``(event_id, received_at, payload)``
(a folder of Parquet or JSON files, or a message bus).  Jobs keep a checkpoint
under the given folder and resume from it after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glint.functions.timefmt import utc_date, utc_hour_start
from glint.operators import events as E
from glint.operators.labels import latest_per_key
from glint.sources.batches import append_batch, read_batches

# Notifications arrive up to 48 hours after their event time.
_LATENESS_HOURS = 49


def notification_stream(spark: SparkSession, folder: str, file_name: str = "*.parquet") -> DataFrame:
    """Stream the notification files of ``folder`` (Parquet) with the declared schema."""
    return (
        spark.readStream.schema(E.NOTIFICATION_SCHEMA)
        .option("pathGlobFilter", file_name)
        .option("maxFilesPerTrigger", 16)
        .parquet(folder)
    )


def hourly_upload_counts(records: DataFrame) -> DataFrame:
    """Per bucket and UTC hour of event time: created-record count and bytes, repeated deliveries counted once."""
    once = records.dropDuplicates(["event_id", "position"])
    return once.groupBy("bucket", utc_hour_start(F.col("event_time")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("uploads"), F.sum("size").alias("bytes")
    )


_RECORDS = "event_id long, position int, bucket string, event_time timestamp, size long, batch long, day date"
_COUNTS = "bucket string, window_start timestamp, uploads long, bytes long, batch long"


def run_hourly_upload_counts(
    spark: SparkSession, events: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> DataFrame:
    """Collect upload records from the stream and return the counts of :func:`hourly_upload_counts`.

    Each micro-batch only appends its records, without their payloads, to
    ``<table>/records`` by day; a replayed batch overwrites its own.  Then the days
    that new records fall on are counted again, and no others, so neither the
    records' order nor their lateness matters and none is dropped.  With
    ``available_now``, once the backlog is read, every window whose end lies more than
    the lateness bound behind the newest event time is appended once to
    ``<table>/final``.
    """

    def collect(batch: DataFrame, batch_id: int) -> None:
        records = E.explode_records(batch).filter(E.is_created() & F.col("event_time").isNotNull())
        records = records.select("event_id", "position", "bucket", "event_time", "size", utc_date(F.col("event_time")).alias("day"))
        append_batch(records, f"{table}/records", batch_id, ("day",))

    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(collect)
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    counts = _count_new_days(spark, table)
    if available_now:
        _close_windows(spark, table, counts)
    return counts


def _count_new_days(spark: SparkSession, table: str) -> DataFrame:
    """Count the days with records newer than the last counts, and return the current counts of all windows."""
    records, counts = read_batches(spark, f"{table}/records", _RECORDS), read_batches(spark, f"{table}/counts", _COUNTS)
    counted = counts.agg(F.max("batch")).first()[0]
    new = records.where(F.col("batch") > (-1 if counted is None else counted))
    touched = new.groupBy("day").agg(F.max("batch").alias("batch")).collect()  # a row for each day
    if touched:
        again = hourly_upload_counts(records.where(F.col("day").isin([r.day for r in touched])))
        append_batch(again, f"{table}/counts", max(r.batch for r in touched))
        counts = read_batches(spark, f"{table}/counts", _COUNTS)
    return latest_per_key(counts, ["bucket", "window_start"], ["batch"]).drop("batch")


def _close_windows(spark: SparkSession, table: str, counts: DataFrame) -> None:
    """Append the windows that can no longer change and aren't there yet."""
    start = F.unix_micros("window_start")
    newest = counts.agg(F.max(start)).first()[0]
    if newest is not None:
        closed = counts.filter(start + F.lit(3_600_000_000) <= F.lit(newest - _LATENESS_HOURS * 3_600_000_000))
        emitted = closed_windows(spark, table).select("bucket", "window_start")
        append_batch(closed.join(emitted, ["bucket", "window_start"], "left_anti"), f"{table}/final")


def closed_windows(spark: SparkSession, table: str) -> DataFrame:
    """Windows whose final counts the hourly job has emitted (each exactly once)."""
    return read_batches(spark, f"{table}/final", "bucket string, window_start timestamp, uploads long, bytes long")
