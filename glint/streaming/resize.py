"""Resize uploads as their notifications arrive.

Each micro-batch: parse the notifications (unparsable ones are set aside with
their event_id), keep ObjectCreated records of the upload bucket, resize the
distinct keys and store the thumbnails, then append the results by key; the
newest batch of a key counts.  Outputs are overwritten by batch id, so a batch
replayed after a restart is harmless; the checkpoint makes sure no batch is
lost or applied twice.  An index tells which files of the object table hold a key, so a
batch reads only the files of its own keys; it follows the table as that grows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glint.operators import events as E
from glint.operators import thumbnails as TH
from glint.operators.labels import latest_per_key
from glint.operators.objects import index_keys
from glint.session import new_run_dir
from glint.sources.batches import append_batch, read_batches


# Folders of the index from keys to files; a batch reads those of its keys.
INDEX_PARTS = 256
# After so many additions the index is made anew, so that it doesn't crumble into small files.
MOST_ADDITIONS = 50


class KeyIndex:
    """Which files of a growing object table hold which keys.

    ``read_objects`` reads the table as it is at that moment.  Files that came
    since the last call are added to the index; where files have gone, as after
    a compaction, it is made anew.  It reads keys only, never object bytes.
    """

    def __init__(self, spark: SparkSession, read_objects: Callable[[], DataFrame]):
        self.spark, self.read_objects = spark, read_objects
        self.path, self.files, self.additions = None, set(), 0

    def find(self, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The object table as it is now, and (key, file) for at least those of ``keys`` that it holds."""
        objects = self.read_objects()
        self._follow(objects)
        part = F.pmod(F.xxhash64("key"), F.lit(INDEX_PARTS))
        parts = [r.part for r in keys.select(part.alias("part")).distinct().collect()]
        index = read_batches(self.spark, self.path, "key string, file string, part int")
        return objects, index.where(F.col("part").isin(parts)).drop("part")

    def _follow(self, objects: DataFrame) -> None:
        # A file's metadata writes file:/ where inputFiles writes file:///.
        files = {f.replace(":///", ":/") for f in objects.inputFiles()}
        if self.path is None or self.files - files or self.additions == MOST_ADDITIONS:
            self.path, self.files, self.additions = new_run_dir(self.spark, "key-index"), set(), 0
        new = files - self.files
        if new or not self.additions:
            rows = index_keys(objects)
            if self.files:
                rows = rows.where(F.replace("file", F.lit(":///"), F.lit(":/")).isin(list(new)))
            rows = rows.withColumn("part", F.pmod(F.xxhash64("key"), F.lit(INDEX_PARTS))).repartition("part")
            append_batch(rows, self.path, self.additions, partition_by=("part",))
            self.files, self.additions = files, self.additions + 1


def run_resize_stream(
    spark: SparkSession,
    events: DataFrame,
    read_objects: Callable[[], DataFrame],
    store_root: str,
    out: str,
    available_now: bool = True,
    width: int = 300,
    height: int = 300,
) -> DataFrame | None:
    """Start the resize stream; with ``available_now`` wait for it and return the final results.

    ``read_objects`` reads the object table; every batch calls it, so uploads
    stored while the stream runs are found.
    """
    index = KeyIndex(spark, read_objects)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch_dir = f"{out}/batches/{batch_id}"
        E.rejected_notifications(batch).write.mode("overwrite").parquet(f"{batch_dir}/rejects")
        keys = TH.uploaded_keys(batch).checkpoint()
        objects, known = index.find(keys)
        done = TH.run_resize(spark, keys, objects, store_root, batch_dir, width, height, known)
        append_batch(done, f"{out}/results", batch_id)

    writer = events.writeStream.option("checkpointLocation", f"{out}/checkpoint").foreachBatch(handle)
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if not available_now:
        return None
    query.awaitTermination()
    schema = "key string, status string, format string, width int, height int, content_type string, batch long"
    results = read_batches(spark, f"{out}/results", schema)
    return latest_per_key(results, ["key"], ["batch", "status", "format", "content_type"]).select(*TH.RESULT_COLUMNS)
