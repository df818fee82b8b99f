"""Score posts with the lexicon scorer as they arrive.

Copies of a post (same text_id) are dropped with streaming deduplication, so
each post is scored and emitted once.  That state holds every post id seen, so
it is kept in RocksDB unless the session names another state store.  Each micro-batch is appended to the sink
table under its own batch folder, overwritten on replay, so a restart from the
checkpoint produces no duplicate output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glint.functions.text import is_blank
from glint.operators import sentiment as S
from glint.session import disk_state_store, path_status

OUTPUT_COLUMNS = ["text_id", "sentiment", "positive", "negative", "neutral", "mixed"]


def run_sentiment_stream(
    spark: SparkSession,
    texts: DataFrame,
    words: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
) -> DataFrame | None:
    """Start the scoring stream into ``sink``; with ``available_now`` wait and return the sink."""
    posts = texts.where(~is_blank(F.col("tweet"))).dropDuplicates(["text_id"])

    def append(batch: DataFrame, batch_id: int) -> None:
        scored = S.score_by_word_table(batch, words).select(*OUTPUT_COLUMNS)
        scored.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    writer = posts.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(append)
    with disk_state_store(spark):
        query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if not available_now:
        return None
    query.awaitTermination()
    if path_status(spark, sink) is None:
        return spark.createDataFrame(
            [], "text_id bigint, sentiment string, positive double, negative double, neutral double, mixed double"
        )
    return spark.read.parquet(sink).select(*OUTPUT_COLUMNS)
