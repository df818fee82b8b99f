"""Tables that grow by batches: plain Parquet with a folder for each batch.

A batch written again replaces itself, so a job that is retried or restarted
changes nothing.  Where a key can occur in several batches, readers take its
newest row (:func:`glint.operators.labels.latest_per_key`).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from glint.session import path_status


def append_batch(rows: DataFrame, path: str, batch: int | None = None, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``rows`` as one batch of the table at ``path``; without a number it gets a name of its own."""
    name = f"run-{uuid.uuid4().hex}" if batch is None else int(batch)
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{path}/batch={name}")


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All rows of all batches, repeated keys included; a table without batches is empty.

    ``schema`` can name the batch's number as ``batch``.
    """
    if path_status(spark, path) is None:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(path)
    return rows.select(*spark.createDataFrame([], schema).columns)
