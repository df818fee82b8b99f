"""Image-label operators: threshold, per-image cap, records, flat rows, failures.

A label model answers with an array of ``struct<name, confidence, ...>`` per
image.  Every per-image step here works inside that array (``filter``,
``sort_array``, ``slice``, ``transform``), so thresholding, capping and shaping
never shuffle.  Choosing the latest answer per image is one hash aggregation
with map-side combine, which holds up when one key owns a large share of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glint.functions.timefmt import utc_iso_text

DEFAULT_MIN_CONFIDENCE = 70.0
DEFAULT_MAX_LABELS = 10


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    Implemented as ``max_by`` over a struct of the other columns, so the
    aggregation combines map-side and a hot key costs one row per task.
    """
    rest = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*rest), ordering).alias("_latest"))
        .select(*keys, "_latest.*")
    )


def latest_response_per_image(responses: DataFrame) -> DataFrame:
    """Latest answer per (bucket, key) by requested_at, ties to the larger response_id."""
    return latest_per_key(responses, ["bucket", "key"], ["requested_at", "response_id"])


def passing_labels(labels: Column, min_confidence: float = DEFAULT_MIN_CONFIDENCE) -> Column:
    """Entries whose stored confidence is at least the threshold (before rounding)."""
    return F.filter(labels, lambda x: x["confidence"] >= F.lit(float(min_confidence)))


def top_labels(
    labels: Column,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
    max_labels: int = DEFAULT_MAX_LABELS,
) -> Column:
    """Passing entries ordered by confidence descending, then name, cut to ``max_labels``.

    Ties across the cut are settled by name (code-point order).  A null array
    stays null.
    """
    keyed = F.transform(
        passing_labels(labels, min_confidence),
        lambda x: F.struct((-x["confidence"]).alias("_neg"), x["name"].alias("_name"), x.alias("_entry")),
    )
    ordered = F.transform(F.sort_array(keyed), lambda k: k["_entry"])
    return F.slice(ordered, 1, int(max_labels))


def best_by_name(labels: Column) -> Column:
    """Entries with a name and a confidence, each name once with its highest confidence."""
    named = F.filter(labels, lambda x: x["name"].isNotNull() & x["confidence"].isNotNull())
    return F.filter(
        named,
        lambda x, i: ~F.exists(
            F.transform(named, lambda y, j: F.struct(y["name"].alias("name"), y["confidence"].alias("c"), j.alias("j"))),
            lambda y: (y["name"] == x["name"]) & ((y["c"] > x["confidence"]) | ((y["c"] == x["confidence"]) & (y["j"] < i))),
        ),
    )


def record_labels(kept: Column) -> Column:
    """Kept entries as ``{name, confidence}`` with confidence widened and rounded half-even to 2 places."""
    return F.transform(
        kept,
        lambda x: F.struct(
            x["name"].alias("name"),
            F.bround(x["confidence"].cast("double"), 2).alias("confidence"),
        ),
    )


def filter_labels(
    responses: DataFrame, min_confidence: float = DEFAULT_MIN_CONFIDENCE
) -> DataFrame:
    """One row per label entry at or above the threshold, with its 0-based array position."""
    indexed = F.transform(
        F.col("labels"), lambda x, i: F.struct(i.alias("position"), x["name"].alias("label"), x["confidence"].alias("c"))
    )
    return (
        responses.filter(F.col("error").isNull() & F.col("labels").isNotNull())
        .select("response_id", F.explode(F.filter(indexed, lambda e: e["c"] >= F.lit(float(min_confidence)))).alias("e"))
        .select(
            "response_id",
            F.col("e.position").cast("int").alias("position"),
            F.col("e.label").alias("label"),
            F.col("e.c").cast("double").alias("confidence"),
        )
    )


def top_labels_per_response(
    responses: DataFrame,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
    max_labels: int = DEFAULT_MAX_LABELS,
) -> DataFrame:
    """Per error-free response, its best ``max_labels`` passing entries with rank from 1."""
    return (
        responses.filter(F.col("error").isNull())
        .select("response_id", F.posexplode(top_labels(F.col("labels"), min_confidence, max_labels)).alias("pos", "e"))
        .select(
            "response_id",
            (F.col("pos") + 1).cast("int").alias("rank"),
            F.col("e.name").alias("label"),
            F.col("e.confidence").cast("double").alias("confidence"),
        )
    )


def cut_labels(
    answers: DataFrame,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
    max_labels: int = DEFAULT_MAX_LABELS,
) -> DataFrame:
    """``answers`` with each label array cut to its kept entries; null where the answer is an error."""
    kept = top_labels(F.coalesce(F.col("labels"), F.array()), min_confidence, max_labels)
    return answers.withColumn("labels", F.when(F.col("error").isNull(), kept))


def shape_outcomes(answers: DataFrame) -> DataFrame:
    """One answer per (bucket, key), its labels already cut, shaped for the record and failure outputs.

    Columns: bucket, image, requested_at, analyzed_at, kept (the capped
    entries, unrounded, with all model fields), labels (record form), error.
    ``kept`` and ``labels`` are null for an error.
    """
    kept = F.col("labels")
    return answers.select(
        "bucket",
        F.col("key").alias("image"),
        "requested_at",
        utc_iso_text(F.col("requested_at")).alias("analyzed_at"),
        kept.alias("kept"),
        record_labels(kept).alias("labels"),
        "error",
    )


def image_outcomes(
    responses: DataFrame,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
    max_labels: int = DEFAULT_MAX_LABELS,
) -> DataFrame:
    """Per (bucket, key) its latest answer, shaped by :func:`shape_outcomes`."""
    answers = responses.select("bucket", "key", "response_id", "requested_at", "labels", "error")
    # Labels are cut before the latest answer is taken, so only kept ones are shuffled.
    return shape_outcomes(latest_response_per_image(cut_labels(answers, min_confidence, max_labels)))


def kept_labels_per_image(
    responses: DataFrame,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
    max_labels: int = DEFAULT_MAX_LABELS,
) -> DataFrame:
    """Latest answer per (bucket, key), exploded to one row per kept entry.

    An image whose latest answer failed has no entries, even if an earlier one
    succeeded.

    Columns: bucket, image, rank, label, confidence (unrounded double),
    categories, parents.
    """
    kept = top_labels(F.coalesce(F.col("labels"), F.array()), min_confidence, max_labels)
    latest = latest_response_per_image(responses.withColumn("labels", kept)).filter(F.col("error").isNull())
    kept = F.col("labels")
    return latest.select("bucket", F.col("key").alias("image"), F.posexplode(kept).alias("pos", "e")).select(
        "bucket",
        "image",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("e.name").alias("label"),
        F.col("e.confidence").cast("double").alias("confidence"),
        F.col("e.categories").alias("categories"),
        F.col("e.parents").alias("parents"),
    )


def build_label_records(outcomes: DataFrame) -> DataFrame:
    """One nested record per image whose latest answer succeeded (empty label lists kept)."""
    return outcomes.filter(F.col("error").isNull()).select("image", "analyzed_at", "labels")


def flatten_label_records(records: DataFrame, *carry: str) -> DataFrame:
    """One row per image and label, in record order; images without labels give no rows.

    Columns named in ``carry`` (such as ``analyzed_at``) are repeated on each
    row, so a flat export needs no join back to its records.
    """
    return records.select("image", *carry, F.posexplode("labels").alias("pos", "l")).select(
        "image",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("l.name").alias("label"),
        F.col("l.confidence").alias("confidence"),
        *carry,
    )


def split_label_failures(outcomes: DataFrame) -> DataFrame:
    """Images whose latest answer failed, with the error and when it was given."""
    return outcomes.filter(F.col("error").isNotNull()).select("image", "error", "requested_at")
