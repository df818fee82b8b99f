"""Prepare a document table for training: five stages, each written before the next reads it.

Toxic documents go, one of each group of equal or nearly equal documents stays,
the sources are mixed to their target weights, and the texts are encoded.  Each
stage is a function of (spark, docs, root) that returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glint.llm import exact_dedup, mixture, near_dedup, sentencepiece, toxicity
from glint.llm.queries import piece_model
from glint.llm.tables import written
from glint.session import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that score below 0.5 by a lexicon learned from the labelled ones."""
    labels = read_table(spark, root, "labels").select("doc_id", "toxic")
    texts = read_table(spark, root, "documents").select("doc_id", "text")
    lexicon = toxicity.learn_lexicon(texts, labels)
    packed = docs.select(F.struct("*").alias("row"), "text")
    return toxicity.score_toxicity(packed, lexicon).where("toxicity < 0.5").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document for each text that differs by more than white space."""
    return exact_dedup.without_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles."""
    return near_dedup.without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixture.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' piece ids."""
    return sentencepiece.encode(docs, piece_model()).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix),
    ("pieces", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
