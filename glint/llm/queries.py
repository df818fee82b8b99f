"""The operators on the tables of a folder: functions of (spark, folder) that return DataFrames."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glint.llm import exact_dedup, fingerprints, infill, mixture, near_dedup, pii, secrets
from glint.llm import sentencepiece, sharding, toxicity, vector_search, warc
from glint.session import new_run_dir, read_table


def piece_model() -> str:
    """The piece table used here, in the folder of tokenizer files that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """The words that a weighted mix of all sources takes from each document."""
    return mixture.mix_sources(read_table(spark, root, "documents"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Documents that are equal but for white space, and the one of each group that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, root, "documents"), words=4)


def encode_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Each document's piece ids, and whether they decode to its text."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    encoded = sentencepiece.decode(sentencepiece.encode(docs, piece_model()), piece_model())
    same = F.col("decoded") == F.translate(F.coalesce("text", F.lit("")), sentencepiece.SPACE, " ")
    return encoded.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), same.alias("round_trip"))


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds passwords, keys and other secrets."""
    return secrets.find_secrets(read_table(spark, root, "documents"))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen shards of near-equal bytes that keep equal texts together where they fit."""
    shards = sharding.shard_documents(read_table(spark, root, "documents"))
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return shards.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Each document's toxicity, learned from the labelled rows outside a held-out fifth."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(~held_out).select("doc_id", "toxic")
    scored = toxicity.score_toxicity(docs, toxicity.learn_lexicon(docs, labels))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as web archives and read them back, a row for each record."""
    path = new_run_dir(spark, "archives")
    warc.write_archives(read_table(spark, root, "pages"), path)
    records = warc.read_archives(spark, path)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds e-mail addresses, IP addresses, card and phone numbers."""
    return pii.find_personal_data(read_table(spark, root, "documents"))


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's phrase fingerprint, next to those of an edited form and of the next document."""
    return fingerprints.fingerprint_documents(read_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten vectors with the largest inner products for every hundredth vector."""
    vectors = read_table(spark, root, "embeddings")
    return vector_search.top_inner_products(vectors, vectors.where("vec_id % 100 = 0"))


def infilling_texts(spark: SparkSession, root: str) -> DataFrame:
    """How each document is cut and rearranged for fill-in-the-middle training, and whether it can be put back."""
    made = infill.fill_in_middle(read_table(spark, root, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infill.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
