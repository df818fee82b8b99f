"""Exact duplicates against an immutable snapshot, screened by binary-fuse filters.

A snapshot holds one row for each distinct text digest, in buckets by hash, and
a static binary-fuse filter for each bucket (Graf and Lemire, 2022).  Incoming
digests are grouped among themselves first.  The filters then tell most new
texts from known ones at nine bits a text; only positives meet the snapshot's
exact rows, where all bytes of their SHA-256 digests are compared.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glint.llm.shingles import mix
from glint.llm.tables import written
from glint.session import ship_package

# Digests under one filter.
BUCKET_DIGESTS = 65_536


def _cells(keys: np.ndarray, seed: int, segment: int, span: int) -> tuple[np.ndarray, np.ndarray]:
    """The three cells of each key, in three neighbouring segments, and its 8-bit fingerprint."""
    h = mix(keys + np.uint64(seed))
    first = ((h >> np.uint64(32)) * np.uint64(span)) >> np.uint64(32)
    mask = np.uint64(segment - 1)
    second = (first + np.uint64(segment)) ^ ((h >> np.uint64(18)) & mask)
    third = (first + np.uint64(2 * segment)) ^ (h & mask)
    return np.stack([first, second, third]).astype(np.int64), (mix(h) & np.uint64(255)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> tuple[int, int, int, bytes]:
    """A binary-fuse filter over distinct 64-bit keys: seed, segment length, span and cells.

    Keys that are alone in a cell are peeled off, a layer at a time, until none
    is left; then the cells are set in the opposite order.
    """
    n = max(len(keys), 2)
    segment = 1 << max(2, int(np.log(n) / np.log(3.33) + 2.25))
    size = int(n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n))) + 8
    span = segment * max(1, -(-size // segment) - 2)
    seed = 0
    while True:
        seed += 1
        cells, prints = _cells(keys, seed, segment, span)
        count = np.bincount(cells.ravel(), minlength=span + 2 * segment)
        owner = np.zeros(len(count), np.int64)  # XOR of the keys in each cell: the key itself once it is alone
        np.bitwise_xor.at(owner, cells, np.arange(len(keys)))
        layers, left, alone = [], len(keys), np.flatnonzero(count == 1)
        while len(alone):
            peeled, at = np.unique(owner[alone], return_index=True)
            layers.append((peeled, alone[at]))
            left -= len(peeled)
            touched = cells[:, peeled]
            np.subtract.at(count, touched, 1)
            np.bitwise_xor.at(owner, touched, peeled)
            touched = np.unique(touched)
            alone = touched[count[touched] == 1]
        if not left:
            break
    table = np.zeros(len(count), np.uint8)
    for peeled, cell in reversed(layers):
        table[cell] = prints[peeled] ^ np.bitwise_xor.reduce(table[cells[:, peeled]], axis=0) ^ table[cell]
    return seed, segment, span, table.tobytes()


def may_contain(keys: np.ndarray, seed: int, segment: int, span: int, table: bytes) -> np.ndarray:
    """Whether each key may be in the filter: always for its own keys, for 0.4 % of others."""
    cells, prints = _cells(keys, seed, segment, span)
    return np.bitwise_xor.reduce(np.frombuffer(table, np.uint8)[cells], axis=0) == prints


@dataclass
class Snapshot:
    """Distinct texts seen so far and their filters; never changed once written."""

    groups: DataFrame
    filters: DataFrame
    buckets: int


def digests(docs: DataFrame, *more: Column) -> DataFrame:
    """One row for each document: doc_id, n_chars and the SHA-256 digest of its text without ASCII white space."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    bare = F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.char_length(text).cast("long").alias("n_chars"),
        F.sha2(bare, 256).alias("text_sha256"),
        *more,
    )


def _groups(rows: DataFrame) -> DataFrame:
    """One row for each digest with the document that stays; equal rows are combined before they move."""
    best = F.min(F.struct((-F.col("n_chars")).alias("length"), F.col("doc_id").isNull().alias("no_id"), "doc_id"))
    return rows.groupBy("text_sha256").agg(best.alias("best"), F.count("*").alias("group_size"))


def _bucketed(groups: DataFrame, buckets: int) -> DataFrame:
    key = F.xxhash64("text_sha256")
    return groups.withColumn("key", key).withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(buckets)))


def take_snapshot(rows: DataFrame) -> Snapshot:
    """Write the distinct texts of ``rows`` (from ``digests``) and a filter for each bucket of them."""

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        made = build_filter(np.unique(pdf["key"].to_numpy().view(np.uint64)))
        return pd.DataFrame([(pdf["bucket"].iloc[0], *made)], columns=["bucket", "seed", "segment", "span", "cells"])

    ship_package(rows.sparkSession)
    groups = written(_groups(rows), "snapshot")
    buckets = max(1, -(-groups.count() // BUCKET_DIGESTS))
    keys = _bucketed(groups, buckets).select("bucket", "key")
    schema = "bucket long, seed long, segment long, span long, cells binary"
    return Snapshot(groups, written(keys.groupBy("bucket").applyInPandas(build, schema), "filters"), buckets)


def absorb(snapshot: Snapshot, rows: DataFrame) -> DataFrame:
    """The groups of the snapshot and of ``rows`` together, one for each distinct text."""

    def screen(new: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        known = np.zeros(len(new), bool)
        for f in filters.itertuples():
            known |= may_contain(new["key"].to_numpy().view(np.uint64), f.seed, f.segment, f.span, f.cells)
        return pd.DataFrame({"text_sha256": new["text_sha256"], "known": known})

    ship_package(rows.sparkSession)
    new = written(_groups(rows), "batch")
    # The snapshot's size sets the buckets; a larger batch is cut further, and each part gets the bucket's filter.
    parts = max(1, -(-new.count() // (snapshot.buckets * BUCKET_DIGESTS)))
    keys = _bucketed(new, snapshot.buckets).withColumn("part", F.pmod(F.xxhash64("key", F.lit(1)), F.lit(parts)))
    filters = snapshot.filters.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    keys = keys.select("bucket", "part", "key", "text_sha256").groupBy("bucket", "part")
    screened = written(
        keys.cogroup(filters.groupBy("bucket", "part")).applyInPandas(screen, "text_sha256 string, known boolean"), "screened"
    )
    maybe = new.join(screened.where("known"), "text_sha256", "left_semi")
    unseen = new.join(screened.where("not known"), "text_sha256", "left_semi")
    maybe = maybe.select("text_sha256", F.col("best").alias("new_best"), F.col("group_size").alias("more"))
    both = snapshot.groups.join(maybe, "text_sha256", "full").select(
        "text_sha256",
        F.least("best", "new_best").alias("best"),
        (F.coalesce("group_size", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("group_size"),
    )
    return both.unionByName(unseen)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal but for ASCII white space; one of each group stays.

    ``docs`` has doc_id long and text string; other columns are ignored.  The
    older half by doc_id forms the snapshot and the newer half comes in on top.
    The result has a row for each input row: doc_id, keep_id, group_size, kept
    and text_sha256.  Of a group the longest original text stays, then the
    smallest doc_id (null last).

    A null text counts as empty, and all empty texts are equal.  Repeated rows
    count in group_size and are all marked as kept if their doc_id stays; use
    ``without_duplicates`` to keep a single row.
    """
    ship_package(docs.sparkSession)
    rows = written(digests(docs), "digests")
    middle = rows.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    older = F.coalesce(F.col("doc_id") <= F.lit(middle), F.lit(False))
    groups = absorb(take_snapshot(rows.where(older)), rows.where(~older))
    return rows.join(groups, "text_sha256").select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("best.doc_id")).alias("kept"),
        "text_sha256",
    )


def without_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns unchanged."""
    stays = exact_duplicates(docs).where("kept").select("doc_id", "text_sha256")
    marked = digests(docs, F.struct("*").alias("row"))
    found = marked.alias("d").join(
        stays.alias("s"),
        F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("d.text_sha256") == F.col("s.text_sha256")),
        "left_semi",
    )
    return found.dropDuplicates(["doc_id", "text_sha256"]).select("row.*")
