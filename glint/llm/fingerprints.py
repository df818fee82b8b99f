"""Fingerprints of documents from their Lempel-Ziv phrases.

A text is parsed into phrases, each the shortest piece that isn't a phrase yet
(Ziv and Lempel, 1978).  Texts that compress well together share phrases, so the
Jaccard similarity of phrase sets stands in for compression distance (Raff and
Nicholas, 2017).  The fingerprint holds the smallest phrase hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glint.llm.shingles import mix
from glint.llm.spans import sha256
from glint.session import ship_package

SIGNATURE_SIZE = 128
# Neighbours are found in ranges of about this many documents, up to MOST_RANGES ranges.
RANGE_ROWS, MOST_RANGES = 2_000, 10_000
# Documents in one task.
TASK_ROWS = 20_000


def extend(known: dict[int, int], phrase: int, data: bytes) -> int:
    """Parse ``data`` on, adding to the ``known`` phrases, and return the hash of the unfinished one (0: none).

    Every phrase is an earlier one, or nothing, and one byte more.  ``known``
    maps the hash of the earlier one with that byte to the phrase's 48-bit hash.
    """
    find = known.get
    for byte in data:
        key = phrase << 8 | byte
        phrase = find(key)
        if phrase is None:
            known[key] = ((key + 1) * 0x9E3779B97F4A7C15 ^ key >> 17) >> 12 & 0xFFFFFFFFFFFF
            phrase = 0
    return phrase


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest distinct hashes, in order."""
    if len(hashes) > 4 * SIGNATURE_SIZE:
        hashes = np.partition(hashes, 2 * SIGNATURE_SIZE)[: 2 * SIGNATURE_SIZE]
    return np.unique(hashes)[:SIGNATURE_SIZE]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The estimated share of common phrases; two texts without any are alike."""
    if not len(a) and not len(b):
        return 1.0
    x, y = set(a.tolist()), set(b.tolist())
    least = sorted(x | y)[:SIGNATURE_SIZE]
    return sum(h in x and h in y for h in least) / len(least)


def _hex(s: np.ndarray) -> str:
    return s.astype(">u4").tobytes().hex()


def _signature_of(known: dict[int, int]) -> np.ndarray:
    hashes = np.fromiter(known.values(), np.uint64, len(known))
    return signature((mix(hashes) >> np.uint64(32)).astype(np.uint32))


def _bytes(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass")


class Parsed:
    """A text with its phrases, kept until the next document is known."""

    def __init__(self, doc_id: int | None, text: str | None):
        self.doc_id, self.text = doc_id, text or ""
        self.half = len(self.text) - len(self.text) // 2
        self.known: dict[int, int] = {}
        self.phrase = extend(self.known, 0, _bytes(self.text[: self.half]))
        self.kept = len(self.known)
        extend(self.known, self.phrase, _bytes(self.text[self.half :]))
        self.signature = _signature_of(self.known)

    def edited(self, other: str) -> tuple[str, np.ndarray]:
        """The text with its last half replaced by the beginning of ``other``; the first half isn't parsed again."""
        new = other[: len(self.text) - self.half]
        known = dict(islice(self.known.items(), self.kept))
        extend(known, self.phrase, _bytes(new))
        return self.text[: self.half] + new, _signature_of(known)


def _row(doc: Parsed, following: Parsed) -> tuple:
    text, edited = doc.edited(following.text)
    near = likeness(doc.signature, edited), likeness(doc.signature, following.signature)
    return doc.doc_id, len(doc.text), sha256(text), _hex(doc.signature), _hex(edited), *near


def _fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by range and falling id; after the last of a range comes a copy of the document that follows it."""
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    waiting = None
    for batch in batches:
        rows = []
        for copy, doc_id, text in zip(*(batch.column(i) for i in (0, 2, 3))):
            if copy.as_py() and waiting is None:
                continue
            doc = Parsed(doc_id.as_py(), text.as_py())
            if waiting is not None:
                rows.append(_row(waiting, doc))
            waiting = None if copy.as_py() else doc
        yield pa.RecordBatch.from_arrays(list(map(pa.array, list(zip(*rows)) or [[]] * 7, types)), names=names)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, and compare it with an edited form and with the next document.

    ``docs`` has doc_id long and text string; other columns are ignored.  The
    next document is the one with the next smaller doc_id; after the last comes
    the first.  The edited text has the last half of its characters replaced by
    the beginning of the next document.  The result has a row for each input
    row: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint (hex),
    near_edited and near_next (shares of common phrases, 0 to 1).

    A null text counts as empty, with an empty fingerprint; two of these are
    alike.  A null doc_id comes last.  Rows that repeat a doc_id follow each
    other.  A single document is its own next one.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    n = rows.count()
    ranges = max(2, min(MOST_RANGES, n // RANGE_ROWS))
    quantiles = [i / ranges for i in range(1, ranges)]
    cuts = rows.agg(F.percentile_approx(F.col("doc_id").cast("double"), quantiles, 10 * ranges)).first()[0] or [0.0]
    cut = Bucketizer(splits=[-math.inf, *sorted(set(cuts)), math.inf], inputCol="place", outputCol="part", handleInvalid="keep")
    rows = cut.transform(rows.withColumn("place", F.col("doc_id").cast("double")))
    rows = rows.select("doc_id", "text", F.when(F.col("doc_id").isNull(), -1).otherwise(F.col("part")).cast("long").alias("range"))

    # At most MOST_RANGES + 1 rows of three numbers: the first document of each range, and the range before it.
    order = Window.orderBy("range")
    firsts = rows.groupBy("range").agg(F.max("doc_id").alias("first"))
    firsts = firsts.withColumn("after", F.coalesce(F.lead("range").over(order), F.first("range").over(order)))
    firsts = firsts.select(F.col("range").alias("own"), "first", "after")
    joined = rows.join(F.broadcast(firsts), (F.col("range") == F.col("own")) & F.col("doc_id").eqNullSafe(F.col("first")), "left")
    places = F.when(F.col("own").isNull(), F.array("range")).otherwise(F.array("range", "after"))
    spread = joined.select(F.posexplode(places).alias("copy", "range"), "doc_id", "text")
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    tasks = n // TASK_ROWS
    many = tasks > int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        (spread.repartition(tasks, "range") if many else spread.repartition("range"))
        .sortWithinPartitions("range", "copy", F.col("doc_id").desc_nulls_last(), F.xxhash64("text"))
        .mapInArrow(_fingerprint, schema)
    )
