"""Periodic runs of words: passages that repeat the same words over and over.

A dictionary of basic factors (Karp, Miller and Rosenberg, 1972) names every
stretch of 1, 2, 4, 8, ... words so that equal stretches have equal names.  Where a
stretch occurs again no further on than its own length, and its neighbours do
so at the same distance, the text has that period.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glint.session import ship_package

LEAST_WORDS, LEAST_PERIODS = 6, 4


def find_runs(words: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """All maximal runs of a sequence of numbers: rows (start, length, period), in this order.

    A run has its smallest period, ``least_words`` words and ``least_periods`` periods
    (3 or more) at least.  Stretches of ``size`` words show the periods above half
    of ``size`` and up to it, so every run is found at exactly one size.
    """
    found, key, size = [np.empty((0, 3), np.int64)], words, 1
    while len(key):
        order = np.argsort(key, kind="stable")
        again = key[order[1:]] == key[order[:-1]]
        if not again.any():
            break
        gap = np.zeros(len(key) + 2, np.int64)  # to the next occurrence; 0: none, or the period isn't for this size
        gap[order[:-1][again] + 1] = np.diff(order)[again]
        gap[(gap <= size // 2) | (gap > size)] = 0
        turns = np.flatnonzero(np.diff(gap))
        first, last = turns[:-1], turns[1:] - 1
        period = gap[first + 1]
        length = last - first + size + period
        fits = (period > 0) & (length >= np.maximum(least_words, least_periods * period))
        found.append(np.stack([first, length, period], axis=1)[fits])
        names = np.empty(len(key), np.int64)
        names[order] = np.concatenate([[0], np.cumsum(~again)])
        key = names[:-size] * len(names) + names[size:]
        size *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(text: bytes) -> tuple[list[dict], bytes]:
    """The runs of a text, and its words without the repeats."""
    words, seen = text.split(), {}  # bytes are split at ASCII white space only
    runs = find_runs(np.fromiter(map(seen.setdefault, words, range(len(words))), np.int64, len(words)))
    if not len(runs):
        return [], b" ".join(words)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(edges[:-1]) == 0
    return [dict(zip(("start", "length", "period"), r)) for r in runs.tolist()], b" ".join(compress(words, kept))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    for batch in batches:
        rows = [_collapse(text or b"") for text in batch.column(1).cast(pa.binary()).to_pylist()]
        runs, texts = list(zip(*rows)) or ([], [])
        columns = [batch.column(0), pa.array(runs, pa.list_(run)), pa.array(texts, pa.binary()).view(pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Find where texts repeat the same words four times or more in a row, and take the repeats out.

    ``docs`` has doc_id long and text string; other columns are ignored.  Words
    are separated by ASCII white space.  The result has a row for each input
    row: doc_id; runs, an array of start (word number from 0), length and
    period in words, by start and period; collapsed, the words joined by single
    spaces, without those that a run holds after its first period.

    A null or empty text has no runs and an empty collapsed text.  Repeated
    rows and null ids each get their row.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(
        _find, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )


def run_digests(found: DataFrame) -> DataFrame:
    """One flat row for each row of ``periodic_runs``: its number of runs, the most repetitive one, and digests.

    The most repetitive run has the most periods; ties go to the smaller start,
    then to the smaller period.  runs_sha256 covers every run as a line
    ``start,length,period``, collapsed_sha256 the collapsed text.
    """
    most = F.array_min(
        F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("order"), r["start"], r["period"], r["length"]))
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col(f"most.{c}").alias(c) for c in ("start", "length", "period")),
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
