"""Exact search for the vectors with the largest inner products, by MaxScore.

Each task turns its vectors into one posting list for each component.  A query's
components are its terms, each with a bound on what it can add to a score
(Turtle and Flood, 1995).  The essential terms are traversed for all vectors; the
others can't lift a vector into the result by themselves, so they are only
looked up for vectors that still can get there.  The best of each task are merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glint.llm.tables import written
from glint.session import ship_package

# Queries held by every task at a time: some 10 MB at 64 components.
QUERIES_AT_ONCE = 20_000
# Terms are taken in groups, from the largest bound to the smallest.
TERMS_AT_ONCE = 8


def whole_numbers(column: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors can take part, and all as a matrix of floor(scale * x); short ones end in zeros."""
    widths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(column), max(widths, default=0)))
    inside = np.arange(matrix.shape[1]) < widths[:, None]
    with np.errstate(over="ignore", invalid="ignore"):
        matrix[inside] = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return column.is_valid().to_numpy(zero_copy_only=False) & np.isfinite(matrix).all(axis=1), matrix


class Postings:
    """A block of vectors as one list of values for each component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray):
        missing = queries.shape[1] - vectors.shape[1]
        self.ids, self.lists = ids, np.ascontiguousarray(np.pad(vectors, ((0, 0), (0, max(0, missing)))).T)
        queries = np.pad(queries, ((0, 0), (0, max(0, -missing))))
        with np.errstate(over="ignore"):
            norms, self.longest = np.linalg.norm(queries, axis=1), np.linalg.norm(self.lists, axis=0).max()
            largest = norms.max() * self.longest * 1.001
        self.most, self.least = self.lists.max(axis=1), self.lists.min(axis=1)
        # The smallest type in which every sum is exact; beyond 53 bits these are Python's integers.
        if largest < 2**53:
            exact = np.float32 if largest < 2**24 else np.float64
            self.lists, self.queries = self.lists.astype(exact), queries.astype(exact)
        else:
            self.lists, self.queries = (np.frompyfunc(int, 1, 1)(m) for m in (self.lists, queries))

    def best(self, number: int, own: int, k: int, known: list[tuple]) -> list[tuple]:
        """The ``k`` best (-score, id) of these vectors and the ``known`` ones, without the vector ``own``."""
        query = self.queries[number]
        least = -known[-1][0] if len(known) == k else -np.inf
        weights = query.astype(np.float64)
        with np.errstate(over="ignore", invalid="ignore"):
            bounds = np.maximum(weights * self.most, weights * self.least)
            terms = np.argsort(-bounds)
            # What the terms after each one can add: their bounds' sum, and no more than the product of lengths.
            after = np.append(np.cumsum(bounds[terms][::-1])[::-1], 0.0)
            lengths = np.sqrt(np.append(np.cumsum(weights[terms][::-1] ** 2)[::-1], 0.0)) * self.longest
            after = np.fmin(after, lengths) * (1 + 1e-9 * np.sign(after)) + 1e-3
        if after[0] < least:
            return known
        essential = int(np.argmax(after < least)) if (after < least).any() else len(terms)

        left, scores = None, np.zeros(len(self.ids), self.lists.dtype)
        for at in range(0, len(terms), TERMS_AT_ONCE):
            group = terms[at : at + TERMS_AT_ONCE]
            lists = self.lists[group] if left is None else self.lists[group[:, None], left]
            scores = scores + query[group] @ lists
            if at + len(group) >= essential:
                competitive = np.flatnonzero(scores >= least - after[at + len(group)])
                if len(competitive) < len(scores) / 2:
                    left, scores = competitive if left is None else left[competitive], scores[competitive]
        ids = self.ids if left is None else self.ids[left]
        scores, ids = scores[ids != own], ids[ids != own]
        if len(scores) > 4 * k:
            enough = scores >= np.partition(scores, -k)[-k]
            scores, ids = scores[enough], ids[enough]
        return heapq.nsmallest(k, known + list(zip((-scores).tolist(), ids.tolist())))


def _search(queries: Broadcast, k: int, scale: int):
    """A function for ``mapInArrow``: the best of a task's vectors for every query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, own, matrix = queries.value
        best: list[list[tuple]] = [[] for _ in own]
        for batch in batches:
            valid, vectors = whole_numbers(batch.column(1), scale)
            if valid.any():
                block = Postings(batch.column(0).to_numpy(zero_copy_only=False)[valid], vectors[valid], matrix)
                best = [block.best(i, own[i], k, known) for i, known in enumerate(best)]
        for start in range(0, len(best), 1000):
            rows = [
                (numbers[i], own[i], found, min(max(int(-score), -(2**63)), 2**63 - 1))
                for i in range(start, min(start + 1000, len(best)))
                for score, found in best[i]
            ]
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["number", "query_id", "vec_id", "score"])

    return search


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """Each query's ``k`` vectors with the largest inner products: query_id, rank (from 1), vec_id, score.

    Both tables have vec_id long and embedding array; other columns are ignored.
    Components x count as floor(``scale`` * x), so scores are exact integers.  Ties
    go to the smaller vec_id.  A query doesn't find vectors of its own vec_id.

    Vectors that are null or hold null, NaN or infinite components take no part,
    and neither do rows without vec_id.  Missing components of shorter vectors
    are 0.  Repeated rows count each by itself.  Scores outside 64 bits
    count as the nearest long.

    Tasks hold ``QUERIES_AT_ONCE`` queries at a time; more queries read the vectors
    again.  Vectors are never shuffled, only the best of each task are.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    columns = F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")
    vectors, queries = (t.select(*columns).where("vec_id is not null and embedding is not null") for t in (vectors, queries))
    schema, found, number = "number long, query_id long, vec_id long, score long", [], 0
    for block in batched(written(queries, "queries").toLocalIterator(), QUERIES_AT_ONCE):
        valid, matrix = whole_numbers(pa.array([q.embedding for q in block], pa.list_(pa.float64())), scale)
        own = [q.vec_id for q, fits in zip(block, valid) if fits]
        if own:
            held = spark.sparkContext.broadcast((range(number, number + len(own)), own, matrix[valid]))
            found.append(written(vectors.mapInArrow(_search(held, k, scale), schema), "hits"))
            held.destroy()
            number += len(own)
    hits = reduce(DataFrame.unionByName, found, spark.createDataFrame([], schema))
    order = Window.partitionBy("number").orderBy(F.desc("score"), "vec_id")
    ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
