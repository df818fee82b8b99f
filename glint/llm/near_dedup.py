"""Near-duplicate documents by MinHash bands, odd sketches and exact confirmation.

Each distinct shingle set is summed up by 128 MinHash samples.  Groups of four
samples form bands, and texts that share a band value are candidates.  The same
samples are folded into an odd sketch (Mitzenmacher, Pagh and Pham, 2014): a
bitmap in which every sample flips one bit, so that the number of ones in the
XOR of two sketches tells how far apart two very similar sets are.  Candidates
that pass it are confirmed on their full shingle sets, and confirmed links are
joined into components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glint.llm.shingles import ShingleHasher, distinct_sets, mix
from glint.llm.tables import components, written
from glint.session import ship_package

SAMPLES = 128
BAND_ROWS = 4
# 24 bands miss a pair at similarity 0.8 with probability (1 - 0.8^4)^24 = 3e-6.
BANDS = 24
SKETCH_BITS = 512
# Bits that differ between two odd sketches: about 46 at similarity 0.8, 101 at 0.5.
MOST_BITS_APART = 90
# Rows of one band value compared in one task; a larger bucket is cut into tiles.
TILE_ROWS = 2048
# Further samples split a bucket of more tiles than that.  A pair at 0.8 shares none of them with probability 0.2^8 = 3e-6.
SPLITS = 8
# In a bucket above this size, each text first meets only its nearest ones.
SMALL_BUCKET, NEAREST = 8, 4
# So many 8-byte ids are sent to all executors at most.
SENT_IDS = 4_000_000
_BITMAP_COLUMNS = 1 << 14

_rng = np.random.default_rng(20140407)
_FACTORS = _rng.integers(1, 2**32, SAMPLES, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 2**32, SAMPLES, dtype=np.uint32)


def _long_lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    flat = np.concatenate(rows) if rows else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.astype(np.uint64).view(np.int64)))


def minhash(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The least value of each of the 128 hash functions over each text's shingles; texts have at least one."""
    high = (hashes >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum(counts) - counts
    least = np.empty((len(counts), SAMPLES), np.uint32)
    for k in range(SAMPLES):
        least[:, k] = np.minimum.reduceat(high * _FACTORS[k] + _SHIFTS[k], starts)
    return least


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Fold samples into bitmaps of 512 bits, one flip for each sample: rows of eight 64-bit words."""
    which = np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)
    bit = (mix(samples.astype(np.uint64) | which) % np.uint64(SKETCH_BITS)).astype(np.int64)
    n = len(samples)
    flips = np.bincount((bit + np.arange(n)[:, None] * SKETCH_BITS).ravel(), minlength=n * SKETCH_BITS)
    return np.packbits((flips & 1).astype(np.uint8).reshape(n, SKETCH_BITS), axis=1).view(np.uint64)


def _band_keys(samples: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band; the band's number is part of it."""
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(samples), BANDS)).copy()
    used = samples[:, : BANDS * BAND_ROWS].reshape(-1, BANDS, BAND_ROWS).astype(np.uint64)
    for k in range(BAND_ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + used[:, :, k])
    return key


def _sketcher(words: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher(words)
        for batch in batches:
            for part in (batch.slice(i, 512) for i in range(0, len(batch), 512)):
                hashes, counts = hasher(part.column(1).to_pylist())
                sets = distinct_sets(hashes, counts)
                full = np.flatnonzero(counts)
                bands = np.empty((len(counts), 0), np.uint64)
                sketches, splits = (np.zeros((len(counts), n), np.uint64) for n in (SKETCH_BITS // 64, SPLITS))
                if len(full):
                    samples = minhash(hashes, counts[full])
                    splits[full] = samples[:, BANDS * BAND_ROWS :][:, :SPLITS]
                    bands = np.zeros((len(counts), BANDS), np.uint64)
                    bands[full], sketches[full] = _band_keys(samples), odd_sketch(samples)
                sums = [(mix(s).sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(s + np.uint64(1)))) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([len(s) for s in sets], pa.int64()),
                        *(pa.array(np.array([x[i] for x in sums], np.uint64).view(np.int64)) for i in (0, 1)),
                        _long_lists(list(bands)),
                        _long_lists(list(sketches)),
                        _long_lists(list(splits)),
                    ],
                    names=["id", "n_shingles", "set_a", "set_b", "bands", "sketch", "splits"],
                )

    return sketch


def _set_reader(words: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher(words)
        for batch in batches:
            for part in (batch.slice(i, 512) for i in range(0, len(batch), 512)):
                sets = distinct_sets(*hasher(part.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays([part.column(0), _long_lists(sets)], names=["id", "shingles"])

    return read


def _runs(batches: Iterator[pa.RecordBatch], compare: Callable[..., tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Call ``compare`` with the columns of each bucket tile, whose rows follow each other; give the pairs it finds."""

    def pairs(columns: list[pa.Array], cuts: np.ndarray) -> pa.RecordBatch:
        found = [compare(*(c.slice(i, j - i) for c in columns)) for i, j in zip(cuts[:-1], cuts[1:]) if j - i > 1]
        a, b = (np.concatenate([f[k] for f in found]) if found else np.empty(0, np.int64) for k in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], names=["a", "b"])

    held: list[pa.Array] | None = None
    for batch in batches:
        if not len(batch):
            continue
        columns = batch.columns if held is None else [pa.concat_arrays(x) for x in zip(held, batch.columns)]
        tile = np.stack([c.to_numpy() for c in columns[:3]])
        cuts = np.concatenate([[0], np.flatnonzero((tile[:, 1:] != tile[:, :-1]).any(axis=0)) + 1])
        yield pairs(columns, cuts)
        held = [c.slice(cuts[-1]) for c in columns]
    if held is not None:
        yield pairs(held, np.array([0, len(held[0])]))


def _rows_of(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1).view(np.uint64)


def _close_pairs(side: np.ndarray, group: np.ndarray, sketches: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Bits apart for blocks of rows against all rows, with the first row's number; pairs that don't count are far apart."""
    step = max(1, (1 << 22) // len(side))
    for at in range(0, len(side), step):
        rows = slice(at, at + step)
        apart = np.zeros((len(side[rows]), len(side)), np.int16)
        for k in range(sketches.shape[1]):
            apart += np.bitwise_count(sketches[rows, k, None] ^ sketches[None, :, k])
        apart[(side[rows, None] == side) | (group[rows, None] == group)] = SKETCH_BITS
        yield apart, at


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs with similar sketches: all of a small bucket, each text with its nearest ones in a larger one."""

    def compare(key, low, high, ids, side, group, sketch, bands):
        ids, side, group, bands = ids.to_numpy(), side.to_numpy(), group.to_numpy(), _rows_of(bands)
        found = []
        for apart, at in _close_pairs(side, group, _rows_of(sketch)):
            if len(ids) <= SMALL_BUCKET:
                a, b = np.nonzero(apart <= MOST_BITS_APART)
                first = (bands[a + at] == bands[b]).argmax(axis=1)  # a pair counts in the first band that it shares
                keep = (a + at < b) & (bands[b, first] == np.uint64(key[0].as_py() % 2**64))
            else:
                b = np.argpartition(apart, NEAREST, axis=1)[:, :NEAREST].ravel()
                a = np.repeat(np.arange(len(apart)), NEAREST)
                keep = apart[a, b] <= MOST_BITS_APART
            found.append((ids[a[keep] + at], ids[b[keep]]))
        return tuple(map(np.concatenate, zip(*found)))

    return _runs(batches, compare)


def shared_counts(sets: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of the sets ``a[i]`` and ``b[i]``, by bitmaps over all members."""
    members, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    shared = np.zeros(len(a), np.int64)
    for start in range(0, len(members), _BITMAP_COLUMNS):
        here = (column >= start) & (column < start + _BITMAP_COLUMNS)
        bits = np.zeros((len(sets), _BITMAP_COLUMNS), bool)
        bits[row[here], column[here] - start] = True
        packed = np.packbits(bits, axis=1).view(np.uint64)
        for i in range(0, len(a), 1 << 14):
            part = slice(i, i + (1 << 14))
            shared[part] += np.bitwise_count(packed[a[part]] & packed[b[part]]).sum(axis=1, dtype=np.int64)
    return shared


def _linker(percent: int):
    """Confirmed links between components, one for each two components of a bucket."""

    def compare(key, low, high, ids, side, group, sketch, shingles):
        ids, side, group = ids.to_numpy(), side.to_numpy(), group.to_numpy()
        sets = [x.values.to_numpy() for x in shingles]
        sizes = np.array(list(map(len, sets)))
        found = []
        for apart, at in _close_pairs(side, group, _rows_of(sketch)):
            a, b = np.nonzero(apart <= MOST_BITS_APART)
            a = a + at
            keep = (a < b) & (100 * np.minimum(sizes[a], sizes[b]) >= percent * np.maximum(sizes[a], sizes[b]))
            a, b = a[keep], b[keep]
            if len(a):
                shared = shared_counts(sets, a, b)
                linked = 100 * shared >= percent * (sizes[a] + sizes[b] - shared)
                a, b = a[linked], b[linked]
                _, once = np.unique(np.sort(np.stack([group[a], group[b]]), axis=0), axis=1, return_index=True)
                found.append((ids[a[once]], ids[b[once]]))
        return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, np.int64),) * 2

    return lambda batches: _runs(batches, compare)


def _tiles(rows: DataFrame, *payload: str, across: bool) -> DataFrame:
    """Rows of each bucket together; a bucket above ``TILE_ROWS`` rows is cut into parts, differently for each band value.

    With ``across``, each two parts are a tile of their own as well.
    """
    tiles = F.ceil(F.col("rows") / TILE_ROWS).cast("int")
    rows = rows.withColumn("side", F.pmod(F.xxhash64("id", "key"), tiles).cast("int"))
    others = F.explode(F.sequence(F.lit(0), tiles - 1)) if across else F.col("side")
    rows = rows.withColumn("other", others).select(
        "key",
        F.least("side", "other").cast("long").alias("low"),
        F.greatest("side", "other").cast("long").alias("high"),
        "id",
        # Texts of one side aren't compared; within a part each text is a side of its own.
        F.when(F.col("side") == F.col("other"), -1 - F.col("id")).otherwise(F.col("side")).alias("side"),
        *payload,
    )
    return rows.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high", "id")


def _shingle_sets(texts: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """The full shingle sets of these texts.

    Few ids are sent to the texts; more than ``SENT_IDS`` are joined by a shuffle.
    """
    ids = written(ids.distinct(), "ids")
    if ids.count() <= SENT_IDS:
        ids = F.broadcast(ids)
    return written(texts.join(ids, "id", "left_semi").mapInArrow(_set_reader(words), "id long, shingles array<long>"), "shingles")


def _likely_links(buckets: DataFrame, sketches: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) among the likeliest pairs, confirmed on full shingle sets."""
    rows = buckets.join(sketches, "id").withColumn("component", F.col("id"))
    # A large bucket's parts needn't meet here: other bands cut it differently, and the missing links are sought later.
    likely = _tiles(rows, "component", "sketch", "bands", across=False).mapInArrow(_likely, "a long, b long")
    pairs = written(likely.distinct(), "pairs")
    sets = _shingle_sets(texts, pairs.select(F.explode(F.array("a", "b")).alias("id")), words)
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b"
    )
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b")


def _missing_links(
    buckets: DataFrame, sketches: DataFrame, labels: DataFrame, texts: DataFrame, words: int, percent: int
) -> DataFrame:
    """Links between the components that meet in a larger bucket, where the likeliest pairs aren't all pairs.

    Here all pairs across components are tried, but inside the tasks: their
    number can grow with the square of a bucket, that of the links found can't.
    A very large bucket is first split by further samples, which leaves apart
    most texts that only share a passage, at ``SPLITS`` rows for each text.
    """
    rows = buckets.where(F.col("rows") > SMALL_BUCKET).join(labels.withColumnRenamed("node", "id"), "id", "left")
    rows = rows.withColumn("component", F.coalesce("component", "id"))
    rows = written(_mixed(rows), "mixed")
    large = F.col("rows") > SPLITS * TILE_ROWS
    split = rows.where(large).join(sketches.select("id", "splits"), "id").select(
        "id", "component", F.explode(F.transform("splits", lambda x, i: F.xxhash64("key", x, i))).alias("key")
    )
    rows = written(rows.where(~large).unionByName(_mixed(split)), "split")
    sets = _shingle_sets(texts, rows.select("id"), words)
    rows = rows.join(sketches.select("id", "sketch"), "id").join(sets, "id")
    return _tiles(rows, "component", "sketch", "shingles", across=True).mapInArrow(_linker(percent), "a long, b long").distinct()


def _mixed(rows: DataFrame) -> DataFrame:
    """The rows of buckets with several components, with the bucket's number of rows."""
    buckets = rows.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("rows"))
    return rows.select("id", "key", "component").join(buckets.where("x != y").select("key", "rows"), "key")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents whose word shingles are alike.

    ``docs`` has doc_id long and text string; other columns are ignored.  The
    result has a row for each input row: doc_id, n_shingles (size of its set of
    distinct shingles), component_id (the smallest doc_id that it is linked
    with, over any number of links, itself included) and kept (doc_id equals
    component_id).

    Null texts and texts without words have no shingles and link with nothing.
    A text with fewer words than a shingle is one shingle.  Repeated rows share
    their result; different texts under one doc_id are versions of one document
    and can join its component.  A row without doc_id takes part only through
    equal texts; where there is none, it is kept with a null component_id.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    schema = "id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch array<long>, splits array<long>"
    rows = written(texts.mapInArrow(_sketcher(words), schema), "sketches")
    same = ["set_a", "set_b", "n_shingles"]
    sets = written(rows.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("node")), "sets")

    nodes = sets.where("node is not null").select(F.col("node").alias("id"), *same)
    sketches = rows.select("id", *same, "sketch", "bands", "splits").dropDuplicates(["id", *same])
    sketches = written(sketches.join(nodes, ["id", *same], "left_semi").select("id", "sketch", "bands", "splits"), "nodes")
    keys = sketches.select("id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("rows")).where("rows > 1")
    buckets = written(keys.join(shared, "key"), "buckets")

    near = written(_likely_links(buckets, sketches, texts, words, percent), "near")
    labels = written(components(near), "components")
    more = written(_missing_links(buckets, sketches, labels, texts, words, percent), "more")
    if not more.isEmpty():
        labels = written(components(near.unionByName(more)), "components")

    found = sets.join(labels, "node", "left").select(*same, F.coalesce("component", "node").alias("component_id"))
    out = rows.select("id", *same).join(found, same, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return out.select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component, all columns unchanged.

    Documents without words and without doc_id stay; rows that share a doc_id stay or go together.
    """
    dropped = near_duplicates(docs, words, percent).where("not kept").select(F.col("doc_id").alias("dropped")).distinct()
    packed = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"))
    return packed.join(dropped, F.col("id") == F.col("dropped"), "left_anti").select("row.*")
