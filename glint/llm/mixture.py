"""Mix sources to target weights, in blocks of equal length apportioned by Sainte-Laguë.

Every source has a target number of words.  The mix is a sequence of blocks;
each block goes to the source with the highest quotient target / (2 k + 1),
where k counts the blocks that the source has already.  This method is house
monotone, so cutting the sequence into shards gives each source a whole number
of blocks in each shard.  Within a source, documents lie end to end in a seeded
order, and the source's blocks are taken from the front, starting again when
all its documents are used.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glint.llm.tables import hash_bucket, running_total, written

WORD = r"[^\x20\x09-\x0D]+"
# Blocks in the smallest target, so that rounding moves no source by more than a hundredth.
LEAST_BLOCKS = 64


def _ranked_sources(rows: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Sources with their size and their weight: ``cycle`` over the sources by code point, null last."""
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    last = F.col("source").asc_nulls_last()
    sizes = written(sizes.repartitionByRange(last).withColumn("part", F.spark_partition_id()), "sources")
    ranked = running_total(sizes, F.lit(1).cast("long"), [], "part", [last], "rank").drop("part")
    weights = F.array(*(F.lit(float(w)) for w in cycle))
    return ranked.withColumn("weight", F.element_at(weights, (F.col("rank") % len(cycle) + 1).cast("int")))


def _with_targets(sources: DataFrame, share: float, most_repeats: float) -> DataFrame:
    """Share out ``share`` of all words by weight; no target is above ``most_repeats`` times its source."""
    most = most_repeats * F.col("source_size")
    total, weights = sources.agg(F.sum("source_size") * F.lit(share), F.sum("weight")).first() or (0, 1)
    each, before = (total or 0) / (weights or 1), None
    while each != before:  # every pass finds at least one more source at its limit
        over = F.lit(each) * F.col("weight") > most
        capped, free = sources.agg(F.sum(F.when(over, most)), F.sum(F.when(~over, F.col("weight")))).first()
        if not free:
            break
        before, each = each, max(each, (total - (capped or 0)) / free)
    return sources.withColumn("target", F.least(F.lit(float(each)) * F.col("weight"), most.cast("double")))


def _block_quotas(sources: DataFrame, block_words: int, shards: int) -> DataFrame:
    """Add ``block``, the words of a block, and ``ends``: how many blocks a source has up to the end of each shard.

    Blocks shrink until the smallest target holds ``LEAST_BLOCKS`` of them, or to one word.

    A house of m seats divides close to target * m / total.  Every source gets
    the seats it holds in a clearly smaller house at once; the few left go by
    highest quotient.
    """
    total, n, least = sources.agg(F.sum("target"), F.count("*"), F.min(F.when(F.col("target") > 0, F.col("target")))).first()
    block_words = max(1, min(block_words, int((least or 0) / LEAST_BLOCKS)))
    sources = sources.withColumn("block", F.lit(block_words).cast("long"))
    if not total:
        return sources.withColumn("ends", F.array_repeat(F.lit(0).cast("long"), shards))
    blocks = round(total / block_words)
    part = F.col("target") / F.lit(total)

    def seats(house):
        return F.floor(F.greatest(house, F.lit(0.0)) * part + 0.5)

    houses = sources.select(
        "rank", "target", F.posexplode(F.array(*(F.lit(blocks * (i + 1) // shards) for i in range(shards)))).alias("shard", "house")
    )
    houses = houses.withColumn("sure", seats(F.col("house") - n / 2 - 1)).withColumn("most", seats(F.col("house") + n / 2 + 1))
    left = houses.groupBy("shard").agg((F.first("house") - F.sum("sure")).alias("left"))
    extra = houses.where("most > sure").select("shard", "rank", "target", F.explode(F.expr("sequence(sure, most - 1)")).alias("k"))
    order = Window.partitionBy("shard").orderBy((F.col("target") / (2 * F.col("k") + 1)).desc(), "rank")
    extra = extra.withColumn("place", F.row_number().over(order)).join(left, "shard").where("place <= left")
    extra = extra.groupBy("shard", "rank").agg(F.count("*").alias("won"))
    ends = houses.join(extra, ["shard", "rank"], "left").withColumn("end", F.col("sure") + F.coalesce("won", F.lit(0)))
    ends = ends.groupBy("rank").agg(F.array_sort(F.collect_list("end")).alias("ends"))
    return sources.join(ends, "rank")


def mix_sources(
    docs: DataFrame,
    cycle: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most_repeats: float = 2.0,
    block_words: int = 64,
    shards: int = 16,
    seed: int = 7,
) -> DataFrame:
    """How many words of each document a weighted mix of its sources takes.

    ``docs`` has doc_id, text and source; other columns are ignored.  The mix
    holds ``share`` times the words of all documents.  Sources in code point
    order, null last, have the weights of ``cycle``, repeating.  A target above
    ``most_repeats`` times its source stops there and the excess is shared by
    weight.  The result has a row for each input row: doc_id, source, size
    (words), source_size, target (its source's), taken (words in the mix,
    repeats counted) and shards (those whose blocks hold words of it).  Blocks
    have ``block_words`` words at most, fewer where a source's target is small.

    Null texts and texts without words have size 0 and are never taken.  A null
    source is a source of its own.  Repeated rows count as documents of their
    own.  Equal input gives equal results, however it is partitioned.
    """
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    rows = written(docs.select("doc_id", F.col("source").cast("string").alias("source"), size.alias("size")), "sizes")
    sources = written(_ranked_sources(rows, cycle), "ranks")
    sources = written(_with_targets(sources, share, most_repeats), "targets")
    sources = written(_block_quotas(sources, block_words, shards), "quotas")

    placed = rows.alias("r").join(
        sources.select(F.col("source").alias("name"), "rank", "source_size", "target", "block", "ends"),
        F.col("source").eqNullSafe(F.col("name")),
    )
    place = F.xxhash64("doc_id", F.lit(seed))
    placed = placed.withColumn("place", place).withColumn("bucket", hash_bucket(F.col("place"), rows.count()))
    placed = running_total(placed, F.col("size"), ["rank"], "bucket", ["place", "doc_id", "size"], "start")

    whole = F.lit(most_repeats) * F.col("source_size")

    def words(blocks):
        return F.least(blocks * F.col("block"), whole.cast("long"))

    length = words(F.element_at("ends", -1))
    rest = F.greatest(F.lit(0), F.least(F.col("size"), F.pmod(length, F.col("source_size")) - F.col("start")))
    taken = F.when(F.col("source_size") > 0, F.floor(length / F.col("source_size")) * F.col("size") + rest).otherwise(0)
    begins = [F.col("start") + k * F.col("source_size") for k in range(int(-(-most_repeats // 1)))]

    def holds(shard):
        low = words(F.when(shard > 0, F.element_at("ends", F.greatest(shard, F.lit(1)))).otherwise(0))
        high = words(F.element_at("ends", shard + 1))
        hits = (F.greatest(begin, low) < F.least(begin + F.col("size"), high) for begin in begins)
        return reduce(operator.or_, hits)

    return placed.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        taken.cast("long").alias("taken"),
        F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), holds).alias("shards"),
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix: each as often as it is taken, a part counting as the whole, columns unchanged.

    Rows that share a doc_id appear equally often, as often as the one that is taken most.
    """
    taken = mix_sources(docs, **options).where("taken > 0")
    times = taken.groupBy(F.col("doc_id").alias("id")).agg(F.max(F.ceil(F.col("taken") / F.col("size"))).alias("times"))
    packed = docs.select(F.col("doc_id").alias("key"), F.struct("*").alias("row"))
    found = packed.join(times, F.col("key").eqNullSafe(F.col("id")))
    return found.select("row", F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))).select("row.*")
