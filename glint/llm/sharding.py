"""Shards of near-equal bytes that keep linked documents together.

Balanced label propagation (Ugander and Backstrom, 2013): every document starts
in a shard by hash.  In each round, documents with linked neighbours ask to move
to the shard where most of these are, and as many move as the shard has room
for.  Documents without links, and those beyond a shard's room, then fill the
shards up, large ones first, so that sizes end nearly equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glint.llm.tables import hash_bucket, running_total, written

# The share of a shard that linked documents may hold; the rest evens out the sizes.
LINKED_SHARE = 0.8
# Documents are dealt out in classes of falling size: above the 90th, 60th and 25th percentile, and the rest.
CLASS_CUTS = (0.9, 0.6, 0.25)


def _loads(rows: DataFrame, shard: str, shards: int) -> list[int]:
    """Bytes in each shard."""
    found = dict(rows.groupBy(shard).agg(F.sum("size")).collect())
    return [int(found.get(i) or 0) for i in range(shards)]


def _choice(values: list[float], shard: Column) -> Column:
    return F.element_at(F.array(*(F.lit(float(v)) for v in values)), shard + 1)


def _propagate(linked: DataFrame, room: float, shards: int, rounds: int) -> DataFrame:
    """Move linked documents towards the shards of their group while these have room."""
    linked = written(linked.withColumn("shard", F.pmod(F.xxhash64("doc_id", "group"), F.lit(shards)).cast("int")), "labels")
    for turn in range(rounds):
        held = linked.groupBy("group", "shard").agg(F.count("*").alias("n"))
        wish = held.groupBy("group").agg(F.max_by("shard", F.struct("n", F.xxhash64("group", "shard"))).alias("wish"))
        asked = written(linked.join(wish, "group"), "wishes")
        demand = _loads(asked.where("wish != shard"), "wish", shards)
        if not any(demand):
            break
        free = [max(0.0, room - x) for x in _loads(asked, "shard", shards)]
        share = _choice([min(1.0, f / d) if d else 0.0 for f, d in zip(free, demand)], F.col("wish"))
        lot = F.shiftrightunsigned(F.xxhash64("doc_id", "group", F.lit(turn)), 11) / F.lit(2.0**53)
        linked = written(asked.withColumn("shard", F.when(lot < share, F.col("wish")).otherwise(F.col("shard"))).drop("wish"), "labels")
    return linked


def _fill(loads: list[int], amount: int) -> list[int]:
    """Where each shard's part of ``amount`` bytes ends when they level the shards as far as they go."""
    order = sorted(loads)
    for n in range(len(order), 0, -1):  # the n least loaded shards get a part
        level = (sum(order[:n]) + amount) / n
        if level >= order[n - 1]:
            break
    ends, total = [], 0.0
    for load in loads:
        total += max(0.0, level - load)
        ends.append(total)
    return ends


def shard_documents(docs: DataFrame, shards: int = 16, rounds: int = 4) -> DataFrame:
    """Put documents into ``shards`` shards of near-equal size; equal texts are linked.

    ``docs`` has doc_id long and text string; other columns are ignored.  A
    document's size is its text's bytes in UTF-8 plus one.  The result has a
    row for each input row: doc_id, size, text_crc32 (unsigned), shard and slot
    (its place in the shard, from 0 without gaps).

    A null text has no bytes and is linked with empty ones.  A group of copies
    larger than a shard's room is spread over several shards.  Repeated rows
    are documents of their own.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = written(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text, F.octet_length(text)).alias("group"),
        ),
        "sizes",
    )
    n, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    room = LINKED_SHARE * total / shards

    same = ["group", "text_crc32"]
    copies = rows.groupBy(*same).agg(F.count("*").alias("copies"))
    marked = written(rows.join(copies, same), "marked")
    linked = _propagate(marked.where("copies > 1").drop("copies"), room, shards, rounds)
    linked = linked.withColumn("bucket", hash_bucket(F.xxhash64("group"), n))
    linked = written(running_total(linked, F.col("size"), ["shard"], "bucket", ["group", "doc_id"], "start"), "placed")
    stays = F.col("start") + F.col("size") <= room
    settled, released = linked.where(stays), linked.where(~stays)

    columns = ["doc_id", "size", "text_crc32"]
    free = marked.where("copies = 1").select(columns).unionByName(released.select(columns))
    cuts = free.agg(F.percentile_approx("size", list(CLASS_CUTS), 10_000)).first()[0] or []
    kind = sum(((F.col("size") <= c).cast("int") for c in cuts), F.lit(0))
    free = free.withColumn("kind", kind).withColumn("bucket", hash_bucket(F.xxhash64("doc_id", "size"), n))
    free = written(running_total(free, F.col("size"), ["kind"], "bucket", ["doc_id", "text_crc32"], "start"), "free")

    loads = _loads(settled, "shard", shards)
    parts = settled.select(*columns, "shard")
    amounts = dict(free.groupBy("kind").agg(F.sum("size")).collect())
    for k in sorted(amounts):
        ends = _fill(loads, amounts[k])
        middle = F.col("start") + F.col("size") / 2
        shard = sum(((middle >= F.lit(end)).cast("int") for end in ends[:-1]), F.lit(0))
        dealt = free.where(F.col("kind") == k).select(*columns, shard.alias("shard"))
        loads = [a + b for a, b in zip(loads, _loads(dealt, "shard", shards))]
        parts = parts.unionByName(dealt)

    parts = written(parts.withColumn("bucket", hash_bucket(F.xxhash64("doc_id"), n)), "shards")
    out = running_total(parts, F.lit(1).cast("long"), ["shard"], "bucket", ["doc_id", "text_crc32"], "slot")
    return out.select(*columns, "shard", "slot")
