"""Near-duplicate posts by word-set Jaccard similarity, with MinHash LSH.

Posts with identical word sets are grouped first, so repeated texts never
enter the candidate search; each distinct set gets a MinHash signature,
computed with NumPy inside a vectorised pandas UDF (one matrix operation per
set), signatures are cut into bands, and sets sharing a band bucket meet.  Each
set also has a sketch, in which every word flips one of 128 bits: two sketches
never differ in more bits than the sets do in words, so most sets that are too
different part where they meet and are never written.  Every candidate left is
verified with the exact Jaccard similarity, so no reported pair is below the
threshold; the banding (``bands`` x ``rows``) fixes the chance of missing a
similar pair.  With 20 bands of 5 rows a pair at similarity 0.8 is missed with
probability about 0.0004.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glint.functions.text import is_blank, word_tokens
from glint.session import ship_package

_PRIME = 2147483647  # 2^31 - 1
_SKETCH_BITS = 128
# Posts with one word set are paired in groups of about so many.
GROUP = 1000


def _coefficients(n: int, seed: int) -> list[tuple[int, int]]:
    rng = np.random.RandomState(seed)
    a = rng.randint(1, _PRIME - 1, size=n)
    b = rng.randint(0, _PRIME - 1, size=n)
    return [(int(x), int(y)) for x, y in zip(a, b)]


def _signature_udf(coefficients: list[tuple[int, int]], bands: int, rows: int):
    """pandas UDF: hashed words -> one bucket key per band of the MinHash signature, and the sketch."""
    a = np.array([c[0] for c in coefficients], dtype=np.int64)[:, None]
    b = np.array([c[1] for c in coefficients], dtype=np.int64)[:, None]
    mix = np.array([np.uint64(0x9E3779B97F4A7C15) ** np.uint64(j + 1) for j in range(rows)], dtype=np.uint64)

    @F.pandas_udf("keys array<long>, sketch array<long>")
    def signature(hashes: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in hashes:
            buckets, sketches = [], []
            for h in batch:
                h = np.asarray(h, dtype=np.int64)
                sig = ((a * h[None, :] + b) % _PRIME).min(axis=1).astype(np.uint64)
                keys = (sig.reshape(bands, rows) * mix[None, :]).sum(axis=1, dtype=np.uint64)
                buckets.append((keys + np.arange(bands, dtype=np.uint64)).view(np.int64))
                odd = np.bincount(h % _SKETCH_BITS, minlength=_SKETCH_BITS) % 2
                sketches.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
            yield pd.DataFrame({"keys": buckets, "sketch": sketches})

    return signature


def word_sets(posts: DataFrame, text_col: str = "tweet") -> DataFrame:
    """Distinct non-blank posts with their sorted word set, which is empty for a post of emoji only."""
    return (
        posts.filter(~is_blank(F.col(text_col)))
        .select("text_id", F.array_sort(F.array_distinct(word_tokens(F.col(text_col)))).alias("words"))
        .dropDuplicates(["text_id"])
    )


def near_duplicate_pairs(
    posts: DataFrame,
    threshold: float = 0.7,
    bands: int = 20,
    rows: int = 5,
    seed: int = 7,
    text_col: str = "tweet",
) -> DataFrame:
    """Pairs (text_id_a < text_id_b) whose word-set Jaccard similarity is at least ``threshold``."""
    spark = posts.sparkSession
    ship_package(spark)
    # Words hold letters and digits only, so a set's words joined by spaces stand for it.
    sets = word_sets(posts, text_col).select("text_id", F.array_join("words", " ").alias("words"))
    sets = sets.withColumn("digest", F.unhex(F.sha2("words", 256)))
    # Each distinct word set is named by its smallest post id.
    named = sets.groupBy("digest").agg(F.min("text_id").alias("set_id"), F.first("words").alias("words"), F.count("*").alias("posts"))
    named = named.withColumn("groups", F.ceil(F.col("posts") / GROUP)).checkpoint()
    similar = _similar_sets(named.filter(F.col("words") != ""), threshold, bands, rows, seed).checkpoint()

    group = F.pmod(F.xxhash64("text_id"), F.col("groups")).alias("group")
    members = sets.select("digest", "text_id").join(named.select("digest", "set_id", "groups"), "digest").select("set_id", group, "text_id")
    members = members.groupBy("set_id", "group").agg(F.collect_list("text_id").alias("ids")).checkpoint()
    # Posts sharing one word set are similar at 1.0.
    same = named.filter(F.col("posts") > 1).select(F.col("set_id").alias("few"), F.col("set_id").alias("many"), "groups", F.lit(1.0).alias("similarity"))
    # The posts of the set with fewer go to each group of the other, and pairs of posts are made there: they are never shuffled.
    pairs = similar.unionByName(same).join(members.select(F.col("set_id").alias("few"), F.col("ids").alias("xs")), "few")
    pairs = pairs.select("many", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("group"), "few", "xs", "similarity")
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    held = members.select(F.col("set_id").alias("many"), "group", F.col("ids").alias("ys"))
    pairs = pairs.repartition(tasks, "many", "group").join(held, ["many", "group"])
    pairs = pairs.select("few", "many", F.explode("xs").alias("x"), "ys", "similarity").select("few", "many", "x", F.explode("ys").alias("y"), "similarity")
    return pairs.filter((F.col("few") != F.col("many")) | (F.col("x") < F.col("y"))).select(
        F.least("x", "y").alias("text_id_a"), F.greatest("x", "y").alias("text_id_b"), "similarity"
    )


def _similar_sets(named: DataFrame, threshold: float, bands: int, rows: int, seed: int) -> DataFrame:
    """Pairs of similar word sets: few and many (the set with more posts), its groups, and their similarity."""
    signature = _signature_udf(_coefficients(bands * rows, seed), bands, rows)
    words = F.split("words", " ")
    hashed = F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(_PRIME)))
    signed = named.select("set_id", F.size(words).alias("n"), signature(hashed).alias("s")).checkpoint()
    banded = signed.select("set_id", "n", *(F.col("s.sketch")[i].alias(f"s{i}") for i in range(2)), F.posexplode("s.keys").alias("band", "bucket"))
    a = banded.select("band", "bucket", *(F.col(c).alias(f"{c}_a") for c in ("set_id", "n", "s0", "s1")))
    b = banded.select("band", "bucket", *(F.col(c).alias(f"{c}_b") for c in ("set_id", "n", "s0", "s1")))
    # A pair at similarity >= t has size ratio >= t, and differs in at most (1 - t) / (1 + t) of both sizes.
    alike = F.least("n_a", "n_b") >= F.lit(threshold) * F.greatest("n_a", "n_b")
    apart = sum(F.bit_count(F.col(f"s{i}_a").bitwiseXOR(F.col(f"s{i}_b"))) for i in range(2))
    near = apart <= F.lit((1 - threshold) / (1 + threshold)) * (F.col("n_a") + F.col("n_b")) + F.lit(1e-6)
    candidates = a.join(b, ["band", "bucket"]).filter((F.col("set_id_a") < F.col("set_id_b")) & alike & near)
    candidates = candidates.select("set_id_a", "set_id_b").distinct()
    for side in "ab":
        columns = (F.col(c).alias(f"{c}_{side}") for c in ("set_id", "words", "posts", "groups"))
        candidates = candidates.join(named.select(*columns), f"set_id_{side}")
    wa, wb = F.split("words_a", " "), F.split("words_b", " ")
    similar = candidates.withColumn("similarity", F.size(F.array_intersect(wa, wb)) / F.size(F.array_union(wa, wb)))
    more = F.col("posts_a") > F.col("posts_b")
    return similar.filter(F.col("similarity") >= F.lit(threshold)).select(
        F.when(more, F.col("set_id_b")).otherwise(F.col("set_id_a")).alias("few"),
        F.when(more, F.col("set_id_a")).otherwise(F.col("set_id_b")).alias("many"),
        F.when(more, F.col("groups_a")).otherwise(F.col("groups_b")).alias("groups"),
        "similarity",
    )
