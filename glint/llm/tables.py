"""Steps that several operators share: written intermediates, running totals and graph components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glint.session import new_run_dir

ROWS_PER_BUCKET = 20_000


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    The result no longer depends on the executors that made it, and every later
    use reads the same rows.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_bucket(hashed: Column, rows: int) -> Column:
    """Cut a 64-bit hash into ordered buckets of about ``ROWS_PER_BUCKET`` of ``rows`` rows."""
    buckets = max(1, -(-rows // ROWS_PER_BUCKET))
    return F.floor((F.shiftrightunsigned(hashed, 33).cast("double")) / 2.0**31 * buckets).cast("long")


def running_total(rows: DataFrame, value: Column, within: list[str], bucket: str, order: list, out: str) -> DataFrame:
    """Add ``out``: the total of ``value`` over the rows that come before each row.

    Rows are ordered by ``bucket`` and then ``order`` inside each ``within`` key.
    A key may hold any share of the rows: only one bucket of it is sorted in a
    task, and the buckets' own totals give the rest.  ``within`` and ``bucket``
    hold no nulls.
    """
    rows = rows.withColumn("_value", value)
    before = Window.partitionBy(*within) if within else Window.partitionBy()
    before = before.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*within, bucket).agg(F.sum("_value").alias("_total"))
    totals = totals.withColumn("_before", F.coalesce(F.sum("_total").over(before), F.lit(0))).drop("_total")
    inside = Window.partitionBy(*within, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(totals, [*within, bucket])
        .withColumn(out, F.col("_before") + F.coalesce(F.sum("_value").over(inside), F.lit(0)))
        .drop("_before", "_value")
    )


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the edges (a long, b long): rows (node, component).

    The component is its smallest node.  Alternating large-star and small-star
    steps (Kiveris et al., 2014) shrink every component to a star; each step is
    written, so the loop keeps no lineage.
    """
    def star(links: DataFrame, larger: bool) -> DataFrame:
        """Tie each node's neighbours (the larger ones, or the smaller ones and itself) to the least of them."""
        if larger:
            sides = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        else:
            sides = links
        least = sides.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        tied = sides.join(least, "a")
        if larger:
            tied = tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            tied = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
                least.select("a", F.col("least").alias("b"))
            )
        return tied.where("a > b").distinct()

    def mark(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = written(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = mark(links)
    while before[0]:
        links = written(star(star(links, True), False), "links")
        after = mark(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
