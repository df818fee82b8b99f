"""Words that posts use more often than before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glint.functions.text import letter_tokens
from glint.functions.timefmt import utc_date


def trending_words(texts: DataFrame, k: int = 10, days_before: int = 7) -> DataFrame:
    """Per UTC day, the ``k`` words whose share of posts rose most over the ``days_before`` days before.

    ``score`` is the two-proportion z statistic of the day's share against the
    earlier share; only rises count, ties go by word.  A day without earlier
    posts gives no rows.  Counting comes first, so the windows see one row per
    word and day, and Spark cuts each day to ``k`` words per task before they meet.
    """
    posts = (
        texts.filter(F.col("tweet").isNotNull())
        .select("text_id", utc_date(F.col("posted_at")).alias("day"), F.array_distinct(letter_tokens(F.col("tweet"))).alias("words"))
        .dropDuplicates(["text_id"])
    )
    number = F.unix_date("day")
    earlier = Window.partitionBy("word").orderBy(number).rangeBetween(-days_before, -1)
    words = (
        posts.select("day", F.explode("words").alias("word"))
        .groupBy("day", "word")
        .agg(F.count(F.lit(1)).alias("posts"))
        .withColumn("posts_before", F.coalesce(F.sum("posts").over(earlier), F.lit(0)))
    )
    total = (
        texts.filter(F.col("tweet").isNotNull())
        .select("text_id", utc_date(F.col("posted_at")).alias("day"))
        .dropDuplicates(["text_id"])
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    following = F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", days_before)))
    before = total.select(following.alias("day"), "n").groupBy("day").agg(F.sum("n").alias("m"))
    # One row per calendar date with posts: 3,653 rows for ten years.
    days = F.broadcast(total.join(before, "day"))
    n, m = F.col("n").cast("double"), F.col("m").cast("double")
    share = (F.col("posts") + F.col("posts_before")) / (n + m)
    rise = F.col("posts") / n - F.col("posts_before") / m
    score = F.when(F.col("posts") + F.col("posts_before") < n + m, rise / F.sqrt(share * (1 - share) * (1 / n + 1 / m)))
    best = Window.partitionBy("day").orderBy(F.desc("score"), "word")
    return (
        words.join(days, "day")
        .withColumn("score", score)
        .filter(F.col("score") > 0)
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("day", "rank", "word", "posts", "posts_before", "score")
    )
