"""Uploads that show the same picture, whatever their size and file format.

An image is described by the mean colours of 16 x 16 cells, 768 values, and the
distance of two images is the mean difference of these.  Two steps find each
image's nearest other one without comparing all pairs:

* Images close to one representative of their place in colour space are done
  with it as their lookalike, round after round.  A crowd of plain pictures comes
  down to a few representatives this way.
* What is left meets the representatives where they fall into the same box of one
  of several tables.  A table's boxes are cut, at random places, along some of the
  mean colours of 4 x 4 larger cells, so two images at distance d share one with a
  probability of about (1 - d / ``BOX``) ** ``SIDES`` whatever they show: 99 % of pairs
  at distance 8 meet in some table, and unlike ones hardly ever do.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glint.functions import image_bytes as IB
from glint.operators.models import CELLS
from glint.session import shared_dir, ship_package, spread

# An image within this distance of a representative needs no closer look.
SAME = 1.0
# Rounds of representatives end when one settles less than this share of what is left.
LEAST_SETTLED = 0.02
FEATURES = 5
# Mean colours of larger cells: so many values.  Tables of boxes with so many sides, each as long as BOX.
POOLED = 48
TABLES, SIDES, BOX = 20, 14, 80.0


def _feature_weights() -> np.ndarray:
    """Weights of at most 1 for each value: brightness, two colour contrasts, top against bottom, left against right."""
    weights = np.ones((FEATURES, CELLS, CELLS, 3))
    weights[1] = [1, 0, -1]
    weights[2] = [-0.5, 1, -0.5]
    weights[3, CELLS // 2 :] = -1
    weights[4, :, CELLS // 2 :] = -1
    return weights.reshape(FEATURES, -1) / weights[0].size


def _values(cells: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(cells), "<f4").reshape(len(cells), CELLS * CELLS * 3).astype(np.float64)


def _boxes(pooled: np.ndarray) -> np.ndarray:
    """The number of each image's box in every table."""
    draw = np.random.RandomState(11)
    found = np.empty((len(pooled), TABLES), np.int64)
    for table in range(TABLES):
        sides, start = draw.choice(POOLED, SIDES, replace=False), draw.uniform(0, BOX, SIDES)
        steps = np.floor((pooled[:, sides] + start) / BOX).astype(np.int64)
        found[:, table] = steps @ (int(255 / BOX + 2) ** np.arange(SIDES))
    return found


_OUTLINE = T.StructType(
    [
        T.StructField("features", T.ArrayType(T.DoubleType())),
        T.StructField("pooled", T.BinaryType()),
        T.StructField("boxes", T.ArrayType(T.LongType())),
    ]
)


@F.pandas_udf(_OUTLINE)
def _outline(cells: pd.Series) -> pd.DataFrame:
    """The features of places, the mean colours of 4 x 4 larger cells rounded to bytes, and the boxes."""
    values = _values(cells)
    pooled = values.reshape(-1, 4, CELLS // 4, 4, CELLS // 4, 3).mean(axis=(2, 4)).reshape(len(values), POOLED)
    rounded = [row.tobytes() for row in np.rint(pooled).astype(np.uint8)]
    return pd.DataFrame({"features": list(values @ _feature_weights().T), "pooled": rounded, "boxes": list(_boxes(pooled))})


@F.pandas_udf(T.DoubleType())
def _least_distance(a: pd.Series, b: pd.Series) -> pd.Series:
    """What the distance of two images is at least, from their rounded larger cells."""
    x, y = (np.frombuffer(b"".join(s), np.uint8).reshape(len(s), POOLED).astype(np.int16) for s in (a, b))
    return pd.Series(np.abs(x - y).mean(axis=1) - 1.0 if len(a) else [], dtype="float64")


@F.pandas_udf(T.DoubleType())
def _distance(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series(np.abs(_values(a) - _values(b)).mean(axis=1) if len(a) else [], dtype="float64")


def describe_images(spark: SparkSession, images: DataFrame) -> DataFrame:
    """key, digest of the bytes, cells, features, pooled colours and boxes of each complete JPEG or PNG (key, content)."""
    right = F.coalesce(IB.sniff_format(F.col("content")).isin("JPEG", "PNG"), F.lit(False))
    cells = F.when(right, IB.cells(spark, F.col("content"), CELLS, CELLS)).alias("cells")
    seen = spread(images).select("key", F.md5("content").alias("digest"), cells).where("cells is not null")
    return seen.withColumn("outline", _outline("cells")).select("key", "digest", "cells", "outline.*")


def _settle(rows: DataFrame, place: Column, most: float) -> tuple[DataFrame, DataFrame]:
    """Match the images of each place with its first one: (key, lookalike, distance) of both sides, and the matched images' keys."""
    rows = rows.select("key", "cells", place.alias("place"))
    first = rows.groupBy("place").agg(F.min(F.struct("key", "cells")).alias("first"), F.count("*").alias("n")).where("n > 1")
    pairs = rows.join(first, "place").where("key != first.key")
    near = pairs.select("key", F.col("first.key").alias("lookalike"), _distance("cells", "first.cells").alias("distance"))
    near = near.where(F.col("distance") <= most).checkpoint()
    back = near.groupBy("lookalike").agg(F.min(F.struct("distance", "key")).alias("best"))
    back = back.select(F.col("lookalike").alias("key"), F.col("best.key").alias("lookalike"), "best.distance")
    return near.unionByName(back), near.select("key")


def _measured(pairs: DataFrame, images: DataFrame) -> DataFrame:
    """``pairs`` of (id, other) with their exact distance."""
    cells = images.select("id", "cells")
    both = pairs.join(cells, "id").join(cells.select(F.col("id").alias("other"), F.col("cells").alias("other_cells")), "other")
    return both.select(*pairs.columns, _distance("cells", "other_cells").alias("distance"))


def _nearest(lonely: DataFrame, others: DataFrame, images: DataFrame, reach: float) -> DataFrame:
    """The nearest of ``others`` for each image that has one within ``reach``: key, lookalike, distance.

    Of the images met, the most promising one is measured first, and then only
    those that can be nearer by more than ``SAME``.
    """
    asked = lonely.select("id", "pooled", F.posexplode("boxes").alias("table", "box"))
    held = others.select(F.col("id").alias("other"), F.col("pooled").alias("other_pooled"), F.posexplode("boxes").alias("table", "box"))
    met = asked.join(held, ["table", "box"]).where("id != other")
    met = met.select("id", "other", _least_distance("pooled", "other_pooled").alias("least")).where(F.col("least") <= reach)
    met = met.distinct().checkpoint()
    first = met.groupBy("id").agg(F.min(F.struct("least", "other")).alias("first")).select("id", "first.other")
    first = _measured(first, images).checkpoint()
    rest = met.join(first.select("id", F.col("other").alias("measured"), F.col("distance").alias("known")), "id")
    rest = rest.where((F.col("other") != F.col("measured")) & (F.col("least") < F.least(F.col("known") - SAME, F.lit(reach))))
    near = first.unionByName(_measured(rest.select("id", "other"), images)).where(F.col("distance") <= reach)
    best = near.groupBy("id").agg(F.min(F.struct("distance", "other")).alias("best")).select("id", "best.*")
    names = images.select("id", "key")
    best = best.join(names, "id").join(names.select(F.col("id").alias("other"), F.col("key").alias("lookalike")), "other")
    return best.select("key", "lookalike", "distance")


def lookalike_images(spark: SparkSession, images: DataFrame, max_distance: float = 10.0) -> DataFrame:
    """For each image with another one within ``max_distance``: key, lookalike (the other's key) and their distance.

    ``images`` has a unique key and content, as read from a table; files that aren't complete JPEG
    or PNG images are left out.  The distance is exact for the two images
    named, and at most ``SAME`` above that of the very nearest.  Equal bytes have
    distance 0.  An image whose nearest one is within the last ``SAME`` below
    ``max_distance`` can be missed, and so can about one in a hundred of those that
    have a single other image near them, at distance 8.
    """
    ship_package(spark)
    shared_dir(spark)
    described = describe_images(spark, images).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    left = described
    found, settled = _settle(left, F.col("digest"), 0.0)
    found, anchors = [found], []
    left = left.join(settled, "key", "left_anti")
    turn, waiting = 0, left.count()
    while waiting:
        # Each round lays the grid of places elsewhere, so that neighbours cut apart in one meet in another.
        place = F.xxhash64(*(F.floor(F.col("features")[i] / (2 * SAME) + turn * 0.382 * (i + 1)) for i in range(FEATURES)))
        rows, settled = _settle(left, place, min(SAME, max_distance))
        count = settled.count()
        if count:
            found.append(rows)
            used = rows.select("key").join(settled, "key", "left_anti")
            anchors.append(left.join(used, "key", "left_semi"))
            left = left.join(rows.select("key"), "key", "left_anti").checkpoint()
        if count <= LEAST_SETTLED * waiting:
            break
        turn, waiting = turn + 1, waiting - count

    others = reduce(DataFrame.unionByName, anchors, left)
    lonely = left.join(found[0].select("key"), "key", "left_anti")
    found.append(_nearest(lonely, others, described, max_distance))
    every = reduce(DataFrame.unionByName, found)
    best = every.groupBy("key").agg(F.min(F.struct("distance", "lookalike")).alias("best"))
    return best.select("key", "best.lookalike", "best.distance")
