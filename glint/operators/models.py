"""Model-backed operators: a trainable sentiment classifier, and image and text models supplied as ONNX files.

Sentiment: an MLlib pipeline (regex tokens -> hashed term counts -> IDF ->
multinomial logistic regression) trained on the human majority labels.

:class:`OnnxModel` holds the bytes of one trained model with its outputs and
vocabulary.  It is sent to the executors once and loaded once per task.
:func:`image_answers` gives it the colours of an image's cells, worked out in
the executor JVM; :func:`text_scores` gives it the counts of its words in a post.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glint.functions import image_bytes as IB
from glint.functions.text import WORD_RUN, is_blank, letter_tokens
from glint.operators.sentiment import CLASSES, top_class
from glint.session import ship_package, spread

LABEL_INDEX = {c: i for i, c in enumerate(CLASSES)}


def sentiment_pipeline(num_features: int = 1 << 16, reg_param: float = 0.0, max_iter: int = 40):
    """Unfitted pipeline: text ``tweet`` and label index ``label_index`` -> ``probability``."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer

    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="tweet", outputCol="_tokens", pattern=WORD_RUN, gaps=False, toLowercase=True),
            HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features),
            IDF(inputCol="_tf", outputCol="_features"),
            LogisticRegression(
                featuresCol="_features",
                labelCol="label_index",
                family="multinomial",
                regParam=reg_param,
                maxIter=max_iter,
            ),
        ]
    )


def label_index_column(label: str = "label"):
    """Class name -> index, tagged as a nominal attribute with all four classes."""
    expr = F.when(F.lit(False), F.lit(None))
    for name, i in LABEL_INDEX.items():
        expr = expr.when(F.col(label) == name, F.lit(float(i)))
    meta = {"ml_attr": {"type": "nominal", "name": "label_index", "vals": list(CLASSES)}}
    return expr.otherwise(F.lit(None)).cast("double").alias("label_index", metadata=meta)


def train_sentiment_classifier(training: DataFrame, **params):
    """Fit the pipeline on rows (tweet, label) with label one of the four classes."""
    data = training.filter(~is_blank(F.col("tweet"))).select("tweet", label_index_column("label")).checkpoint()
    return sentiment_pipeline(**params).fit(data)


def predict_sentiment(model, posts: DataFrame) -> DataFrame:
    """Class probabilities for each (text_id, tweet) row: predicted, p_positive .. p_mixed."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(posts.select("text_id", "tweet")).select(
        "text_id", vector_to_array("probability").alias("_p")
    )
    probs = [F.coalesce(F.get(F.col("_p"), i), F.lit(0.0)).alias(f"p_{c.lower()}") for c, i in LABEL_INDEX.items()]
    out = scored.select("text_id", *probs)
    cols = [F.col(f"p_{c.lower()}") for c in CLASSES]
    best = F.greatest(*cols)
    predicted = F.when(F.lit(False), F.lit(None))
    for c, col in zip(CLASSES, cols):
        predicted = predicted.when(col == best, F.lit(c))
    return out.select("text_id", predicted.alias("predicted"), *[f"p_{c.lower()}" for c in CLASSES])


@dataclass(frozen=True)
class OnnxModel:
    """A trained model: one float input, one score per output, any batch size."""

    content: bytes
    outputs: list[str]
    vocabulary: list[str]

    def load(self):
        """A function from a batch of inputs to an array of scores, one row per input."""
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = options.inter_op_num_threads = 1  # tasks already use every core
        session = onnxruntime.InferenceSession(self.content, options)
        name = session.get_inputs()[0].name
        return lambda batch: session.run(None, {name: batch.astype(np.float32)})[0].astype(np.float64)


def load_model(files: DataFrame, name: str, most_bytes: int = 1 << 30) -> OnnxModel:
    """The model called ``name`` in a table of (model, content, outputs, vocabulary).

    Every task holds the whole model, so one above ``most_bytes`` is refused before it is read.
    """
    named = files.where(F.col("model") == name)
    size = named.select(F.octet_length("content")).first()
    if size is None:
        raise ValueError(f"no model named {name}")
    if size[0] > most_bytes:
        raise ValueError(f"model {name} has {size[0]} bytes, more than {most_bytes}")
    row = named.first()
    return OnnxModel(bytes(row.content), list(row.outputs), list(row.vocabulary or []))


# An image model sees the mean colour of so many cells across and down.
CELLS = 16
# It is given so many images at a time, which bounds what its layers hold.
IMAGES_AT_ONCE = 256


def _confidences(score, cells: pd.Series) -> pd.Series:
    """An array of confidences for each image's packed cells, or null."""
    found = np.full(len(cells), None, dtype=object)
    known = np.flatnonzero(cells.notna())
    for start in range(0, len(known), IMAGES_AT_ONCE):
        some = known[start : start + IMAGES_AT_ONCE]
        pixels = np.frombuffer(b"".join(cells.iloc[some]), dtype="<f4").reshape(-1, CELLS, CELLS, 3)
        for place, row in zip(some, 100.0 * score(pixels)):
            found[place] = row
    return pd.Series(found)


def image_answers(
    spark: SparkSession, images: DataFrame, model: OnnxModel, *, gif: bool = False, spread_rows: bool = True
) -> DataFrame:
    """The model's answer to every image, in place of ``content``: all ``labels`` with confidence 0 to 100, or an ``error``.

    ``InvalidImageFormat`` means bytes that don't start as a JPEG or PNG (or
    GIF, if allowed), ``ImageDecodeError`` a file that is broken or incomplete.
    ``images`` is a table as read; nothing is shuffled but a small table's rows.
    For the result of a join, ``spread_rows`` has to be false.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def confidences(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score = shared.value.load()
        for cells in batches:
            yield _confidences(score, cells)

    accepted = ["JPEG", "PNG", "GIF"] if gif else ["JPEG", "PNG"]
    right = F.coalesce(IB.sniff_format(F.col("content")).isin(accepted), F.lit(False))
    rest = [c for c in images.columns if c != "content"]
    seen = (spread(images) if spread_rows else images).select(
        *rest, right.alias("_right"), F.when(right, IB.cells(spark, F.col("content"), CELLS, CELLS)).alias("_cells")
    )
    error = F.when(~F.col("_right"), "InvalidImageFormat").when(F.col("_cells").isNull(), "ImageDecodeError")
    # Python returns numbers only; the names join them in the JVM.
    names = F.array(*map(F.lit, model.outputs))
    named = F.transform(F.col("_scores"), lambda c, i: F.struct(F.get(names, i).alias("name"), c.alias("confidence")))
    scored = seen.select(*rest, confidences("_cells").alias("_scores"), error.alias("error"))
    return scored.select(*rest, named.alias("labels"), "error")


def text_scores(spark: SparkSession, posts: DataFrame, model: OnnxModel, text_col: str = "tweet") -> DataFrame:
    """``posts`` with the model's class as ``sentiment`` and its four unrounded scores.

    The model counts how often each word of its vocabulary occurs in the whole
    text; words are runs of letters in the lower-cased text.  Only known words
    leave the JVM.  Equal scores go in the order of ``CLASSES``.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        m, score = shared.value, shared.value.load()
        place = {w: i for i, w in enumerate(m.vocabulary)}
        order = [m.outputs.index(c) for c in CLASSES]
        for batch in batches:
            counts = np.zeros((len(batch), len(place)))
            for row, words in enumerate(batch):
                for word, n in Counter(words).items():
                    counts[row, place[word]] = n
            yield pd.Series(list(score(counts)[:, order]) if len(batch) else [], dtype=object)

    known = F.filter(letter_tokens(F.coalesce(F.col(text_col), F.lit(""))), lambda w: w.isin(model.vocabulary))
    names = [c.lower() for c in CLASSES]
    scored = posts.withColumn("_scores", scores(known))
    scored = scored.select(*posts.columns, *[F.col("_scores")[i].alias(n) for i, n in enumerate(names)])
    return scored.select(*posts.columns, top_class(*map(F.col, names)).alias("sentiment"), *names)
