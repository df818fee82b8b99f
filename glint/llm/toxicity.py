"""Toxicity by a weighted lexicon, matched in folded text.

Texts are folded first: lower case, homoglyphs and digits inside words turned
into the letters they stand for, everything else into spaces.  The lexicon holds
beginnings of words that are more frequent in toxic texts, weighted by how much.
Longer words that aren't toxic are its exceptions, and so are harmless phrases
of two or three words that a listed word occurs in.  One Aho-Corasick automaton
(Aho and Corasick, 1975) finds them all in one pass, and the sum of weights is
normalised by length.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glint.llm.pii import HOMOGLYPHS
from glint.llm.tables import written
from glint.session import ship_package

# Different labelled texts that the lexicon is learned from, at most.
TRAINING_TEXTS = 20_000
# Terms begin at a word's start and have 4 to 9 letters.
SHORTEST, LONGEST = 4, 9
# A term is at least this many times as frequent in toxic texts, an exception at most twice.
LEAST_RATIO, MOST_RATIO = 5.0, 2.0
# A term occurs in this share of the toxic texts, and in two at least.
LEAST_SHARE = 0.01
# Length counts by this power: long texts need more hits, but not in proportion.
LENGTH_POWER = 0.7

_LETTERS_FOR = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}


class _Fold(dict):
    """For ``str.translate``: a character's folded form, worked out once."""

    def __missing__(self, code: int) -> str:
        char = HOMOGLYPHS.get(chr(code), chr(code)).lower()
        char = _LETTERS_FOR.get(char, char)
        self[code] = char if char.isalpha() else "" if code in (0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF) else " "
        return self[code]


_FOLD = _Fold()


def fold(text: str | None) -> str:
    """Words in plain lower-case letters, each after a single space."""
    words = (text or "").translate(_FOLD).split()
    return " " + " ".join(words) if words else ""


@dataclass
class Lexicon:
    """Weights of word beginnings (0: an exception), phrases whose words don't count, and the curve from sum to probability."""

    weights: dict[str, float]
    slope: float = 4.0
    middle: float = 0.5
    phrases: frozenset[str] = frozenset()

    def functions(self):
        """Two functions: the weight of a text's hits for its length, and the score that this gives."""
        automaton = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            automaton.add_word(" " + term, (len(term), weight))
        for phrase in self.phrases:
            automaton.add_word(f" {phrase} ", (len(phrase) + 1, None))
        if self.weights:
            automaton.make_automaton()

        def hits(text: str | None) -> float:
            folded, found = fold(text), {}
            if self.weights:
                harmless = []
                for end, (length, weight) in automaton.iter(folded + " "):
                    if weight is None:
                        harmless.append((end - length, end))
                    else:
                        found[end - length] = weight  # the longest term at a place comes last
                for start, end in harmless:
                    while (start := folded.find(" ", start, end)) >= 0:
                        found.pop(start, None)
                        start += 1
            return sum(found.values()) / max(1, folded.count(" ")) ** LENGTH_POWER

        def curve(x: float) -> float:
            return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * (math.log1p(x) - self.middle)))))

        return hits, curve


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word beginning occurs, and in how many texts, by label; the empty term counts all words."""
    for batch in batches:
        seen, texts = (Counter(), Counter()), (Counter(), Counter())
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = fold(text).split()
            terms = Counter({"": len(words)})
            for word, n in Counter(words).items():
                for k in range(SHORTEST, min(len(word), LONGEST) + 1):
                    terms[word[:k]] += n
            seen[toxic].update(terms)
            texts[toxic].update(dict.fromkeys(terms, 1))
        rows = [(t, k, n, texts[k][t]) for k in (0, 1) for t, n in seen[k].items()]
        types = [pa.string(), pa.int32(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            list(map(pa.array, list(zip(*rows)) or [[]] * 4, types)), names=["term", "toxic", "n", "texts"]
        )


def _count_phrases(weights: dict[str, float]):
    """In how many texts each phrase of two or three words with a weighted one occurs, by label."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (Counter(), Counter())
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = fold(text).split()
                listed = [i for i, w in enumerate(words) if _weight(weights, w)]
                around = {(a, a + n) for i in listed for n in (2, 3) for a in range(max(0, i - n + 1), i + 1) if a + n <= len(words)}
                texts[toxic].update({" ".join(words[a:b]) for a, b in around})
            rows = [(phrase, k, n) for k in (0, 1) for phrase, n in texts[k].items()]
            columns = zip(list(zip(*rows)) or [[]] * 3, [pa.string(), pa.int32(), pa.int64()])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], names=["phrase", "toxic", "texts"])

    return count


def _weight(weights: dict[str, float], word: str) -> float:
    """The weight of the longest term that a word begins with."""
    return next((weights[word[:k]] for k in range(min(len(word), LONGEST), SHORTEST - 1, -1) if word[:k] in weights), 0.0)


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression of 0/1 labels on one number, slightly pulled to zero: slope and middle."""
    features = np.stack([x, np.ones(len(x))], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        hessian = (features * (p * (1 - p))[:, None]).T @ features + np.diag([0.01, 1e-6])
        w -= np.linalg.solve(hessian, features.T @ (p - y) + [0.01 * w[0], 0])
    slope = max(w[0], 0.1)
    return float(slope), float(-w[1] / slope)


def _training_texts(docs: DataFrame, labels: DataFrame, most_texts: int) -> DataFrame:
    """Distinct labelled texts, about ``most_texts`` at most, by hash: text, toxic and lot (the hash).

    Labels meet hashes first, so only the texts of the sample ever move.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.xxhash64(F.col("text").cast("string")).alias("lot"))
    labels = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    hashed = docs.select("doc_id", "lot").join(labels, "doc_id").groupBy("lot", "toxic").agg(F.min("doc_id").alias("doc_id"))
    hashed = written(hashed, "labelled")
    part = F.pmod(F.shiftrightunsigned("lot", 20), F.lit(1_000_000)) < int(1_000_000 * min(1.0, most_texts / max(1, hashed.count())))
    chosen = docs.join(F.broadcast(hashed.where(part)), ["doc_id", "lot"])  # a bounded sample of ids and hashes
    return written(chosen.dropDuplicates(["lot", "toxic"]).select("text", "toxic", "lot"), "training")


def learn_lexicon(docs: DataFrame, labels: DataFrame, most_texts: int = TRAINING_TEXTS) -> Lexicon:
    """Learn from texts (doc_id, text) with labels (doc_id, toxic: 0 or 1), about ``most_texts`` of them at most, by hash.

    Copies of a text with the same label count once, however many there are.
    Four fifths give the terms, their weights and their exceptions, the rest
    the curve.  Documents without a label or doc_id aren't used.  Without toxic
    or without clean texts the lexicon is empty.
    """
    ship_package(docs.sparkSession)
    rows = _training_texts(docs, labels, most_texts)
    tested = F.pmod("lot", F.lit(5)) == 0
    learned = rows.where(~tested).select("text", "toxic")

    def by_label(counts: DataFrame, key: str, *columns: str) -> DataFrame:
        sums = ((F.sum(F.when(F.col("toxic") == k, F.col(c))), f"{c}{k}") for k in (0, 1) for c in columns)
        return counts.groupBy(key).agg(*(F.coalesce(total, F.lit(0)).alias(name) for total, name in sums))

    counts = by_label(learned.mapInArrow(_count_terms, "term string, toxic int, n long, texts long"), "term", "n", "texts")
    counts = written(counts, "terms")
    all_words = counts.where("term = ''").first()
    if all_words is None or not all_words.texts0 or not all_words.texts1:
        return Lexicon({}, 4.0, 2.0)
    least = max(2, int(all_words.texts1 * LEAST_SHARE))
    toxic, clean = ((F.col(f"n{k}") + 0.5) / (all_words[f"n{k}"] + 1) for k in (1, 0))
    counts = counts.where("term != ''").withColumn("ratio", toxic / clean)
    # A toxic text holds few terms and each term is in a share of all toxic texts, so these are a bounded number.
    listed = counts.where((F.col("ratio") >= LEAST_RATIO) & (F.col("texts1") >= least)).select("term", "ratio")
    weights = {r.term: math.log(r.ratio) for r in listed.collect()}
    begins = F.transform(F.sequence(F.lit(SHORTEST), F.length("term") - 1), lambda k: F.substring("term", F.lit(1), k))
    longer = counts.where((F.col("ratio") <= MOST_RATIO) & (F.length("term") > SHORTEST) & (F.col("texts0") + F.col("texts1") >= least))
    longer = longer.select("term", F.explode(begins).alias("begin"))
    longer = longer.join(F.broadcast(listed.select(F.col("term").alias("begin"))), "begin").select("term").distinct()
    weights |= {r.term: 0.0 for r in longer.collect()}

    phrases = by_label(learned.mapInArrow(_count_phrases(weights), "phrase string, toxic int, texts long"), "phrase", "texts")
    toxic, clean = ((F.col(f"texts{k}") + 0.5) / (all_words[f"texts{k}"] + 1) for k in (1, 0))
    phrases = phrases.where((F.col("texts0") >= least) & (toxic <= MOST_RATIO * clean))

    lexicon = Lexicon(weights, phrases=frozenset(r.phrase for r in phrases.select("phrase").collect()))
    tests = rows.where(tested).select(_measure(lexicon, False)("text").alias("x"), "toxic").collect()
    if len({t.toxic for t in tests}) == 2:
        x, y = np.array([t.x for t in tests]), np.array([t.toxic for t in tests], float)
        lexicon.slope, lexicon.middle = _fit_curve(np.log1p(x), y)
    return lexicon


def _measure(lexicon: Lexicon, as_score: bool):
    """A function of text columns: the weight of hits for its length, or the score from it."""

    @F.pandas_udf("double")
    def measure(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hits, curve = lexicon.functions()
        for batch in texts:
            found = [hits(text) for text in batch]
            yield pd.Series([curve(x) for x in found] if as_score else found, dtype="float64")

    return measure


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` with a column toxicity, 0 to 1, that only the text decides; it replaces one of that name.

    Null and empty texts have no hits and get the lowest score.
    """
    ship_package(docs.sparkSession)
    return docs.withColumn("toxicity", _measure(lexicon, True)(F.col("text").cast("string")))
