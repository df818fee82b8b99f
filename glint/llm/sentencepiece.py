"""Encode texts into SentencePiece pieces, and decode them.

The piece table comes from a SentencePiece model of the BPE kind, so a word is
split by merging neighbouring pieces in the order of their scores; a character
that is no piece becomes its UTF-8 bytes.  Ids equal those of the library that
the model is made for.
"""

from __future__ import annotations

import functools
import heapq
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glint.session import ship_package

SPACE = "▁"
_LETTER, _OTHER = r"[^\W\d_²³¹¼-¾]", rf"[\W\d_²³¹¼-¾](?<!{SPACE})"
# Merges never leave a unit that no piece reaches beyond: a word with the spaces before it,
# or, where no piece mixes letters with other characters, a run of either.
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_RUNS = re.compile(f"{SPACE}*{_LETTER}+|{SPACE}*(?:{_OTHER})+|{SPACE}+")
_MIXED = re.compile(f"{_LETTER}{_OTHER}|{_OTHER}{_LETTER}")
# Words whose pieces a worker keeps at hand, from one task to the next; the frequent ones come first.
CACHED_WORDS = 200_000
LONG_UNIT = 64
NEVER = float("inf")


@dataclass
class Pieces:
    """The piece table of a model."""

    names: list[str]
    scores: list[float]
    special: set[int]
    bytes_from: int
    ids: dict[str, int] = field(init=False)
    costs: dict[str, float] = field(init=False)
    encoded: list[bytes] = field(init=False)
    units: re.Pattern = field(init=False)

    def __post_init__(self):
        single = range(self.bytes_from, self.bytes_from + 256)
        usual = [i for i in range(len(self.names)) if i not in self.special and i not in single]
        self.ids = {self.names[i]: i for i in usual}
        self.costs = {self.names[i]: -self.scores[i] for i in usual}
        self.encoded = [b"" if i in self.special else name.encode() for i, name in enumerate(self.names)]
        self.encoded[single.start : single.stop] = [bytes((b,)) for b in range(256)]
        self.units = _WORDS if any(map(_MIXED.search, self.ids)) else _RUNS

    @classmethod
    def load(cls, path: str) -> Pieces:
        """Read a model file of the BPE kind with byte pieces and no text normalisation."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        first_byte = next(i for i in ids if model.is_byte(i))
        return cls([model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids], special, first_byte)

    def split(self, unit: str) -> list[int]:
        """The piece ids of a word: the best pair merges first, of equal ones the leftmost."""
        merge = self._merged_short if len(unit) <= LONG_UNIT else self._merged_long
        ids, found = self.ids, []
        for part in merge(list(unit)):
            known = ids.get(part)
            found += [known] if known is not None else [self.bytes_from + b for b in part.encode("utf-8", "replace")]
        return found

    def _merged_short(self, parts: list[str]) -> list[str]:
        """Merge by searching all pairs each time, which is quickest for the few of a usual word."""
        cost = self.costs.get
        pairs = [cost(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while pairs and (least := min(pairs)) != NEVER:
            i = pairs.index(least)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i < len(pairs):
                pairs[i] = cost(parts[i] + parts[i + 1], NEVER)
            if i:
                pairs[i - 1] = cost(parts[i - 1] + parts[i], NEVER)
        return parts

    def _merged_long(self, parts: list[str | None]) -> list[str]:
        """Merge by a queue of pairs, whose time grows little faster than the text, as in scripts without spaces."""
        cost, n = self.costs.get, len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(c, i, a + b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if (c := cost(a + b, NEVER)) != NEVER]
        heapq.heapify(queue)
        while queue:
            _, i, merged = heapq.heappop(queue)
            j = after[i]
            if parts[i] is None or j >= n or len(parts[i]) + len(parts[j]) != len(merged):
                continue  # one side has merged with another piece meanwhile
            parts[i], parts[j] = merged, None
            after[i] = k = after[j]
            if k < n:
                before[k] = i
            for left, right in ((before[i], i), (i, k)):
                if left >= 0 and right < n and (c := cost(parts[left] + parts[right], NEVER)) != NEVER:
                    heapq.heappush(queue, (c, left, parts[left] + parts[right]))
        return [p for p in parts if p is not None]

    def decode(self, ids: list[int]) -> str:
        """The text of these pieces; special ones have none."""
        text = b"".join(map(self.encoded.__getitem__, ids))
        return text.decode("utf-8", "replace").replace(SPACE, " ").removeprefix(" ")


class Words(dict):
    """The piece ids of words as 32-bit integers, worked out on first use."""

    def __init__(self, pieces: Pieces):
        super().__init__()
        self.pieces = pieces

    def __missing__(self, unit: str) -> bytes:
        found = array("i", self.pieces.split(unit)).tobytes()
        if len(self) < CACHED_WORDS:
            self[unit] = found
        return found

    def encode(self, text: str | None) -> bytes:
        units = self.pieces.units.findall(SPACE + text.replace(" ", SPACE)) if text else ()
        return b"".join(map(self.__getitem__, units))


@functools.cache
def _loaded(path: str) -> Words:
    return Words(Pieces.load(path))


def _shipped(docs: DataFrame, model_path: str) -> str:
    """Hand the model file to all executors; the name that they find it by."""
    ship_package(docs.sparkSession)
    docs.sparkSession.sparkContext.addFile(model_path)
    return os.path.basename(model_path)


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with a column pieces, the piece ids of its text; it replaces one of that name.

    Null and empty texts have no pieces.  As in the library, the character
    U+2581 stands for a space.
    """
    model = _shipped(docs, model_path)

    @F.arrow_udf("array<int>")
    def pieces_of(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = _loaded(SparkFiles.get(model))
        for batch in texts:
            rows = [words.encode(text.as_py()) for text in batch]
            ends = np.cumsum([0, *map(len, rows)]) // 4
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(rows), np.int32)))

    return docs.withColumn("pieces", pieces_of(F.col("text").cast("string")))


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` with a column decoded, the text of its pieces; null pieces give a null text."""
    model = _shipped(encoded, model_path)

    @F.arrow_udf("string")
    def text_of(rows: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = _loaded(SparkFiles.get(model)).pieces
        for batch in rows:
            texts = [pieces.decode(ids.values.to_numpy().tolist()) if ids.is_valid else None for ids in batch]
            yield pa.array(texts, pa.string())

    return encoded.withColumn("decoded", text_of("pieces"))
