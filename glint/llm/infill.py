"""Fill-in-the-middle training texts: a document's parts in another order, between markers.

A model learns to fill gaps from texts whose middle comes last (Bavarian et al., 2022).
Texts are cut in their UTF-8 bytes, where the n-th character or word has no fixed
place: a Fenwick tree (Fenwick, 1994) over blocks of bytes holds how many begin in
each, so that a cut costs one descent and a look into one block.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glint.session import ship_package

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
BLOCK_BYTES = 4096


class TextIndex:
    """Where the units (characters or words) of a UTF-8 text begin.

    A word unit is a word with the white space after it; white space before the
    first word belongs to that one.
    """

    def __init__(self, text: bytes, unit: str = "character"):
        data = np.frombuffer(text, np.uint8)
        self.size = len(data)
        self.characters = (data & 0xC0) != 0x80
        self.units = self.characters
        if unit == "word":
            word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
            self.units = word & ~np.concatenate([[False], word[:-1]])
        blocks = range(0, self.size, BLOCK_BYTES)
        counts = [np.add.reduceat(starts, blocks, dtype=np.int64).tolist() if blocks else [] for starts in (self.units, self.characters)]
        self.total = sum(counts[0])
        self.tree = [(0, 0), *zip(*counts)]
        for i in range(1, len(self.tree)):
            above = i + (i & -i)
            if above < len(self.tree):
                self.tree[above] = tuple(map(sum, zip(self.tree[above], self.tree[i])))

    def place(self, units: int) -> tuple[int, int]:
        """The byte at which the text's first ``units`` units end, and the characters up to there."""
        if units == 0:
            return 0, 0
        whole = units >= self.total
        block, characters, step = 0, 0, 1 << len(self.tree).bit_length()
        while step := step >> 1:
            if block + step < len(self.tree) and (whole or self.tree[block + step][0] <= units):
                block += step
                units -= self.tree[block][0]
                characters += self.tree[block][1]
        if whole:
            return self.size, characters
        start = block * BLOCK_BYTES
        inside = int(np.flatnonzero(self.units[start : start + BLOCK_BYTES])[units])
        return start + inside, characters + int(np.count_nonzero(self.characters[start : start + inside]))


def rearranged(text: bytes, draws: tuple[int, ...], unit: str, percent: int, suffix_first: int) -> tuple:
    """One text's result: n, form, prefix_chars, middle_chars and output, as four random numbers decide."""
    index = TextIndex(text, unit)
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= percent:
        return index.total, "plain", None, None, text
    (a, before), (b, upto) = (index.place(u) for u in sorted(d % (index.total + 1) for d in draws[:2]))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if draws[3] % 100 < suffix_first:
        return index.total, "spm", before, upto - before, SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
    return index.total, "psm", before, upto - before, PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle


def fill_in_middle(docs: DataFrame, unit: str = "character", percent: int = 90, suffix_first: int = 20, seed: int = 1) -> DataFrame:
    """Move the middle of ``percent`` % of the texts to their end.

    ``docs`` has doc_id long and text string; other columns are ignored.  Two
    cuts fall anywhere between ``unit`` s (``"character"`` or ``"word"``), and with the
    form they depend on doc_id and ``seed`` alone, so reruns agree.  The result has a row
    for each input row: doc_id; n, the text's units; form, ``plain`` (unchanged),
    ``psm`` (prefix, suffix, middle) or ``spm`` (suffix first, in ``suffix_first`` %);
    prefix_chars and middle_chars, null where plain; output, the new text.

    Null counts as empty.  Empty texts and those that hold a marker stay plain.
    Rows with equal doc_id are cut by the same numbers; a null doc_id counts as
    an empty one.
    """
    if unit not in ("character", "word"):
        raise ValueError(f"unit must be character or word, not {unit}")
    ship_package(docs.sparkSession)

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
                rows.append(rearranged(text or b"", struct.unpack(">4I", digest[:16]), unit, percent, suffix_first))
            columns = [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 5, types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns[:-1], columns[-1].view(pa.string())], names=names)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The original text, from a text that ``fill_in_middle`` made and its form."""

    def part(text: Column, mark: bytes, n: int) -> Column:
        return F.split_part(text, F.lit(mark.decode()), F.lit(n))

    first, last = part(output, MIDDLE, 1), part(output, MIDDLE, 2)
    psm = F.concat(part(part(first, SUFFIX, 1), PREFIX, 2), last, part(first, SUFFIX, 2))
    spm = F.concat(part(first, PREFIX, 2), last, part(part(first, PREFIX, 1), SUFFIX, 2))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
