"""Hashes of word shingles, for many documents at a time."""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_CHUNK = 1 << 22


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class ShingleHasher:
    """Hashes every run of ``words`` words; a shorter text gives one hash of all its words.

    Words are maximal runs without ASCII white space, A-Z in lower case.  A
    shingle's hash is a polynomial over its bytes with single spaces between
    words, taken from running sums, so each byte is read once.
    """

    def __init__(self, words: int):
        self.words = words
        self.powers = self.inverses = np.empty(0, np.uint64)

    def _grow(self, size: int) -> None:
        if size > len(self.powers):
            size = max(size, 1 << 16)
            for name, base in (("powers", _BASE), ("inverses", _INVERSE)):
                steps = np.full(size, base)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All shingle hashes in text order, repeats included, and each text's count."""
        hashes, counts, held, size = [], [], [], 0
        for text in texts:
            held.append((text or "").encode("utf-8", "replace").lower().split())
            size += len(text or "")
            if size >= _CHUNK:
                self._add(held, hashes, counts)
                held, size = [], 0
        self._add(held, hashes, counts)
        return np.concatenate(hashes), np.concatenate(counts)

    def _add(self, texts: list[list[bytes]], hashes: list, counts: list) -> None:
        n_words = np.fromiter(map(len, texts), np.int64, len(texts))
        n_shingles = np.where(n_words > 0, np.maximum(n_words - self.words + 1, 1), 0)
        counts.append(n_shingles)
        flat = [w for words in texts for w in words]
        if not flat:
            hashes.append(np.empty(0, np.uint64))
            return
        data = np.frombuffer(b" ".join(flat), np.uint8)
        self._grow(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[: len(data)], out=sums[1:])
        lengths = np.fromiter(map(len, flat), np.int64, len(flat))
        starts = np.cumsum(lengths + 1) - lengths - 1
        first_word = np.cumsum(n_words) - n_words
        first = np.repeat(first_word - (np.cumsum(n_shingles) - n_shingles), n_shingles) + np.arange(n_shingles.sum())
        last = first + np.repeat(np.minimum(n_words, self.words), n_shingles) - 1
        begin, end = starts[first], starts[last] + lengths[last]
        hashes.append(mix((sums[end] - sums[begin]) * self.inverses[begin] + (end - begin).astype(np.uint64)))


def distinct_sets(hashes: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Each text's sorted distinct hashes."""
    return [np.unique(x) for x in np.split(hashes, np.cumsum(counts)[:-1])]
