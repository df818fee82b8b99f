"""Marked spans in texts: one row of counts and positions for each document."""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Callable, Iterable

Span = tuple[int, int, str]


def digits_only(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def ordered(spans: Iterable[Span], kinds: tuple[str, ...]) -> list[Span]:
    """Spans by start, then by kind in the order of ``kinds``."""
    return sorted(spans, key=lambda s: (s[0], kinds.index(s[2]), s[1]))


def written_out(spans: Iterable[Span]) -> str:
    """``kind:start:end`` of each span, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def free_of(spans: list[Span]) -> Callable[[int, int], bool]:
    """A test whether a range overlaps none of ``spans``."""
    starts, ends = [], []
    for a, b, _ in sorted(spans):
        if ends and a <= ends[-1]:
            ends[-1] = max(b, ends[-1])
        else:
            starts.append(a)
            ends.append(b)

    def free(start: int, end: int) -> bool:
        i = bisect_right(ends, start)
        return i == len(ends) or starts[i] >= end

    return free
