"""Secrets in texts: known forms, and other strings that pass tests of randomness.

Long strings of letters and digits, and their parts between "/", "-" and "_", are
tested in the alphabet of their likely encoding: a chi-squared test of uniform
use, a runs test and a test of serial correlation.  Strings that look random could still be ordinary text by chance,
the more so the shorter they are.  So each gets the probability that text of its
length, with the letter frequencies of all documents, is as even; the procedure
of Benjamini and Hochberg over all documents then bounds the share of false
finds.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glint.llm.spans import Span, free_of, ordered, sha256, written_out
from glint.llm.tables import written
from glint.session import ship_package

KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")
# Parts of a candidate between any choice of these signs; the others can belong to an encoding.
_PARTS = {signs: re.compile(f"[^{re.escape(''.join(signs))}]{{20,}}") for n in (1, 2, 3) for signs in combinations("/-_", n)}

_DIGITS = "0123456789"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Encodings from the narrowest alphabet to the widest; a string belongs to the first that holds it.
ALPHABETS = {
    "digits": _DIGITS,
    "hex": _DIGITS + "abcdef",
    "HEX": _DIGITS + "ABCDEF",
    "lower": _LOWER,
    "upper": _UPPER,
    "base32": _UPPER + "234567",
    "base36": _DIGITS + _LOWER,
    "BASE36": _DIGITS + _UPPER,
    "letters": _UPPER + _LOWER,
    "base62": _UPPER + _LOWER + _DIGITS,
    "base64": _UPPER + _LOWER + _DIGITS + "+/",
    "base64url": _UPPER + _LOWER + _DIGITS + "-_",
}
_SETS = {name: frozenset(letters) for name, letters in ALPHABETS.items()}
_GROUPS = tuple(map(frozenset, (_DIGITS, _UPPER, _LOWER)))
# A string that a random one would be less likely than this to be, by any test, isn't random.
LEAST_P = 0.001
FALSE_SHARE = 0.01
_BINS = 400


def known_forms(text: str) -> list[Span]:
    """Assignments to secret-like names, access keys and long hexadecimal strings."""
    low, found = text.lower(), []
    if "pass" in low or "secret" in low or "token" in low or "api" in low:
        found += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    return ordered(found, KINDS)


def _upper_tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def randomness(token: str) -> tuple[str, float, float] | None:
    """Its encoding, chi-squared statistic and least p-value as a random string; None if no encoding has it."""
    bare = token.rstrip("=")
    used = set(bare)
    name = next((k for k, letters in _SETS.items() if used <= letters), None)
    if name is None:
        return None
    letters = ALPHABETS[name]
    n, k = len(bare), len(letters)
    # Words joined by hyphens use no capitals or digits, which a random string in that alphabet hardly ever lacks.
    if any(group <= _SETS[name] and not group & used and (1 - len(group) / k) ** n < LEAST_P for group in _GROUPS):
        return None
    x = np.array([letters.index(c) for c in bare], float)
    chi = float(((np.bincount(x.astype(int), minlength=k) - n / k) ** 2).sum() * k / n)
    # Wilson and Hilferty: the cube root of chi-squared by its degrees of freedom is close to normal.
    even = _upper_tail(((chi / (k - 1)) ** (1 / 3) - 1 + 2 / (9 * (k - 1))) / math.sqrt(2 / (9 * (k - 1))))
    high = x >= k / 2
    a, b = int(high.sum()), int(n - high.sum())
    if not a or not b:
        return name, chi, 0.0
    mean = 2 * a * b / n + 1
    spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    runs = 2 * _upper_tail(abs(1 + int((high[1:] != high[:-1]).sum()) - mean) / spread)
    d = x - x.mean()
    serial = 2 * _upper_tail(abs(float((d[1:] * d[:-1]).sum() / (d * d).sum())) * math.sqrt(n))
    return name, chi, min(even, runs, serial)


def random_strings(text: str, known: list[Span]) -> list[dict]:
    """Strings that may be random, outside ``known``; ``tests`` counts the parts of the same string that were tested."""
    free, found = free_of(known), []
    for m in _CANDIDATE.finditer(text):
        places = {m.span()}
        if any(sign in m[0] for sign in "/-_"):
            places.update(x.span() for parts in _PARTS.values() for x in parts.finditer(text, *m.span()))
        for start, end in sorted(places):
            if free(start, end) and (test := randomness(text[start:end])) and test[2] >= LEAST_P:
                letters = "".join(sorted(text[start:end].rstrip("=")))  # no secret is written to intermediate tables
                found.append({"start": start, "end": end, "letters": letters, "encoding": test[0], "chi": test[1], "tests": len(places)})
    return found


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Known forms and random-looking strings of each text; the first row of a batch has its letter counts."""
    place, drawn = [("start", pa.int64()), ("end", pa.int64())], [("letters", pa.string()), ("encoding", pa.string())]
    candidate = pa.struct([*place, *drawn, ("chi", pa.float64()), ("tests", pa.int64())])
    for batch in batches:
        base, more, letters = [], [], np.zeros(128, np.int64)
        for value in batch.column(1):
            text = value.as_py() or ""
            spans = known_forms(text)
            base.append([{"start": a, "end": b, "kind": kind} for a, b, kind in spans])
            more.append(random_strings(text, spans))
            letters += np.bincount(np.frombuffer(text.encode("ascii", "ignore"), np.uint8), minlength=128)
        span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(base, pa.list_(span)),
                pa.array(more, pa.list_(candidate)),
                pa.array([letters.tolist() if i == 0 else None for i in range(len(base))], pa.list_(pa.int64())),
            ],
            names=["doc_id", "base", "more", "letters"],
        )


def _as_text(encoding: str, n: int, chi: float, frequency: np.ndarray) -> float:
    """How likely text of ``n`` letters, drawn with these frequencies, uses the alphabet as evenly as ``chi`` says."""
    letters = ALPHABETS[encoding]
    f = np.array([frequency[ord(c)] for c in letters]) + 1e-9
    f, k = f / f.sum(), len(letters)
    mean = float((f * (1 - f)).sum() * k + n * k * ((f - 1 / k) ** 2).sum())
    shift = 2 * (f - 1 / k)
    spread = k * math.sqrt(max(n * float((f * shift**2).sum() - (f * shift).sum() ** 2) + 2 * float((f * f).sum()), 1e-9))
    return max(_upper_tail((mean - chi) / spread), 1e-40)


def _chosen(found: list[dict], frequency: np.ndarray) -> list[tuple[float, int, int]]:
    """(p-value as text, start, end) of candidates; of overlapping ones, that whose letters speak most for a random string."""
    letters = _UPPER + _LOWER + _DIGITS
    counts = np.array([frequency[ord(c)] for c in letters]) + 1
    gains = dict(zip(letters, np.log(counts.sum() / counts / len(letters)).tolist()))  # signs between the parts speak for neither
    ends: list[int] = []
    starts: dict[int, int] = {}
    chosen = []
    for c in sorted(found, key=lambda c: (-sum(gains.get(x, 0.0) for x in c["letters"]), c["end"] - c["start"], c["start"])):
        i = bisect_left(ends, c["start"] + 1)  # the first chosen one that ends after this start
        if i == len(ends) or starts[ends[i]] >= c["end"]:
            ends.insert(i, c["end"])
            starts[c["end"]] = c["start"]
            p = c["tests"] * _as_text(c["encoding"], len(c["letters"]), c["chi"], frequency)
            chosen.append((min(1.0, p), c["start"], c["end"]))
    return chosen


def _decider(frequency: list[float], most_p: float | None):
    """Give each candidate its p-value as text, or, with ``most_p``, the final spans."""
    frequency = np.array(frequency)

    def levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [-10 * math.log10(p) for row in batch.column(0).to_pylist() for p, _, _ in _chosen(row, frequency)]
            yield pa.RecordBatch.from_arrays([pa.array([int(x) for x in found], pa.int64())], names=["level"])

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for base, more in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                spans = [(s["start"], s["end"], s["kind"]) for s in base]
                extra = [(start, end, "random") for p, start, end in _chosen(more, frequency) if p <= most_p]
                counts = [sum(s[2] == kind for s in spans) for kind in KINDS[:3]]
                rows.append((*counts, sha256(written_out(spans)), written_out(ordered(spans + extra, KINDS)), len(extra)))
            columns = list(zip(*rows)) or [[]] * 6
            types = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64()]
            names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, types)], names=names)

    return levels if most_p is None else decide


def find_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """Spans of secrets in each text.

    ``docs`` has doc_id long and text string; other columns are ignored.  The
    result has a row for each input row: doc_id, the number of matches of each
    known form, base_sha256 (digest of their spans), spans (all spans as
    kind:start:end, in characters, end exclusive) and n_random (random strings
    outside known forms, of which about ``false_share`` are expected to be
    text).  Null and empty texts have no spans.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = (
        "doc_id long, base array<struct<start long, end long, kind string>>, "
        "more array<struct<start long, end long, letters string, encoding string, chi double, tests long>>, letters array<long>"
    )
    found = written(texts.mapInArrow(_scan, schema), "secrets")
    counts = found.where("letters is not null").select(F.posexplode("letters").alias("letter", "n"))
    frequency = [0.0] * 128
    for letter, n in counts.groupBy("letter").agg(F.sum("n")).collect():
        frequency[letter] = float(n)

    levels = found.where(F.size("more") > 0).select("more").mapInArrow(_decider(frequency, None), "level long")
    seen = dict(levels.groupBy(F.least("level", F.lit(_BINS)).alias("level")).count().collect())
    total, above, most_p = sum(seen.values()), 0, 0.0
    for level in sorted(seen, reverse=True):  # the largest p with p * total <= share * (number of p-values up to it)
        above += seen[level]
        if 10 ** (-level / 10) * total <= false_share * above:
            most_p = 10 ** (-level / 10)
    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_random long"
    return found.select("doc_id", "base", "more").mapInArrow(_decider(frequency, most_p), schema)
