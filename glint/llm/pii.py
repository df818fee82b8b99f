"""Personal data in texts, plain or disguised.

Plain e-mail addresses, IPv4 addresses, card numbers and phone numbers are found
by their form.  Disguised ones are found in a normalised copy of the text.  It is
made in steps, each on the result of the one before: homoglyphs and bracketed
signs, spelled digits, dots between digits, and written-out addresses.  Every
step keeps the places of its replacements, so spans are mapped back to the source.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glint.llm.spans import Span, digits_only, free_of, ordered, sha256, written_out
from glint.session import ship_package

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match always ends at the end of a run of digits, so each run is tried from its start only.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_DIGITS = dict(zip("zero one two three four five six seven eight nine".split(), "0123456789")) | {"oh": "0"}
_WORD = "|".join(_DIGITS)
# Cyrillic and Greek letters that look like Latin ones; full-width forms follow from their code points.
HOMOGLYPHS = dict(zip("аеорсухіјѕԁһАВЕКМНОРСТХІЈЅοΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdhABEKMHOPCTXIJSoABEZHIKMNOPTYX"))
HOMOGLYPHS |= {chr(0xFEE0 + c): chr(c) for c in range(0x21, 0x7F)}
_INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
_LOOKALIKE = re.compile(f"[{''.join(map(re.escape, HOMOGLYPHS))}{_INVISIBLE}]")
# Patterns for whole texts begin with a set of letters, which is sought much faster than white space or (?i).
_BRACKETED = re.compile(r"[\[({]\s*(?:([aA][tT]|@)|[dD][oO][tT]|\.)\s*[\])}]\s*")
_SPELLED = re.compile(rf"\b(?:{_WORD})\b")
# What may stand between two digits of one identifier.
_GAP = r"(?:\s{1,3}dot\s{1,3}|[\s().-]{1,3})"
_DIGIT_AHEAD = re.compile(rf"{_GAP}(?:[0-9]|(?:{_WORD})\b)")
_DIGIT_BEHIND = re.compile(rf"[0-9]{_GAP}\Z")
_PLUS = re.compile(r"\bplus[\s-]+(?=[0-9])")
_DIGIT_DOT = re.compile(r"(?<=[0-9])\s+dot\s+(?=[0-9])")
_DOT = r"(?:\.|\s+dot\s+)"
_AT_DOMAIN = re.compile(rf"(?P<at>[a@](?:(?<=@)\s*|(?<=\sa)t\s+))(?P<domain>[a-z0-9-]+(?:{_DOT}[a-z0-9-]+)*{_DOT}[a-z][a-z0-9-]+)")
_LOCAL = re.compile(rf"(?<![a-z0-9_%+-])[a-z0-9_%+-]+(?:{_DOT}[a-z0-9_%+-]+)*\Z")
_WRITTEN_DOT = re.compile(r"\s+dot\s+")
# The longest local part has 64 characters; written dots make it longer.
_LONGEST_LOCAL = 400
_ARTICLES = frozenset("a an the this that these those my your his her its our their no any some each every".split())
# Words that come before "at" and a site's name in plain sentences, besides those in -ed and -ing.
_BEFORE_SITES = _ARTICLES | frozenset(
    "i me you he him she it we us they them is are was were be been am and or but not also only just even still now here there "
    "online available live free open out up down back over more less all both one most best least look looks see seen meet meets met "
    "buy bought sell sold find found read write wrote written visit get got go goes went gone come came stay work works shop start "
    "join order apply register subscribe download watch learn check sign log page pages site sites website blog store article "
    "articles details information documentation docs news".split()
)

def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Leftmost matches, sought from each "@"; the part before it never reaches into the match before."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            last = found.end()
            yield start, last, "email"
        at = text.find("@", max(last, at + 1))


def plain(text: str) -> list[Span]:
    """Identifiers in their usual form; a match that fails its check is dropped and not tried again further on."""
    found = list(_emails(text)) if "@" in text else []
    for m in _CARD.finditer(text):
        digits = digits_only(m[0])
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((*m.span(), "card"))
    found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m[0].split("."))]
    if "+" in text:
        found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= len(digits_only(m[0])) <= 15]
    return ordered(found, KINDS)


class _Replaced:
    """``text`` with parts (start, end, new) replaced, which are in order and don't overlap."""

    def __init__(self, text: str, parts: list[tuple[int, int, str]]):
        pieces, size, last = [], 0, 0
        self.starts, self.sources = [0], [0]  # starts[i] in the new text lies at sources[i] in the old; odd ones begin a new part
        for start, end, new in parts:
            pieces += [text[last:start], new]
            size += start - last
            self.starts += [size, size + len(new)]
            self.sources += [start, end]
            size, last = size + len(new), end
        self.text = "".join([*pieces, text[last:]])

    def source(self, start: int, end: int) -> tuple[int, int, bool]:
        """Where a range of the new text lies in the old one, and whether it has a replaced part."""
        i, j = bisect_right(self.starts, start) - 1, bisect_right(self.starts, end - 1) - 1
        a = self.sources[i] + (0 if i % 2 else start - self.starts[i])
        b = self.sources[j + 1] if j % 2 else self.sources[j] + end - self.starts[j]
        return a, b, i != j or i % 2 == 1


def _lower(text: str) -> str:
    """In lower case, with as many characters as before."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if c.isascii() else c for c in text)


def _space_before(text: str, place: int) -> int:
    """Where the white space before ``place`` begins."""
    while place and text[place - 1].isspace():
        place -= 1
    return place


def _lookalikes(text: str) -> list[tuple[int, int, str]]:
    return [] if text.isascii() else [(*m.span(), HOMOGLYPHS.get(m[0], "")) for m in _LOOKALIKE.finditer(text)]


def _bracketed(text: str) -> list[tuple[int, int, str]]:
    return [(_space_before(text, m.start()), m.end(), "@" if m[1] else ".") for m in _BRACKETED.finditer(text)]


def _spelled_digits(text: str) -> list[tuple[int, int, str]]:
    """Spelled digits next to a digit or another spelled one; those in a row are joined."""
    text, found, linked, last = _lower(text), [], -1, 0
    for m in _SPELLED.finditer(text):
        start, end = m.span()
        ahead = _DIGIT_AHEAD.match(text, end)
        if start == linked:
            if not text[last:start].strip(" \t\r\n-"):
                found.append((last, start, ""))
        elif not ahead and not _DIGIT_BEHIND.search(text, max(0, start - 10), start):
            continue
        found.append((start, end, _DIGITS[m[0]]))
        linked, last = -1, end
        if ahead and (after := _SPELLED.search(text, end, ahead.end())):
            linked = after.start()
    return found


def _signs_of_numbers(text: str) -> list[tuple[int, int, str]]:
    text = _lower(text)
    if "dot" not in text and "plus" not in text:
        return []
    return sorted([(*m.span(), "+") for m in _PLUS.finditer(text)] + [(*m.span(), ".") for m in _DIGIT_DOT.finditer(text)])


def _written_addresses(text: str) -> list[tuple[int, int, str]]:
    """The "at" and "dot" of written-out addresses; each is judged by its own words."""
    text, found, last = _lower(text), [], 0
    for m in _AT_DOMAIN.finditer(text):
        start, domain = _space_before(text, m.start()), m.start("domain")
        local = _LOCAL.search(text, max(last, start - _LONGEST_LOCAL), start)
        plain_at = domain - start == 1
        if not local or (plain_at and not _WRITTEN_DOT.search(m["domain"])):
            continue
        if not plain_at and local[0].isalpha():  # a single word, so this can be a sentence about a place or a site
            word, before = local[0], text[max(0, local.start() - 20) : local.start()].split()
            if _WRITTEN_DOT.search(m["domain"]):
                if m["domain"].split()[0] in _ARTICLES:
                    continue
            elif word in _BEFORE_SITES or word.endswith(("ed", "ing")) or (before and before[-1] in _ARTICLES):
                continue
        found += [(*x.span(), ".") for x in _WRITTEN_DOT.finditer(text, *local.span())]
        found.append((start, domain, "@"))
        found += [(*x.span(), ".") for x in _WRITTEN_DOT.finditer(text, *m.span("domain"))]
        last = m.end()
    return found


def disguised(text: str, known: list[Span]) -> list[Span]:
    """Identifiers that show only once disguises are replaced, as spans of ``text``; none overlaps ``known``."""
    steps = []
    for replacements in (_lookalikes, _bracketed, _spelled_digits, _signs_of_numbers, _written_addresses):
        now = steps[-1].text if steps else text
        if parts := replacements(now):
            steps.append(_Replaced(now, parts))
    if not steps:
        return []
    free, found = free_of(known), []
    for start, end, kind in plain(steps[-1].text):
        changed = False
        for step in reversed(steps):
            start, end, here = step.source(start, end)
            changed |= here
        if changed and free(start, end):
            found.append((start, end, kind))
    return found


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column(1):
            text = text.as_py() or ""
            base = plain(text)
            more = disguised(text, base)
            counts = [sum(s[2] == kind for s in base) for kind in KINDS]
            rows.append((*counts, sha256(written_out(base)), written_out(ordered(base + more, KINDS)), len(more)))
        columns = list(zip(*rows)) or [[]] * 7
        types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.int64()]
        names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_disguised"]
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, types)], names=names)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in each text.

    ``docs`` has doc_id long and text string; other columns are ignored.  The
    result has a row for each input row: doc_id, the number of plain matches of
    each kind, base_sha256 (digest of the plain spans), spans (all spans as
    kind:start:end, in characters, end exclusive) and n_disguised (spans found
    only in the normalised text).  Null and empty texts have no spans.
    """
    ship_package(docs.sparkSession)
    schema = ", ".join(["doc_id long", *(f"n_{k} long" for k in KINDS), "base_sha256 string, spans string, n_disguised long"])
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_find, schema)
