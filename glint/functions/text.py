"""Expressions over post texts."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from glint.functions import jvm

# Maximal runs of Unicode letters.
LETTER_RUN = r"\p{L}+"
# Maximal runs of Unicode letters or decimal digits.
WORD_RUN = r"[\p{L}\p{Nd}]+"
# White space at either end, Unicode-aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def letter_tokens(text: Column) -> Column:
    """Tokens of the lower-cased text: maximal runs of Unicode letters."""
    return F.regexp_extract_all(F.lower(text), F.lit(LETTER_RUN), 0)


def word_tokens(text: Column) -> Column:
    """Tokens of the lower-cased text: maximal runs of letters or digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_RUN), 0)


def trim_space(text: Column) -> Column:
    """Text with Unicode white space removed from both ends."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def is_blank(text: Column) -> Column:
    """True for null text or text that is empty after trimming white space."""
    return text.isNull() | (F.length(trim_space(text)) == 0)


def base_language(lang: Column) -> Column:
    """Language code trimmed, lower-cased and cut before the first '-'."""
    return F.split(F.lower(trim_space(lang)), "-").getItem(0)


def language_or_unknown(lang: Column) -> Column:
    """``base_language`` with ``'unknown'`` for a null code."""
    return F.coalesce(base_language(lang), F.lit("unknown"))


def normalized_text(spark: SparkSession, text: Column) -> Column:
    """Unicode NFC, lower-cased, trimmed, each white-space run made one space."""
    nfc = jvm.call(spark, "nfc", text)
    return F.regexp_replace(trim_space(F.lower(nfc)), r"(?U)\s+", " ")
