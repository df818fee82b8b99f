"""Expressions over object keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File-name suffixes that name an image labelling accepts (JPEG and PNG).
IMAGE_SUFFIXES = (".jpg", ".jpeg", ".png")


def has_suffix(key: Column, suffixes=IMAGE_SUFFIXES) -> Column:
    """True when the lower-cased key ends with one of ``suffixes``.

    The test is literal: a key ending in a newline or ``.jpg.txt`` does not
    match.  (``rlike`` with ``$`` would also match before a final newline.)
    """
    low = F.lower(key)
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | low.endswith(s)
    return F.coalesce(cond, F.lit(False))


def is_image_key(key: Column) -> Column:
    """True when the key names a JPEG or PNG by its suffix, ignoring case."""
    return has_suffix(key, IMAGE_SUFFIXES)


def suffix_format(key: Column) -> Column:
    """Image format the key's suffix promises: JPEG, PNG, GIF or null."""
    low = F.lower(key)
    return (
        F.when(low.endswith(".jpg") | low.endswith(".jpeg"), F.lit("JPEG"))
        .when(low.endswith(".png"), F.lit("PNG"))
        .when(low.endswith(".gif"), F.lit("GIF"))
    )


def url_decode_key(raw: Column) -> Column:
    """Decode a URL-encoded key as UTF-8: ``+`` is a space, ``%2B`` a plus.

    A bad escape gives null rather than an error.
    """
    return F.try_url_decode(raw)
