"""Time-zone independent time expressions.

Every value is computed from the instant's microseconds since the epoch, so the
result is the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_US)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding an instant, as an instant."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(_HOUR_US)))


def utc_iso_text(ts: Column) -> Column:
    """Render an instant as ``yyyy-MM-ddTHH:mm:ss.ffffff`` in UTC.

    A zero fraction is left out (``...:05`` rather than ``...:05.000000``),
    the way Python's ``datetime.isoformat`` writes it.
    """
    us = F.unix_micros(ts)
    tod = F.pmod(us, F.lit(_DAY_US))
    secs = F.floor(tod / F.lit(1_000_000))
    frac = F.pmod(tod, F.lit(1_000_000))

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    clock = F.concat_ws(
        ":",
        two(F.floor(secs / 3600)),
        two(F.floor(F.pmod(secs, F.lit(3600)) / 60)),
        two(F.pmod(secs, F.lit(60))),
    )
    text = F.concat(utc_date(ts).cast("string"), F.lit("T"), clock)
    return F.when(ts.isNull(), F.lit(None).cast("string")).otherwise(
        F.when(frac == 0, text).otherwise(F.concat(text, F.lit("."), F.lpad(frac.cast("string"), 6, "0")))
    )


def parse_iso_utc(text: Column) -> Column:
    """Parse ISO-8601 text with a zone suffix (``2026-03-01T02:02:17.146Z``).

    Text that does not parse gives null instead of an error.
    """
    return F.coalesce(
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
    )
