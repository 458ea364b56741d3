"""Parsing of ISO 8601 date and date-time text into instants."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Accepted text: a date, or a date and time with `T` or a space between them,
# an optional fraction, and an optional offset written +hh:mm, +hhmm or Z.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?([+-]\d{2}:?\d{2}|Z)?)?$"
_DATE_ONLY = r"^\d{4}-\d{2}-\d{2}$"
_HAS_OFFSET = r"([+-]\d{2}:?\d{2}|Z)$"


def parse_iso_instant(c) -> Column:
    """Instant of ISO date or date-time text; no offset means UTC; anything else NULL.

    Digit-only epoch values, free text and impossible dates give NULL, never an
    error. The result does not depend on the session time zone.
    """
    s = F.col(c) if isinstance(c, str) else c
    with_time = F.when(s.rlike(_DATE_ONLY), F.concat(s, F.lit("T00:00:00"))).otherwise(s)
    with_zone = F.when(with_time.rlike(_HAS_OFFSET), with_time).otherwise(F.concat(with_time, F.lit("Z")))
    return F.when(s.rlike(ISO_INSTANT), with_zone.try_cast("timestamp"))
