"""Timestamps sent as text.

The service sends instants in four forms: UTC with ``Z``, an offset such as
``+13:00``, zoneless (read as UTC) and date only.  Blank, ``0000-00-00 ...`` and
other junk read as missing.  Parsing appends an explicit zone first, so the
result never depends on the session time zone; UTC days are computed from epoch
seconds for the same reason.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsync.functions.text import col_

# The fixed clock every job uses in place of the wall clock.
DEFAULT_AS_OF = _dt.datetime(2027, 1, 1, tzinfo=_dt.timezone.utc)


def parse_instant(c: Column | str) -> Column:
    """TIMESTAMP of a text instant in any of the four forms; null when it does not parse."""
    s = F.trim(col_(c))
    normalised = (
        F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.concat(s, F.lit("T00:00:00Z")))
        .when(s.rlike(r"(Z|[+-]\d{2}:?\d{2})$"), s)
        .otherwise(F.concat(s, F.lit("Z")))
    )
    return F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}"), F.try_to_timestamp(normalised))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_(ts)) / F.lit(86400)).cast("int"))


def text_utc_day(c: Column | str) -> Column:
    return utc_day(parse_instant(c))


def as_of_literal(as_of: _dt.datetime | None = None) -> Column:
    a = as_of or DEFAULT_AS_OF
    if a.tzinfo is None:
        a = a.replace(tzinfo=_dt.timezone.utc)
    return F.timestamp_seconds(F.lit(int(a.timestamp())))


def as_of_day(as_of: _dt.datetime | None = None) -> Column:
    return utc_day(as_of_literal(as_of))
