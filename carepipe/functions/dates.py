"""Date and time expression builders.

Source dates arrive as strings in mixed formats (``2020-05-01``,
``2020-05-01T00:00:00Z``, ``...+01:00``, ``2020/05/01``, free text).  The
jobs read "the date" as the first ten characters in ``yyyy-MM-dd`` form and
treat anything else as unknown; they never fail on a bad value.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_RE = r"^\d{4}-\d{2}-\d{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date10(c) -> Column:
    """First ten characters read as ``yyyy-MM-dd``; null when not such a date."""
    head = F.substring(_col(c), 1, 10)
    return F.when(head.rlike(ISO_DATE_RE), F.try_to_date(head, "yyyy-MM-dd"))


def as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value)[:10])


def as_timestamp(value) -> _dt.datetime:
    """A UTC timestamp from a date, ISO string or datetime."""
    if isinstance(value, _dt.datetime):
        ts = value
    elif isinstance(value, _dt.date):
        ts = _dt.datetime(value.year, value.month, value.day)
    else:
        text = str(value).replace("Z", "+00:00")
        ts = _dt.datetime.fromisoformat(text)
    if ts.tzinfo is not None:
        ts = ts.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return ts


def lit_date(value) -> Column:
    return F.lit(as_date(value).isoformat()).cast("date")


def lit_timestamp(value) -> Column:
    return F.lit(as_timestamp(value).isoformat(sep=" ")).cast("timestamp")


def days_between(start, end) -> Column:
    """Whole days from ``start`` to ``end`` (dates)."""
    return F.datediff(_col(end), _col(start))


def hours_between(start, end) -> Column:
    """Hours with fractions from timestamp ``start`` to ``end``."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(3_600_000_000.0)


def seconds_between(start, end) -> Column:
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)


def utc_date(c) -> Column:
    """Date of a timestamp (sessions run in UTC, see carepipe.session)."""
    return F.to_date(_col(c))


def week_start_sunday(c) -> Column:
    """The Sunday on or before a date."""
    return F.date_sub(F.next_day(_col(c), "Sun"), 7)


ISO_8601 = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$"


def iso_timestamp(c) -> Column:
    """ISO-8601 text to a timestamp: a date alone or with a time to the minute or finer.

    ``Z`` or an offset names the zone; without one the time is UTC.  Digits
    beyond microseconds are cut off.
    """
    return F.when(_col(c).rlike(ISO_8601), _col(c).try_cast("timestamp"))
