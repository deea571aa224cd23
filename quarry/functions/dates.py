"""Dates held as text, and epoch seconds.

Exports keep dates as text (``yyyy-MM-dd 00:00:00.0`` for orders,
``MM/dd/yyyy hh:mm:ss AM`` for incidents). Each parser checks the shape with
a regular expression and then uses a ``try`` cast, so malformed or impossible
dates become NULL instead of failing the job under ANSI mode. None of them
depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions._cols import as_col

_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_US_DAY = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def iso_day(text) -> Column:
    """The calendar date written ``yyyy-MM-dd`` in the first 10 characters."""
    head = F.substring(as_col(text), 1, 10)
    return F.when(head.rlike(_ISO_DAY), head.try_cast("date"))


def us_day(text) -> Column:
    """The calendar date written ``MM/dd/yyyy`` in the first 10 characters."""
    head = F.substring(as_col(text), 1, 10)
    iso = F.concat(F.substring(head, 7, 4), F.lit("-"), F.substring(head, 1, 2),
                   F.lit("-"), F.substring(head, 4, 2))
    return F.when(head.rlike(_US_DAY), iso.try_cast("date"))


_US_TIME = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M$"


def us_timestamp(text) -> Column:
    """A ``MM/dd/yyyy hh:mm:ss AM`` time as a zone-free timestamp.

    The fields are rearranged into ISO text and cast without a time zone, so
    a wall-clock time inside a daylight-saving gap of the session zone keeps
    its value. Hours outside 01-12 and impossible dates give NULL.
    """
    t = as_col(text)
    hour = F.substring(t, 12, 2).try_cast("int")
    hour24 = F.pmod(hour, F.lit(12)) + F.when(F.substring(t, 21, 2) == "PM", 12).otherwise(0)
    iso = F.format_string("%s-%s-%s %02d:%s:%s", F.substring(t, 7, 4), F.substring(t, 1, 2),
                          F.substring(t, 4, 2), hour24, F.substring(t, 15, 2),
                          F.substring(t, 18, 2))
    valid = t.rlike(_US_TIME) & (hour >= 1) & (hour <= 12)
    return F.when(valid, iso.try_cast("timestamp_ntz"))


def month_key(day) -> Column:
    """Integer ``yyyyMM`` of a date."""
    d = as_col(day)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def text_to_epoch(text) -> Column:
    """Seconds since 1970-01-01 00:00:00 of an ISO time text read as UTC.

    ``2013-06-01 00:00:00.0`` parses with its fraction of a second; the
    result is whole seconds. Text that is not such a time gives NULL.
    """
    ts = as_col(text).try_cast("timestamp_ntz")
    return F.timestamp_diff("SECOND", _epoch(), ts).cast("bigint")


def epoch_seconds(ts) -> Column:
    """Seconds since the epoch of a zone-free timestamp."""
    return F.timestamp_diff("SECOND", _epoch(), as_col(ts)).cast("bigint")


def date_from_epoch(seconds) -> Column:
    """The UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(as_col(seconds) / 86400).cast("int"))


def epoch_to_text(seconds, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Epoch seconds formatted as UTC text."""
    ts = F.timestamp_add("SECOND", as_col(seconds), _epoch())
    return F.date_format(ts, fmt)
