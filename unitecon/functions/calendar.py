"""Calendar helpers on zone-less timestamps.

All event times are ``timestamp_ntz``, so converting them to dates involves no
session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_date(col: Column | str) -> Column:
    """Calendar date of a zone-less timestamp (``time::DATE``)."""
    return F.to_date(col)


def iso_weekday(date: Column | str) -> Column:
    """ISO day of week as ``int``: Monday is 1, Sunday is 7."""
    return (F.weekday(date) + F.lit(1)).cast("int")


def padded_weekday_name(date: Column | str) -> Column:
    """English day name right-padded with blanks to nine characters.

    ``'Monday   '``, ``'Wednesday'``: the fixed-width form of PostgreSQL's
    ``to_char(date, 'Day')``.
    """
    return F.rpad(F.date_format(date, "EEEE"), 9, " ")


def in_month(date: Column | str, month: int) -> Column:
    """True when the date falls in the given month number of any year."""
    return F.month(date) == F.lit(month)


def as_date(value: dt.date | str) -> dt.date:
    """Accept ``datetime.date`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)
