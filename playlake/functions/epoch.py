"""Extract date and time parts from epoch milliseconds.

Parts are computed directly from the epoch value, so they are in UTC regardless of the session or
system time zone. The result is null if the input is null or outside the timestamp range, such as
a value in nanoseconds.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from playlake.functions.columns import ColumnOrName, as_column

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Spark stores timestamps as 64-bit microseconds, which overflow just above this limit.
_MAX_EPOCH_MS = 9 * 10**15


def is_valid_epoch_ms(millis: ColumnOrName) -> Column:
    return as_column(millis).between(-_MAX_EPOCH_MS, _MAX_EPOCH_MS)


def epoch_ms_to_timestamp(millis: ColumnOrName) -> Column:
    return F.when(is_valid_epoch_ms(millis), F.timestamp_millis(millis))


def period(millis: ColumnOrName, duration_ms: int) -> Column:
    """Return the index of the tumbling window of length ``duration_ms``; window 0 starts at the epoch."""
    return F.floor(as_column(millis) / duration_ms)


def period_start(millis: ColumnOrName, duration_ms: int) -> Column:
    return period(millis, duration_ms) * duration_ms


def date(millis: ColumnOrName) -> Column:
    return F.when(
        is_valid_epoch_ms(millis), F.date_from_unix_date(period(millis, DAY_MS))
    )


def hour(millis: ColumnOrName) -> Column:
    return F.when(
        is_valid_epoch_ms(millis), F.pmod(period(millis, HOUR_MS), 24).cast("int")
    )


def day(millis: ColumnOrName) -> Column:
    return F.dayofmonth(date(millis))


def week(millis: ColumnOrName) -> Column:
    """Return the ISO week number (1 to 53). The last days of December can fall in week 1."""
    return F.weekofyear(date(millis))


def month(millis: ColumnOrName) -> Column:
    return F.month(date(millis))


def year(millis: ColumnOrName) -> Column:
    return F.year(date(millis))


def weekday(millis: ColumnOrName) -> Column:
    """Return the abbreviated English day name, ``Mon`` to ``Sun``."""
    return F.dayname(date(millis))


def week_start(millis: ColumnOrName) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(date(millis), "week")


def month_start(millis: ColumnOrName) -> Column:
    return F.trunc(date(millis), "month")


def midnight_ms(utc_date: datetime.date) -> int:
    """Return the start of the given UTC date in epoch milliseconds."""
    return (utc_date - datetime.date(1970, 1, 1)).days * DAY_MS
