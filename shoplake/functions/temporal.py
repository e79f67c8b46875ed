"""Date and time parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.functions.text import _col

# A day ``yyyy-MM-dd``, alone or followed by a space or ``T`` and a time of day.
DAY_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)?\z"

# An ISO local date-time with seconds and at most six fraction digits.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?\z"


def parse_day(c: Column | str) -> Column:
    """Text -> ``date``, discarding any time of day.

    Only text that starts with a valid ``yyyy-MM-dd`` (impossible days such
    as 2024-02-30 are invalid), alone or followed by a space or ``T`` and a
    time, is read; ``dd/MM/yyyy``, padded or empty text gives NULL.
    """
    return F.regexp_extract(_col(c), DAY_PATTERN, 1).try_cast("date")


def parse_event_time(c: Column | str) -> Column:
    """ISO local date-time text, read as UTC wall-clock time -> ``timestamp``.

    ``T`` or a space may separate date and time; a fraction of up to six
    digits is kept. Any other text (``dd/MM/yyyy HH:mm:ss``, a bare date)
    gives NULL. The result does not depend on the session time zone.
    """
    c = _col(c)
    return F.when(c.rlike(EVENT_TIME_PATTERN), F.concat(c, F.lit("Z")).try_cast("timestamp"))


def month_start(c: Column | str) -> Column:
    """First day of the calendar month."""
    return F.trunc(_col(c), "month")


def calendar_parts(c: Column | str) -> list[Column]:
    """Day of month, ISO week, month, year and weekday (1 = Sunday).

    The ISO week is paired with the calendar year of the date, not the year
    of its ISO week, so 2024-12-30 is week 1 of year 2024.
    """
    c = _col(c)
    return [
        F.dayofmonth(c).alias("day"),
        F.weekofyear(c).alias("iso_week"),
        F.month(c).alias("month"),
        F.year(c).alias("year"),
        F.dayofweek(c).alias("day_of_week"),
    ]
