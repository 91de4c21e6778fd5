"""Date and timestamp helpers, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    dayofmonth,
    hour,
    month,
    timestamp_add,
    weekday,
    weekofyear,
    when,
)

from fareguard.functions.text import is_full_match

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"


def parse_day(text: Column) -> Column:
    """Parse a year-month-day date with optional zero padding. Return null if invalid."""
    return when(is_full_match(text, DATE_PATTERN), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """A real time written ``2025-03-04T12:30:05``, or with a space for the ``T``; otherwise null."""
    return when(is_full_match(text, TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def week_end(date: Column | str) -> Column:
    """Return the Sunday that ends the date's Monday-to-Sunday week."""
    return date_add(date, 6 - weekday(date))


def hour_start(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. ``date_trunc`` would convert it through the session time zone."""
    return timestamp_add(
        "HOUR", hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def calendar_features(date: Column | str) -> dict[str, Column]:
    """Return expressions for the day of the month, ISO week number and month."""
    return {"day": dayofmonth(date), "week": weekofyear(date), "month": month(date)}
