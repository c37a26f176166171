"""Timestamp and date helpers that are independent of the session time zone."""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    current_date,
    date_from_unix_date,
    floor,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND

# ISO-8601 date and time, with up to six fractional-second digits and a mandatory UTC offset.
ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"
)


def parse_iso_timestamp(col_name: str) -> Column:
    """Parse an ISO-8601 string column as a timestamp, returning null for other formats and invalid dates.

    A plain cast would also accept dates and times without an offset, and assume the session time zone.
    """
    value = col(col_name)
    return when(value.rlike(ISO_TIMESTAMP_PATTERN), value.try_cast("timestamp"))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def truncate_to_utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(floor(unix_seconds(timestamp) / 3_600) * 3_600)


def date_or_today(day: date | None) -> Column:
    """Return ``day`` as a literal column, or the current date at query time if it is None."""
    return current_date() if day is None else lit(day)


def month_end(year: int, month: int) -> date:
    """Return the last day of a month."""
    return date(year, month, calendar.monthrange(year, month)[1])


def shift_months(day: date, months: int) -> date:
    """Shift a date forwards or backwards by ``months``. A month end maps to the end of the target month."""
    year, month_index = divmod(day.year * 12 + day.month - 1 + months, 12)
    last_day = month_end(year, month_index + 1)
    return (
        last_day
        if day == month_end(day.year, day.month)
        else last_day.replace(day=min(day.day, last_day.day))
    )
