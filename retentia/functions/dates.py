"""Date and time arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

import calendar
from datetime import date, datetime
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit

SECONDS_PER_DAY = 86_400

Moment = TypeVar("Moment", date, datetime)


def timestamp_literal(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the fractional seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (end - start).cast("decimal(18,6)").cast("double")


def elapsed_days(start: Column, end: Column) -> Column:
    """Return the number of 24-hour days from ``start`` to ``end``, rounded down (-4 hours gives -1)."""
    return floor(elapsed_seconds(start, end) / SECONDS_PER_DAY)


def subtract_months(value: Moment, months: int) -> Moment:
    """Subtract ``months`` calendar months, clamping the day to the end of the resulting month."""
    year, month_index = divmod(value.year * 12 + value.month - 1 - months, 12)
    last_day = calendar.monthrange(year, month_index + 1)[1]
    return value.replace(year=year, month=month_index + 1, day=min(value.day, last_day))


def period_start(as_of: datetime, months: int) -> Column:
    """Return midnight on the date ``months`` calendar months before ``as_of``."""
    return timestamp_literal(subtract_months(as_of.date(), months))


def month_starts(as_of: datetime, months: int) -> list[date]:
    """Return the first day of each of the last ``months`` months, including the ``as_of`` month, oldest first."""
    latest_month = as_of.date().replace(day=1)
    return [subtract_months(latest_month, offset) for offset in reversed(range(months))]
