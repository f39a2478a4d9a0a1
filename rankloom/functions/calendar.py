"""UTC date helpers that are independent of the session time zone."""

from __future__ import annotations

from calendar import monthrange
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
)

_MICROS_PER_DAY = 86_400_000_000


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(timestamp)
    day_micros = lit(_MICROS_PER_DAY)
    return date_from_unix_date(
        call_function("div", micros - pmod(micros, day_micros), day_micros).cast("int")
    )


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return trunc(utc_day(timestamp), "week")


def utc_month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def utc_month_bounds(month: date) -> tuple[Column, Column]:
    """Return the ``[start, end)`` timestamps of a UTC month as constants, allowing predicate pushdown."""
    first_day = (month.replace(day=1) - date(1970, 1, 1)).days
    start, end = (
        day * _MICROS_PER_DAY
        for day in (first_day, first_day + monthrange(month.year, month.month)[1])
    )
    return timestamp_micros(lit(start)), timestamp_micros(lit(end))
