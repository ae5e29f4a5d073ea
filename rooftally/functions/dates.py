"""Date helpers for weeks, months and lookups in a property's date arrays."""

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from rooftally.functions.text import as_column

DAYS_PER_WEEK = 7

DateLike = dt.date | str


def parse_date(value: DateLike) -> dt.date:
    """Parse a date argument; strings must be valid ``YYYY-MM-DD`` dates."""
    error_message = f"Expected a real day as YYYY-MM-DD, not {value!r}"
    if not re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", str(value)):
        raise ValueError(error_message)
    try:
        return dt.date.fromisoformat(str(value))
    except ValueError as error:
        raise ValueError(error_message) from error


def date_literal(value: DateLike) -> Column:
    """Validate a date and return it as a literal column, independent of the time zone."""
    return F.lit(str(parse_date(value))).cast("date")


def prior_week(week: DateLike) -> dt.date:
    """Return the date exactly one week earlier."""
    return parse_date(week) - dt.timedelta(days=DAYS_PER_WEEK)


def shift_dates(dates: set[str], offset: int) -> set[str]:
    """Shift ``YYYY-MM-DD`` dates by ``offset`` days, dropping out-of-range results."""
    ordinals = (parse_date(date).toordinal() + offset for date in dates)
    return {
        str(dt.date.fromordinal(n))
        for n in ordinals
        if 1 <= n <= dt.date.max.toordinal()
    }


def month_label(date: Column | str) -> Column:
    """Format a date as ``YYYY-MM``."""
    # Truncating the ISO string avoids date_format's implicit cast to a zoned timestamp.
    return F.substring_index(as_column(date).cast("string"), "-", 2)


def week_offset_window(keys: Sequence[Column | str], weeks: int) -> WindowSpec:
    """Return a window over rows with the same keys and a ``date`` exactly ``weeks`` weeks later."""
    days = weeks * DAYS_PER_WEEK
    return (
        Window.partitionBy(*keys).orderBy(F.unix_date("date")).rangeBetween(days, days)
    )


def first_date_on_or_after(dates: Column | str, start: Column | str) -> Column:
    """Return the earliest date in the array on or after ``start``, or null if there is none."""
    return F.array_min(F.filter(dates, lambda date: date >= as_column(start)))


def first_date_after(dates: Column | str, start: Column | str) -> Column:
    """Return the earliest date in the array after ``start``, or null if there is none."""
    return F.array_min(F.filter(dates, lambda date: date > as_column(start)))


def earliest_event(**event_dates: Column) -> Column:
    """Return a struct with the earliest event's ``day`` and ``name``, or null if none has a date.

    Ties are broken by argument order.
    """
    events = []
    for rank, (name, date) in enumerate(event_dates.items()):
        event = F.struct(
            date.alias("day"), F.lit(rank).alias("rank"), F.lit(name).alias("name")
        )
        events.append(F.when(date.isNotNull(), event))
    return F.least(*events)
