"""Date and instant helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def month_boundaries(start: Column, end: Column) -> Column:
    """Calendar-month boundaries crossed from ``start`` to ``end``.

    2024-01-15 to 2025-01-14 gives 12; 2023-03-01 to 2024-02-29 gives 11.
    Negative when ``end`` precedes ``start``; NULL when either is NULL.
    """
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast("int")


def month_floor(d: Column) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(d, "month")


def days_between(start: Column, end: Column) -> Column:
    """Signed whole days from ``start`` to ``end``."""
    return F.datediff(end, start)


def day_of_instant(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` with microsecond precision, as a double."""
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / F.lit(1_000_000.0)


def add_months(d: dt.date, months: int) -> dt.date:
    """First-of-month date ``months`` after the month of ``d``."""
    index = d.year * 12 + (d.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1)


def month_window(as_of: dt.date, lookback_months: int) -> tuple[dt.date, dt.date]:
    """First and last month (first days) of the snapshot window.

    The window runs from ``lookback_months`` before ``as_of``'s month through that
    month itself: ``lookback_months + 1`` months in all.
    """
    current = dt.date(as_of.year, as_of.month, 1)
    return add_months(current, -lookback_months), current


def window_months(as_of: dt.date, lookback_months: int) -> list[dt.date]:
    """All first-of-month dates of the snapshot window, oldest first."""
    first, _ = month_window(as_of, lookback_months)
    return [add_months(first, i) for i in range(lookback_months + 1)]
