"""Column-level functions: money, dates and keys.  All are JVM expressions."""

from revbridge.functions.dates import (
    day_of_instant,
    days_between,
    month_boundaries,
    month_floor,
    month_window,
    seconds_between,
)
from revbridge.functions.keys import surrogate_key
from revbridge.functions.money import annualize, expected_mrr, leaked_revenue, to_money

__all__ = [
    "annualize",
    "day_of_instant",
    "days_between",
    "expected_mrr",
    "leaked_revenue",
    "month_boundaries",
    "month_floor",
    "month_window",
    "seconds_between",
    "surrogate_key",
    "to_money",
]
