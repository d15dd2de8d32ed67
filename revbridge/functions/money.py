"""Exact decimal money arithmetic.

Amounts stay decimals end to end; ``round`` on a decimal rounds half away from
zero, which is the rounding the revenue rules use.  Doubles never appear.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(16,2)"
ANNUAL_TYPE = "decimal(18,2)"


def to_money(c: Column) -> Column:
    """Cast to decimal(16,2)."""
    return c.cast(MONEY_TYPE)


def expected_mrr(amount: Column, term_months: Column) -> Column:
    """Contract value per month, rounded half away from zero to cents.

    NULL when the term is zero or NULL.  ``amount`` is the whole contract's value.
    """
    return to_money(F.round(amount / F.nullif(term_months, F.lit(0)), 2))


def annualize(mrr: Column, type_name: str = ANNUAL_TYPE) -> Column:
    """Monthly amount times twelve."""
    return (mrr * F.lit(12)).cast(type_name)


def leaked_revenue(mrr: Column, days: Column) -> Column:
    """MRR prorated over 30-day months: ``mrr * round(days / 30, 6)`` to cents.

    The day ratio is rounded to six places first, so 100 days at 18750.00 gives
    a ratio of 3.333333 and 62499.99, not 62500.00.
    """
    ratio = F.round(days.cast("decimal(10,0)") / F.lit(Decimal("30")), 6)
    return to_money(F.round(mrr * ratio, 2))
