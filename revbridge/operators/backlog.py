"""Value of won contracts as it is booked, earned and still to be earned."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revbridge.functions.dates import month_boundaries, month_floor, month_window
from revbridge.operators.marts import month_spine

TOTAL = "decimal(38,2)"


def earned_after(amount: Column, months: Column, term: Column) -> Column:
    """Part of a contract's value earned in its first ``months`` months, rounded half away from zero to cents."""
    served = F.greatest(F.lit(0), F.least(months, term))
    return F.round(amount * served / term, 2).cast("decimal(18,2)")


def contract_backlog(opportunities: DataFrame, as_of: dt.date, lookback_months: int) -> DataFrame:
    """Monthly roll-forward of contract value over the snapshot window, from staged deals.

    A deal's value is earned evenly over its term, the month it closed counting in full.
    ``opening_backlog + booked - earned = closing_backlog`` holds in every month, and a deal's
    months add up to its value to the cent.  Deals with equal month, value and term are counted
    together before they are spread over months.
    """
    first, last = month_window(as_of, lookback_months)
    value, term = F.col("total_contract_value"), F.col("contract_term_months")
    deals = (
        opportunities.where(F.col("is_won") & F.col("close_date").isNotNull() & value.isNotNull() & (term > 0))
        .select("opportunity_id", month_floor(F.col("close_date")).alias("close_month"), value.alias("value"), term.alias("term"))
        .distinct()
        .groupBy("close_month", "value", "term")
        .agg(F.count(F.lit(1)).alias("deals"))
    )
    start = F.greatest("close_month", F.lit(first))
    months = deals.where(start <= F.lit(last)).select(
        "*", F.explode(F.sequence(start, F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("report_month")
    )
    served = month_boundaries(F.col("close_month"), F.col("report_month")) + 1

    def earned(by: Column) -> Column:
        return earned_after(F.col("value"), by, F.col("term"))

    is_new = F.col("close_month") == F.col("report_month")
    parts = {
        "opening_backlog": F.when(~is_new, F.col("value") - earned(served - 1)).otherwise(F.lit(0)),
        "booked": F.when(is_new, F.col("value")).otherwise(F.lit(0)),
        "earned": earned(served) - earned(served - 1),
        "closing_backlog": F.col("value") - earned(served),
        "due_in_12_months": earned(served + 12) - earned(served),
    }
    totals = months.groupBy("report_month").agg(*[F.sum(part * F.col("deals")).alias(name) for name, part in parts.items()])
    spine = month_spine(opportunities.sparkSession, as_of, lookback_months)
    return spine.join(totals, "report_month", "left").select(
        "report_month", *[F.coalesce(name, F.lit(0)).cast(TOTAL).alias(name) for name in parts]
    )
