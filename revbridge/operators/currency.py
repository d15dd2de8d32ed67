"""Revenue in US dollars at each month's exchange rate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revbridge.functions.dates import month_floor, month_window
from revbridge.operators.marts import live_months


def monthly_rates(rates: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The rate in force on the first day of each month from ``first`` to ``last``, by currency.

    That is the latest known rate up to that day, however old.  Rates are reduced to one for each
    currency and month before they are carried forward over months without any.
    """
    day = F.col("rate_date")
    from_month = F.when(day == month_floor(day), day).otherwise(F.add_months(month_floor(day), 1))
    newest = (
        rates.where("usd_rate is not null and currency is not null and rate_date is not null")
        .groupBy("currency", from_month.alias("from_month"))
        .agg(F.max_by("usd_rate", "rate_date").alias("usd_rate"))
    )
    following = F.lead("from_month").over(Window.partitionBy("currency").orderBy("from_month"))
    start = F.greatest("from_month", F.lit(first))
    end = F.least(F.add_months(F.coalesce("following", F.lit(dt.date(9999, 1, 1))), -1), F.lit(last))
    held = newest.withColumn("following", following).where(start <= end)
    return held.select("currency", F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).alias("report_month"), "usd_rate")


def snapshot_in_dollars(
    opportunities: DataFrame, subscriptions: DataFrame, rates: DataFrame, as_of: dt.date, lookback_months: int
) -> DataFrame:
    """The monthly snapshot's rows with their amounts in dollars, both tables staged.

    A missing currency counts as dollars.  The rate is that of the month's first day, whatever the
    case of the currency code; without one the dollar amount is NULL.  Repeated rates change nothing.
    """
    deals = opportunities.select("opportunity_id")
    billed = subscriptions.join(deals, subscriptions["crm_opportunity_id"] == deals["opportunity_id"])
    months = live_months(billed, as_of, lookback_months)
    code = F.coalesce(F.upper("currency_code"), F.lit("USD"))
    month_rates = monthly_rates(rates, *month_window(as_of, lookback_months)).withColumnRenamed("report_month", "rate_month")
    # Dollar rows, nearly all of them, need no rate: their own ids as keys spread them over tasks.
    keyed = months.withColumn("in_dollars", code == "USD").withColumn(
        "key", F.when(F.col("in_dollars"), F.col("subscription_id")).otherwise(code)
    )
    priced = keyed.join(month_rates, (F.col("key") == F.col("currency")) & (F.col("report_month") == F.col("rate_month")), "left")
    rate = F.when(F.col("in_dollars"), F.lit(1)).otherwise(F.col("usd_rate")).cast("decimal(18,8)")
    return priced.select(
        "report_month",
        "subscription_id",
        "opportunity_id",
        "currency_code",
        "mrr_amount",
        rate.alias("usd_rate"),
        F.round(F.col("mrr_amount") * rate, 2).cast("decimal(38,2)").alias("mrr_usd"),
    )
