"""Proposals for billing rows that lost the reference to their deal."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revbridge.functions.dates import days_between
from revbridge.functions.money import expected_mrr, to_money
from revbridge.functions.text import trim_lower
from revbridge.schemas import STAGE_WON

MAX_DAYS = 5
MAX_DIFFERENCE = Decimal("0.05")


def unlinked_subscriptions(opportunities: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Subscriptions whose reference names no deal, even without regard to case and outer white space."""
    deals = opportunities.select(trim_lower(F.col("opportunity_id")).alias("deal")).distinct()
    rows = subscriptions.select(
        "subscription_id", "account_id", "subscription_start_date", to_money(F.col("mrr")).alias("mrr"), "crm_opportunity_id"
    ).distinct()
    return rows.join(deals, trim_lower(F.col("crm_opportunity_id")) == F.col("deal"), "left_anti").drop("crm_opportunity_id")


def unbilled_deals(opportunities: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Won deals to which no subscription refers, compared in the same way, with their expected MRR."""
    references = subscriptions.select(trim_lower(F.col("crm_opportunity_id")).alias("reference")).distinct()
    won = opportunities.where(F.col("stage_name") == STAGE_WON).select(
        "opportunity_id",
        "account_id",
        "close_date",
        expected_mrr(to_money(F.col("amount")), F.col("contract_term_months")).alias("crm_expected_mrr"),
    )
    return won.distinct().join(references, trim_lower(F.col("opportunity_id")) == F.col("reference"), "left_anti")


def _buckets(day: Column, amount: Column) -> tuple[Column, Column]:
    """Numbers of the time span and price span a row falls into; each is as long as the distance allowed."""
    days = F.floor(F.unix_date(day) / MAX_DAYS)
    return days.cast("long"), F.floor(amount / F.lit(MAX_DIFFERENCE)).cast("long")


def propose_deals(opportunities: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Pairs of an unlinked subscription and an unbilled deal of one account that are close in date and price.

    Rows at most ``MAX_DAYS`` and ``MAX_DIFFERENCE`` apart lie in the same or in neighbouring
    buckets of date and amount.  Deals are copied into the nine buckets around them, so the join
    is one on equal keys, and an account with a large share of all rows spreads over its buckets.
    ``is_certain`` marks pairs in which neither side has another partner.  A NULL account, date or
    amount gives no pair.
    """
    day, price = _buckets(F.col("subscription_start_date"), F.col("mrr"))
    loose = unlinked_subscriptions(opportunities, subscriptions).select("*", day.alias("day"), price.alias("price"))
    day, price = _buckets(F.col("close_date"), F.col("crm_expected_mrr"))
    around = [F.lit(step).cast("long") for step in (-1, 0, 1)]
    deals = (
        unbilled_deals(opportunities, subscriptions)
        .select("*", F.explode(F.array(*[day + step for step in around])).alias("day"), price.alias("own_price"))
        .select("*", F.explode(F.array(*[F.col("own_price") + step for step in around])).alias("price"))
    )
    close = (F.abs(days_between(F.col("close_date"), F.col("subscription_start_date"))) <= MAX_DAYS) & (
        F.abs(F.col("mrr") - F.col("crm_expected_mrr")) <= F.lit(MAX_DIFFERENCE)
    )
    pairs = loose.join(deals, ["account_id", "day", "price"]).where(close)
    both = pairs.select(
        "subscription_id",
        "opportunity_id",
        "account_id",
        "mrr",
        "crm_expected_mrr",
        F.count(F.lit(1)).over(Window.partitionBy("subscription_id")).alias("deals_for_subscription"),
        F.count(F.lit(1)).over(Window.partitionBy("opportunity_id")).alias("subscriptions_for_deal"),
    )
    return both.withColumn("is_certain", (F.col("deals_for_subscription") == 1) & (F.col("subscriptions_for_deal") == 1))
