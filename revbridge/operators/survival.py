"""How long subscriptions last, counting those still running for as long as they were observed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revbridge.functions.dates import days_between


def subscription_survival(accounts: DataFrame, subscriptions: DataFrame, as_of: dt.date) -> DataFrame:
    """Kaplan-Meier estimate of the share of subscriptions not yet canceled, by segment and days billed.

    A subscription counts up to its end or to ``as_of``; one that isn't canceled by then drops
    out without an event.  It counts in each distinct segment of its account.  Subscriptions are
    counted by account and duration before segments are joined, and by segment and duration before
    anything is put in order, so the ordered part has one row for each day at most.
    """
    start, end, today = F.col("subscription_start_date"), F.col("subscription_end_date"), F.lit(as_of)
    observed = (
        subscriptions.select("subscription_id", "account_id", "status", "subscription_start_date", "subscription_end_date")
        .distinct()
        .where((start < end) & (start < today))
        .select(
            "account_id",
            days_between(start, F.least(end, today)).alias("duration_days"),
            F.coalesce((F.col("status") == "Canceled") & (end <= today), F.lit(False)).alias("is_canceled"),
        )
    )
    by_account = observed.groupBy("account_id", "duration_days").agg(
        F.count(F.lit(1)).alias("ended"), F.count_if("is_canceled").alias("canceled")
    )
    by_day = (
        by_account.join(accounts.select("account_id", "segment").distinct(), "account_id", "left")
        .groupBy("segment", "duration_days")
        .agg(F.sum("ended").alias("ended"), F.sum("canceled").alias("canceled"))
    )
    longer = Window.partitionBy("segment").orderBy(F.desc("duration_days"))
    shorter = Window.partitionBy("segment").orderBy("duration_days")
    return (
        by_day.withColumn("at_risk", F.sum("ended").over(longer))
        .where("canceled > 0")
        .select(
            "segment",
            "duration_days",
            "at_risk",
            "canceled",
            F.product(1 - F.col("canceled") / F.col("at_risk")).over(shorter).alias("survival"),
        )
    )
