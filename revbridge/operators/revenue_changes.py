"""What the change feed did to active revenue: by reason, by close, and to subscriptions due for renewal."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revbridge.functions.dates import day_of_instant, month_floor

TOTAL = "decimal(38,2)"


def active_mrr() -> Column:
    """MRR that a billing state earns: that of an active subscription, a missing amount counting as 0."""
    return F.when(F.col("status") == "Active", F.coalesce("mrr", F.lit(0))).otherwise(F.lit(0)).cast("decimal(16,2)")


def _total(amount: str | Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL)


def mrr_change_by_reason(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Active MRR gained and lost by month, kind of change and stated reason.

    ``changes`` has one row per change with its ``change_reason``.  A change's effect is the active
    MRR after it minus that before it, which is 0 before a subscription exists and after a delete;
    so all effects add up to the difference between the merged state and the extract.
    """
    columns = ["change_id", "changed_at", "change_type", "change_reason"]
    nothing = [F.lit(None).cast(changes.schema[c].dataType).alias(c) for c in columns]
    states = base.select("subscription_id", *nothing, active_mrr().alias("active")).unionByName(
        changes.select("subscription_id", *columns, active_mrr().alias("active"))
    )
    order = Window.partitionBy("subscription_id").orderBy(F.asc_nulls_first("changed_at"), F.asc_nulls_first("change_id"))
    effect = F.col("active") - F.coalesce(F.lag("active").over(order), F.lit(0))
    effects = states.withColumn("effect", effect).where("change_id is not null")
    keys = ["change_month", "change_type", "change_reason"]
    # First per subscription, then over subscriptions: no group collects its distinct ids in one place.
    per_subscription = (
        effects.withColumn("change_month", month_floor(day_of_instant(F.col("changed_at"))))
        .groupBy(*keys, "subscription_id")
        .agg(F.count(F.lit(1)).alias("changes"), F.sum("effect").alias("effect"))
    )
    return per_subscription.groupBy(*keys).agg(
        F.sum("changes").alias("changes"), F.count(F.lit(1)).alias("subscriptions"), _total("effect").alias("mrr_delta")
    )


def close_restatement(base: DataFrame, changes: DataFrame, closes: Sequence[dt.datetime]) -> DataFrame:
    """For each close, active MRR as it was known then and as later deliveries restate it.

    ``changes`` has one row per change with the ``received_at`` of its first delivery.  A close
    takes the changes that happened before it; those that also arrived before it were known.
    Every change is dealt to the closes it belongs to, so one pass over the feed serves them all.
    """
    spark = base.sparkSession
    at = F.explode(F.array(*[F.lit(close).cast("timestamp") for close in closes])).alias("close_at")
    columns = ["changed_at", "change_id", "received_at"]
    nothing = [F.lit(None).cast(changes.schema[c].dataType).alias(c) for c in columns]
    extract = base.select("subscription_id", *nothing, active_mrr().alias("active"))
    states = (
        extract.unionByName(changes.select("subscription_id", *columns, active_mrr().alias("active")))
        .select("*", at)
        .where(F.col("change_id").isNull() | (F.col("changed_at") < F.col("close_at")))
        .select(
            "close_at",
            "subscription_id",
            F.struct("changed_at", "change_id", "active").alias("state"),
            (F.col("change_id").isNull() | (F.col("received_at") < F.col("close_at"))).alias("known"),
        )
    )
    # The latest change wins; a struct orders the extract's NULL instant before all changes.
    amounts = states.groupBy("close_at", "subscription_id").agg(
        F.coalesce(F.max(F.when(F.col("known"), F.col("state")))["active"], F.lit(0)).alias("known"),
        F.max("state")["active"].alias("restated"),
        F.count_if(~F.col("known")).alias("late"),
    )
    totals = amounts.groupBy("close_at").agg(
        _total("known").alias("known_mrr"),
        _total("restated").alias("restated_mrr"),
        F.sum("late").alias("late_changes"),
        F.count_if(F.col("known") != F.col("restated")).alias("restated_subscriptions"),
    )
    none = {"known_mrr": TOTAL, "restated_mrr": TOTAL, "late_changes": "long", "restated_subscriptions": "long"}
    return spark.range(1).select(at).join(totals, "close_at", "left").select(
        "close_at", *[F.coalesce(name, F.lit(0)).cast(kind).alias(name) for name, kind in none.items()]
    )


def renewal_outcomes(accounts: DataFrame, base: DataFrame, merged: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """What became of the active subscriptions due to end from ``first`` to ``last``, by month and segment.

    A subscription is canceled if it is gone or canceled in ``merged``, renewed if it ends later
    there, and lapsed otherwise.  It counts once in each distinct segment of its account.
    """
    end = F.col("subscription_end_date")
    due = base.where((F.col("status") == "Active") & end.between(F.lit(first), F.lit(last))).select(
        "subscription_id", "account_id", end.alias("due_date"), F.col("mrr").alias("due_mrr")
    )
    now = merged.select("subscription_id", F.lit(True).alias("exists"), "status", end.alias("end_date"), "mrr")
    gone = F.col("exists").isNull() | F.coalesce(F.col("status") == "Canceled", F.lit(False))
    renewed = ~gone & F.coalesce(F.col("end_date") > F.col("due_date"), F.lit(False))
    counted = {
        "due": F.count(F.lit(1)),
        "renewed": F.count_if("is_renewed"),
        "canceled": F.count_if("is_canceled"),
        "due_mrr": F.sum("due_mrr"),
        "renewed_mrr": F.sum(F.when(F.col("is_renewed"), F.col("mrr"))),
    }
    # Summed by account before segments are joined, so a large account is one row for each month.
    by_account = (
        due.join(now, "subscription_id", "left")
        .select("*", gone.alias("is_canceled"), renewed.alias("is_renewed"), month_floor(F.col("due_date")).alias("due_month"))
        .groupBy("account_id", "due_month")
        .agg(*[total.alias(name) for name, total in counted.items()])
    )
    segments = accounts.select("account_id", "segment").distinct()
    return (
        by_account.join(segments, "account_id", "left")
        .groupBy("due_month", "segment")
        .agg(
            *[F.sum(name).alias(name) for name in ("due", "renewed", "canceled")],
            (F.sum("due") - F.sum("renewed") - F.sum("canceled")).alias("lapsed"),
            *[_total(name).alias(name) for name in ("due_mrr", "renewed_mrr")],
        )
        .withColumn("renewal_rate", F.col("renewed") / F.col("due"))
    )
