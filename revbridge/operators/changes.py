"""The billing change feed: validation, de-duplication, merge and history.

The feed is at-least-once: a change can be delivered several times and late.
Every operator here is order-independent, so the same result comes out however
the feed is sliced or replayed:

* the merged state of a subscription is the maximum of its changes by
  ``(changed_at, change_id)`` over a base row that sorts below every change,
  which is associative, commutative and idempotent;
* history versions come from a window per subscription (a handful of rows per
  key), never from a global ordering.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revbridge.functions.dates import day_of_instant, seconds_between
from revbridge.schemas import CHANGE_TYPES, SUBSCRIPTION_STATE_COLUMNS

MERGED_COLUMNS = ["subscription_id", *SUBSCRIPTION_STATE_COLUMNS, "last_change_id", "last_changed_at"]


def invalid_reason() -> Column:
    """Why a feed row cannot be applied, or NULL when it can."""
    return (
        F.when(F.col("subscription_id").isNull(), F.lit("missing subscription_id"))
        .when(F.col("changed_at").isNull(), F.lit("missing changed_at"))
        .when(~F.coalesce(F.col("change_type").isin(CHANGE_TYPES), F.lit(False)), F.lit("unknown change_type"))
    )


def is_valid_change() -> Column:
    return invalid_reason().isNull()


def quarantine_rows(feed: DataFrame) -> DataFrame:
    """Invalid feed rows with the reason, repeats kept (usable on a stream)."""
    return feed.select(
        "change_id", "received_at", "subscription_id", "change_type", "changed_at", invalid_reason().alias("reason")
    ).where(F.col("reason").isNotNull())


def quarantine(feed: DataFrame) -> DataFrame:
    """Feed rows that cannot be applied, one per delivery, with the reason.

    Values inside valid rows (a negative MRR, an unknown status) are not reasons.
    """
    return quarantine_rows(feed).distinct()


def valid_changes(feed: DataFrame, *carried: str) -> DataFrame:
    """Applicable changes, one row per ``change_id`` (its first delivery).

    ``carried`` names further columns of that delivery to keep, such as ``received_at``.
    """
    cols = ["subscription_id", "change_type", "changed_at", *SUBSCRIPTION_STATE_COLUMNS]
    cols += [c for c in carried if c != "received_at"]
    first = feed.where(is_valid_change()).groupBy("change_id").agg(
        F.min(F.struct("received_at", *cols)).alias("c")
    )
    kept = [*cols, *(c for c in carried if c == "received_at")]
    return first.select("change_id", *[F.col(f"c.{c}").alias(c) for c in kept])


def delivery_dedup(feed: DataFrame) -> DataFrame:
    """One row per change with first and last arrival and the delivery count."""
    return feed.groupBy("change_id").agg(
        F.max("subscription_id").alias("subscription_id"),
        F.max("change_type").alias("change_type"),
        F.max("changed_at").alias("changed_at"),
        F.max("mrr").alias("mrr"),
        F.max("status").alias("status"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("deliveries"),
    )


def base_state(subscriptions: DataFrame) -> DataFrame:
    """The extract, one row per subscription id (its repeats are copies)."""
    return subscriptions.select("subscription_id", *SUBSCRIPTION_STATE_COLUMNS).distinct()


def _ranked(df: DataFrame, rank: int, with_change: bool) -> DataFrame:
    change_cols = (
        [F.col("changed_at"), F.col("change_id"), F.col("change_type")]
        if with_change
        else [F.lit(None).cast("timestamp"), F.lit(None).cast("bigint"), F.lit(None).cast("string")]
    )
    return df.select(
        "subscription_id",
        F.struct(
            F.lit(rank).alias("rank"),
            change_cols[0].alias("changed_at"),
            change_cols[1].alias("change_id"),
            change_cols[2].alias("change_type"),
            *[F.col(c) for c in SUBSCRIPTION_STATE_COLUMNS],
        ).alias("v"),
    )


def winning_state(base: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Per subscription, the base row or the latest change, whichever wins.

    One aggregate over the union: partial aggregation combines on every
    partition before the shuffle on ``subscription_id``.  The winner keeps its
    ``change_type`` so deletes can be told apart.
    """
    parts = _ranked(changes, 1, True)
    if base is not None:
        parts = _ranked(base, 0, False).unionByName(parts)
    return parts.groupBy("subscription_id").agg(F.max("v").alias("v"))


def merged_subscriptions(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Each subscription's current billing state after the feed.

    A winning delete removes the subscription; an insert or update for an id
    not in the extract adds it; ids without changes keep their extract row.
    ``last_change_id``/``last_changed_at`` name the winning change (NULL for
    extract rows).
    """
    won = winning_state(base, changes)
    return won.where(F.coalesce(F.col("v.change_type"), F.lit("")) != "delete").select(
        "subscription_id",
        *[F.col(f"v.{c}").alias(c) for c in SUBSCRIPTION_STATE_COLUMNS],
        F.col("v.change_id").alias("last_change_id"),
        F.col("v.changed_at").alias("last_changed_at"),
    )


def as_subscriptions(merged: DataFrame) -> DataFrame:
    """Merged state in the shape of the subscriptions extract."""
    return merged.select("subscription_id", *SUBSCRIPTION_STATE_COLUMNS)


HISTORY_COLUMNS = [
    "subscription_id",
    "change_id",
    "valid_from",
    "valid_to",
    "is_current",
    *SUBSCRIPTION_STATE_COLUMNS,
]


def subscription_history(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every subscription with its validity interval.

    The extract row opens the history (``valid_from`` NULL); each non-delete
    change adds a version from its ``changed_at``; a version ends at the
    subscription's next change of any type (by ``changed_at``, then
    ``change_id``).  Deletes close the version before them and add none.

    The successor is found without putting a subscription's whole history in
    one task: versions are ordered within (subscription, UTC day of the change),
    and the last version of a day takes the first change of the subscription's
    next day that has changes.  Those day heads are one row per subscription
    and day, from an aggregate combined before its shuffle.
    """
    b = base.select(
        "subscription_id",
        F.lit(None).cast("bigint").alias("change_id"),
        F.lit(None).cast("string").alias("change_type"),
        F.lit(None).cast("timestamp").alias("changed_at"),
        *SUBSCRIPTION_STATE_COLUMNS,
    )
    c = changes.select("subscription_id", "change_id", "change_type", "changed_at", *SUBSCRIPTION_STATE_COLUMNS)
    rows = b.unionByName(c).withColumn("day", day_of_instant(F.col("changed_at")))
    order = [F.asc_nulls_first("changed_at"), F.asc_nulls_first("change_id")]
    in_day = rows.withColumn(
        "next_in_day", F.lead("changed_at").over(Window.partitionBy("subscription_id", "day").orderBy(*order))
    )
    heads = rows.where(F.col("changed_at").isNotNull()).groupBy("subscription_id", "day").agg(
        F.min("changed_at").alias("head")
    )
    days = rows.select("subscription_id", "day").distinct().join(heads, ["subscription_id", "day"], "left")
    following = days.select(
        "subscription_id",
        "day",
        F.lead("head").over(Window.partitionBy("subscription_id").orderBy(F.asc_nulls_first("day"))).alias("next_day_head"),
    )
    f = following.withColumnRenamed("subscription_id", "f_sub").withColumnRenamed("day", "f_day")
    same = (F.col("subscription_id") == F.col("f_sub")) & F.col("day").eqNullSafe(F.col("f_day"))
    versions = in_day.join(f, same, "left").withColumn(
        "valid_to", F.coalesce(F.col("next_in_day"), F.col("next_day_head"))
    )
    return versions.where(F.coalesce(F.col("change_type"), F.lit("")) != "delete").select(
        "subscription_id",
        "change_id",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *SUBSCRIPTION_STATE_COLUMNS,
    )


def state_as_of(base: DataFrame, changes: DataFrame, at: dt.datetime) -> DataFrame:
    """Each subscription's version in force at instant ``at``: the merge of the changes up to then."""
    merged = merged_subscriptions(base, changes.where(F.col("changed_at") <= F.lit(at).cast("timestamp")))
    return merged.select("subscription_id", F.col("last_change_id").alias("change_id"), *SUBSCRIPTION_STATE_COLUMNS)


def _deliveries(feed: DataFrame) -> DataFrame:
    """One row per delivery: rows equal in (change_id, received_at) are copies."""
    return feed.select(
        "change_id", "received_at", "subscription_id", "change_type", "changed_at"
    ).distinct()


def late_arrivals(feed: DataFrame, limit: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Deliveries that arrived more than ``limit`` after the change happened."""
    limit_micros = int(limit.total_seconds() * 1_000_000)
    lag = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("changed_at"))
    return (
        _deliveries(feed)
        .where(F.col("changed_at").isNotNull() & (lag > F.lit(limit_micros)))
        .select(
            "change_id",
            "received_at",
            "subscription_id",
            "change_type",
            "changed_at",
            F.floor(lag / F.lit(60_000_000)).cast("bigint").alias("lateness_minutes"),
        )
    )


def lag_percentiles(feed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily p50/p95/p99 of delivery lag in seconds.

    ``percentile_approx`` keeps a bounded sketch per day and partition, so a day
    of any size costs constant memory; its rank error is at most 1/accuracy.
    """
    d = _deliveries(feed).where(F.col("changed_at").isNotNull())
    lag = seconds_between(F.col("changed_at"), F.col("received_at"))
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    return (
        d.groupBy(day_of_instant(F.col("changed_at")).alias("change_day"))
        .agg(F.count(F.lit(1)).alias("deliveries"), q.alias("q"))
        .select(
            "change_day",
            "deliveries",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p95"),
            F.col("q")[2].alias("p99"),
        )
    )


STATUS_ORDER = [
    "Zombie Subscription",
    "Missing Subscription",
    "MRR Mismatch",
    "Date Slip",
    "Term Mismatch",
    "Matched",
]


def deal_status(fact: DataFrame) -> DataFrame:
    """Per deal, the first status in ladder order among its rows."""
    rank = F.lit(len(STATUS_ORDER))
    for i, name in reversed(list(enumerate(STATUS_ORDER))):
        rank = F.when(F.col("reconciliation_status") == name, F.lit(i)).otherwise(rank)
    names = F.array(*[F.lit(s) for s in STATUS_ORDER])
    return (
        fact.groupBy("opportunity_id")
        .agg(F.min(rank).alias("r"))
        .select("opportunity_id", F.element_at(names, F.col("r") + 1).alias("status"))
    )


def status_shift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Deals counted per (status before, status after) pair.

    Both sides are reduced to one row per deal before the join, so the join
    reads two aggregates already partitioned by the deal id.
    """
    b = deal_status(before).withColumnRenamed("status", "status_before")
    a = deal_status(after).withColumnRenamed("status", "status_after")
    return (
        b.join(a, "opportunity_id", "full")
        .groupBy("status_before", "status_after")
        .agg(F.count_distinct("opportunity_id").alias("deals"))
    )
