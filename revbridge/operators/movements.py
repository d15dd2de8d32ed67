"""Account-level MRR over the snapshot window: movements, bridge and cohorts.

Month-over-month comparison avoids both a dense account x month grid and a
window over each account: every account-month value is emitted twice, as the
current value of its month and as the previous value of the next month, and a
single aggregate per (account, month) lines the two up.  Accounts absent in a
month contribute zero there, exactly as a dense grid would.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revbridge.functions.dates import month_window
from revbridge.settings import LOOKBACK_MONTHS

TOTAL = "decimal(38,2)"


def account_mrr_monthly(snapshot: DataFrame) -> DataFrame:
    """MRR, ARR and distinct subscriptions per (account, month); NULL account kept."""
    from revbridge.operators.reports import distinct_with_sums

    sums = {"mrr": F.col("mrr_amount"), "arr": F.col("arr_amount")}
    return distinct_with_sums(
        snapshot, ["crm_account_id", "report_month"], "subscription_id", sums, "subscriptions"
    ).select("crm_account_id", "report_month", "subscriptions", "mrr", "arr")


def paired_months(account_mrr: DataFrame, as_of: dt.date, lookback_months: int = LOOKBACK_MONTHS) -> DataFrame:
    """Per non-NULL account and window month after the first: previous and current MRR.

    Only pairs where at least one side has a row are produced; a missing side
    is 0, as is a NULL MRR.
    """
    first, last = month_window(as_of, lookback_months)
    zero = F.lit(0).cast(TOTAL)
    v = F.coalesce(F.col("mrr"), zero)
    events = account_mrr.where(F.col("crm_account_id").isNotNull()).select(
        "crm_account_id",
        F.explode(
            F.array(
                F.struct(F.col("report_month").alias("m"), v.alias("cur"), zero.alias("prev")),
                F.struct(F.add_months(F.col("report_month"), 1).alias("m"), zero.alias("cur"), v.alias("prev")),
            )
        ).alias("e"),
    )
    in_window = (F.col("e.m") > F.lit(first)) & (F.col("e.m") <= F.lit(last))
    return (
        events.where(in_window)
        .groupBy("crm_account_id", F.col("e.m").alias("report_month"))
        .agg(F.sum("e.cur").cast(TOTAL).alias("current_mrr"), F.sum("e.prev").cast(TOTAL).alias("previous_mrr"))
    )


def movement_kind() -> F.Column:
    prev, cur = F.col("previous_mrr"), F.col("current_mrr")
    return (
        F.when(prev == 0, "new")
        .when(cur == 0, "churn")
        .when(cur - prev > 0, "expansion")
        .otherwise("contraction")
    )


def mrr_movements(account_mrr: DataFrame, as_of: dt.date, lookback_months: int = LOOKBACK_MONTHS) -> DataFrame:
    """One row per account and month whose MRR differs from the month before."""
    pairs = paired_months(account_mrr, as_of, lookback_months)
    return pairs.where(F.col("current_mrr") != F.col("previous_mrr")).select(
        "crm_account_id",
        "report_month",
        "previous_mrr",
        "current_mrr",
        (F.col("current_mrr") - F.col("previous_mrr")).cast(TOTAL).alias("delta_mrr"),
        movement_kind().alias("movement"),
    )


def mrr_bridge_monthly(
    account_mrr: DataFrame, as_of: dt.date, lookback_months: int = LOOKBACK_MONTHS
) -> DataFrame:
    """Opening to closing MRR through new, expansion, contraction and churn.

    One row per window month after the first.  Months without any account rows
    still appear, with zeros; opening + movements = closing holds by
    construction.
    """
    first, last = month_window(as_of, lookback_months)
    pairs = paired_months(account_mrr, as_of, lookback_months)
    delta = F.col("current_mrr") - F.col("previous_mrr")
    kind = movement_kind()
    changed = F.col("current_mrr") != F.col("previous_mrr")

    def part(name: str) -> F.Column:
        return F.sum(F.when(changed & (kind == name), delta).otherwise(F.lit(0))).cast(TOTAL)

    per_month = pairs.groupBy("report_month").agg(
        F.sum("previous_mrr").cast(TOTAL).alias("opening_mrr"),
        part("new").alias("new_mrr"),
        part("expansion").alias("expansion_mrr"),
        part("contraction").alias("contraction_mrr"),
        part("churn").alias("churn_mrr"),
        F.sum("current_mrr").cast(TOTAL).alias("closing_mrr"),
    )
    from revbridge.operators.marts import month_spine

    spine = month_spine(account_mrr.sparkSession, as_of, lookback_months).where(F.col("report_month") > F.lit(first))
    zero = F.lit(0).cast(TOTAL)
    cols = ["opening_mrr", "new_mrr", "expansion_mrr", "contraction_mrr", "churn_mrr", "closing_mrr"]
    return spine.join(per_month, "report_month", "left").select(
        "report_month", *[F.coalesce(F.col(c), zero).alias(c) for c in cols]
    )


def cohort_mrr_retention(
    account_mrr: DataFrame, as_of: dt.date, lookback_months: int = LOOKBACK_MONTHS
) -> DataFrame:
    """MRR retention of account cohorts by their first window month with MRR rows.

    An account has at most one row per window month, so finding its cohort is a
    small per-account aggregate; the cohort grid (at most 25 x 25 cells) is
    generated per cohort with ``sequence`` and left-joined to the cell totals.
    """
    _, last = month_window(as_of, lookback_months)
    rows = account_mrr.where(F.col("crm_account_id").isNotNull()).select("crm_account_id", "report_month", "mrr")
    cohorts = rows.groupBy("crm_account_id").agg(F.min("report_month").alias("cohort_month"))
    since = F.months_between(F.col("report_month"), F.col("cohort_month")).cast("int")
    cells = (
        rows.join(cohorts, "crm_account_id")
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("accounts"), F.sum("mrr").cast(TOTAL).alias("mrr"))
    )
    grid = cohorts.select("cohort_month").distinct().select(
        "cohort_month",
        F.explode(
            F.sequence(F.lit(0), F.months_between(F.lit(last), F.col("cohort_month")).cast("int"))
        ).alias("months_since"),
    )
    zero = F.lit(0).cast(TOTAL)
    filled = grid.join(cells, ["cohort_month", "months_since"], "left").select(
        "cohort_month",
        "months_since",
        F.coalesce(F.col("accounts"), F.lit(0).cast("bigint")).alias("accounts"),
        F.coalesce(F.col("mrr"), zero).alias("mrr"),
    )
    base = filled.where(F.col("months_since") == 0).select(
        "cohort_month", F.col("mrr").alias("base_mrr")
    )
    return filled.join(base, "cohort_month", "left").select(
        "cohort_month",
        F.col("months_since").cast("int").alias("months_since"),
        "accounts",
        "mrr",
        (F.col("mrr").cast("double") / F.nullif(F.col("base_mrr"), zero).cast("double")).alias("retention"),
    )
