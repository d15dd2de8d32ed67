"""Discrepancy classification: flags, status, severity and annual impact.

Three separate ladders read the same flags; each takes its first true step and a
NULL condition counts as not true.  Severity is never derived from status: a
variance between 0.05 and 10 together with a late start is an ``MRR Mismatch``
of ``Medium`` severity.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revbridge.functions.money import to_money
from revbridge.operators.matching import deal_billing_match
from revbridge.settings import HIGH_THRESHOLD, MEDIUM_THRESHOLD, MISMATCH_THRESHOLD

FLAG_COLUMNS = [
    "is_orphaned_opportunity",
    "has_date_slip",
    "has_mrr_mismatch",
    "has_term_mismatch",
    "is_zombie_subscription",
]


def _lit(value: Decimal) -> Column:
    return F.lit(value)


def with_discrepancy_flags(matched: DataFrame, mismatch: Decimal = MISMATCH_THRESHOLD) -> DataFrame:
    """Five independent flags, in three-valued logic; several can hold at once.

    An orphan is a won deal with no subscription; a zombie a churned deal whose
    subscription is still active.  Flags are not coalesced: without a
    subscription ``has_date_slip`` is NULL.
    """
    billed = F.col("subscription_id").isNotNull()
    return matched.select(
        "*",
        (~billed & F.col("is_won")).alias("is_orphaned_opportunity"),
        (F.col("subscription_start_date") > F.col("close_date")).alias("has_date_slip"),
        (F.col("mrr_variance_abs") > _lit(mismatch)).alias("has_mrr_mismatch"),
        (F.col("term_variance_months") > 0).alias("has_term_mismatch"),
        (F.col("is_churned") & billed & F.col("is_active")).alias("is_zombie_subscription"),
    )


def status_ladder(mismatch: Decimal = MISMATCH_THRESHOLD) -> Column:
    """Reconciliation status: first true step wins."""
    v = F.col("mrr_variance_abs")
    return (
        F.when(F.col("is_zombie_subscription"), "Zombie Subscription")
        .when(F.col("is_orphaned_opportunity"), "Missing Subscription")
        .when(v > _lit(mismatch), "MRR Mismatch")
        .when(F.col("has_date_slip"), "Date Slip")
        .when(F.col("has_term_mismatch"), "Term Mismatch")
        .otherwise("Matched")
    )


def severity_ladder(
    mismatch: Decimal = MISMATCH_THRESHOLD,
    medium: Decimal = MEDIUM_THRESHOLD,
    high: Decimal = HIGH_THRESHOLD,
) -> Column:
    """Data-quality severity with its own precedence: first true step wins."""
    v = F.col("mrr_variance_abs")
    return (
        F.when(F.col("is_zombie_subscription"), "Critical")
        .when(F.col("is_orphaned_opportunity"), "Critical")
        .when(v > _lit(high), "High")
        .when(v > _lit(medium), "Medium")
        .when(F.col("has_date_slip"), "Medium")
        .when(v > _lit(mismatch), "Low")
        .otherwise("None")
    )


def impact_ladder(mismatch: Decimal = MISMATCH_THRESHOLD) -> Column:
    """Annualised cost of the discrepancy, decimal(16,2).

    A zombie costs its billed MRR, an orphan its expected MRR (NULL when that is
    NULL), a mismatch its absolute variance, each times twelve; otherwise 0.
    """
    v = F.col("mrr_variance_abs")
    return to_money(
        F.when(F.col("is_zombie_subscription"), F.col("mrr_amount") * 12)
        .when(F.col("is_orphaned_opportunity"), F.col("crm_expected_mrr") * 12)
        .when(v > _lit(mismatch), v * 12)
        .otherwise(F.lit(0))
    )


def classify(matched: DataFrame) -> DataFrame:
    """Flags, status, severity and impact over matched rows with variances."""
    flagged = with_discrepancy_flags(matched)
    return flagged.select(
        "*",
        status_ladder().alias("reconciliation_status"),
        severity_ladder().alias("data_quality_severity"),
        impact_ladder().alias("annual_financial_impact"),
    )


def reconcile(opportunities: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Full reconciliation of staged deals against staged subscriptions.

    A churned deal that was rightly never billed is neither zombie nor orphan,
    yet its variance is its whole expected MRR, so it is reported as an ``MRR
    Mismatch`` with a non-zero impact.  That is the defined behaviour.
    """
    return classify(deal_billing_match(opportunities, subscriptions))
