"""Pairing CRM deals with the billing subscriptions that reference them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revbridge.functions.dates import days_between
from revbridge.functions.money import expected_mrr

MATCHED_COLUMNS = [
    "opportunity_id",
    "crm_account_id",
    "subscription_id",
    "stage_name",
    "opportunity_type",
    "close_date",
    "total_contract_value",
    "contract_term_months",
    "is_multi_year_contract",
    "is_won",
    "is_churned",
    "subscription_status",
    "subscription_start_date",
    "subscription_end_date",
    "mrr_amount",
    "actual_term_months",
    "is_active",
    "is_canceled",
]

VARIANCE_COLUMNS = [
    "crm_expected_mrr",
    "mrr_variance",
    "mrr_variance_abs",
    "days_to_billing_start",
    "term_variance_months",
]


def match_subscriptions(opportunities: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Left outer equi-join of staged deals to staged subscriptions.

    One row per deal and matching subscription (exact text equality), or one row
    with NULL billing columns for an unbilled deal; repeated rows multiply.
    Subscriptions naming no deal drop out, and those with a NULL reference are
    removed before any exchange because they can never match.

    The outer join is written as an inner join plus the unmatched deals, found
    by an anti-join against the distinct billing references.  Adaptive execution
    can split a hot key on either side of the inner join, and the distinct keys
    collapse any group of repeated references before the shuffle, so no single
    deal id (or group of copied subscription rows) lands in one task; a plain
    left join could only split the deal side.  The price is a second scan and
    shuffle of the deals.

    Adaptive execution may give the two parts different partition counts after
    Spark has planned later steps on equal ones, and the query then fails
    ("Can't zip RDDs").  So the session no longer counts on a union's
    partitioning; it stays so, as the frame may be evaluated at any later time.
    """
    opportunities.sparkSession.conf.set("spark.sql.unionOutputPartitioning", "false")
    subs = subscriptions.where(F.col("crm_opportunity_id").isNotNull()).select(*_SUB_COLUMNS)
    o = opportunities.alias("o")
    matched = o.join(subs.alias("s"), F.col("o.opportunity_id") == F.col("s.crm_opportunity_id"), "inner")
    refs = subs.select(F.col("crm_opportunity_id").alias("ref")).distinct()
    unmatched = o.join(refs, F.col("o.opportunity_id") == F.col("ref"), "left_anti").select(
        "o.*", *[F.lit(None).cast(subs.schema[c].dataType).alias(c) for c in _SUB_COLUMNS]
    )
    cols = [F.col(c) for c in MATCHED_COLUMNS]
    return matched.select(*cols).unionByName(unmatched.select(*cols))


_SUB_COLUMNS = [
    "crm_opportunity_id",
    "subscription_id",
    "subscription_status",
    "subscription_start_date",
    "subscription_end_date",
    "mrr_amount",
    "actual_term_months",
    "is_active",
    "is_canceled",
]


def with_variances(matched: DataFrame) -> DataFrame:
    """Expected MRR and the billing variances of each deal-subscription pair.

    ``mrr_variance`` is expected minus billed (a NULL billed amount counting as
    0), so it is positive when billing is short and equals the whole expected
    MRR for an unbilled deal.  ``term_variance_months`` is 0 without a
    subscription.
    """
    exp = expected_mrr(F.col("total_contract_value"), F.col("contract_term_months"))
    variance = exp - F.coalesce(F.col("mrr_amount"), F.lit(0).cast("decimal(16,2)"))
    term = F.col("contract_term_months")
    return matched.select(
        "*",
        exp.alias("crm_expected_mrr"),
        variance.alias("mrr_variance"),
        F.abs(variance).alias("mrr_variance_abs"),
        days_between(F.col("close_date"), F.col("subscription_start_date")).alias("days_to_billing_start"),
        F.abs(term - F.coalesce(F.col("actual_term_months"), term)).cast("int").alias("term_variance_months"),
    )


def deal_billing_match(opportunities: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Staged deals paired with their subscriptions, with variances."""
    return with_variances(match_subscriptions(opportunities, subscriptions))
