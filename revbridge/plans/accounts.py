"""Jobs on account-level revenue, entity resolution, sketches and sampling."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from revbridge.operators import approx, entities, movements, repair
from revbridge.operators.sampling import stratified_sample
from revbridge.plans import inputs
from revbridge.settings import DEFAULT_AS_OF, LOOKBACK_MONTHS
from revbridge.sources.tables import read_source

AUDIT_COLUMNS = [
    "reconciliation_status",
    "data_quality_severity",
    "opportunity_id",
    "subscription_id",
    "crm_expected_mrr",
    "mrr_amount",
    "annual_financial_impact",
]


def _account_mrr(spark, source_dir, as_of, lookback_months):
    return movements.account_mrr_monthly(inputs.snapshot(spark, source_dir, as_of, lookback_months=lookback_months))


def account_mrr_monthly(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, lookback_months: int = LOOKBACK_MONTHS
) -> DataFrame:
    """MRR, ARR and subscriptions per account and window month."""
    return _account_mrr(spark, source_dir, as_of, lookback_months)


def mrr_movements(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, lookback_months: int = LOOKBACK_MONTHS
) -> DataFrame:
    """Month-over-month MRR change per account: new, expansion, contraction, churn."""
    return movements.mrr_movements(_account_mrr(spark, source_dir, as_of, lookback_months), as_of, lookback_months)


def mrr_bridge_monthly(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, lookback_months: int = LOOKBACK_MONTHS
) -> DataFrame:
    """Monthly bridge from opening to closing MRR."""
    return movements.mrr_bridge_monthly(
        _account_mrr(spark, source_dir, as_of, lookback_months), as_of, lookback_months
    )


def cohort_mrr_retention(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, lookback_months: int = LOOKBACK_MONTHS
) -> DataFrame:
    """MRR retention by first-MRR-month cohort."""
    return movements.cohort_mrr_retention(
        _account_mrr(spark, source_dir, as_of, lookback_months), as_of, lookback_months
    )


def duplicate_account_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Company names shared by several accounts once normalised."""
    return entities.duplicate_account_names(read_source(spark, "accounts", source_dir))


def deal_billing_normalized_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriptions whose deal reference matches only loosely, for repair."""
    return entities.normalized_matches(
        read_source(spark, "opportunities", source_dir), read_source(spark, "subscriptions", source_dir)
    )


def account_link_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected groups of CRM and billing account ids."""
    return entities.account_link_groups(
        read_source(spark, "opportunities", source_dir), read_source(spark, "subscriptions", source_dir)
    )


def approx_active_subscriptions(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Approximate distinct subscriptions and exact MRR per month."""
    return approx.approx_active_subscriptions(inputs.snapshot(spark, source_dir, as_of))


def approx_variance_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate variance percentiles per severity."""
    return approx.variance_quantiles(inputs.fact(spark, source_dir))


def approx_heavy_accounts(spark: SparkSession, source_dir: str, threshold: float = 0.01) -> DataFrame:
    """Billing accounts with a large share of all subscriptions."""
    return approx.heavy_accounts(read_source(spark, "subscriptions", source_dir), threshold)


def audit_sample(spark: SparkSession, source_dir: str, per_group: int = 25, seed: int = 7) -> DataFrame:
    """Reproducible random sample of reconciliation rows per status and severity."""
    fact = inputs.fact(spark, source_dir).select(*AUDIT_COLUMNS)
    return stratified_sample(fact, ["reconciliation_status", "data_quality_severity"], per_group, seed)


def unlinked_billing_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deals that subscriptions without a usable reference probably bill."""
    return repair.propose_deals(
        read_source(spark, "opportunities", source_dir), read_source(spark, "subscriptions", source_dir)
    )
