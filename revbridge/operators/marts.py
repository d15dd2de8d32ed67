"""The five revenue marts: account dimension and four reconciliation facts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revbridge.functions.dates import days_between, month_floor, month_window
from revbridge.functions.keys import surrogate_key
from revbridge.functions.money import annualize, leaked_revenue
from revbridge.settings import LOOKBACK_MONTHS

FACT_COLUMNS = [
    "reconciliation_id",
    "opportunity_id",
    "subscription_id",
    "crm_account_id",
    "close_date",
    "subscription_start_date",
    "subscription_end_date",
    "stage_name",
    "opportunity_type",
    "subscription_status",
    "is_multi_year_contract",
    "is_won",
    "is_churned",
    "is_active",
    "is_canceled",
    "total_contract_value",
    "contract_term_months",
    "crm_expected_mrr",
    "mrr_amount",
    "mrr_variance",
    "mrr_variance_abs",
    "days_to_billing_start",
    "term_variance_months",
    "annual_financial_impact",
    "is_orphaned_opportunity",
    "has_date_slip",
    "has_mrr_mismatch",
    "has_term_mismatch",
    "is_zombie_subscription",
    "reconciliation_status",
    "data_quality_severity",
    "updated_at",
]

ACCOUNT_DIMENSION_COLUMNS = [
    "account_id",
    "account_name",
    "segment",
    "region",
    "is_enterprise",
    "is_mid_market",
    "is_smb",
    "is_amer",
    "is_emea",
    "is_apac",
    "updated_at",
]

SUBSCRIPTION_MRR_COLUMNS = [
    "subscription_id",
    "opportunity_id",
    "crm_account_id",
    "subscription_start_date",
    "subscription_end_date",
    "close_date",
    "mrr_amount",
    "arr_amount",
    "total_contract_value",
    "contract_term_months",
    "subscription_status",
    "is_active",
    "is_canceled",
    "opportunity_type",
    "is_multi_year_contract",
    "stage_name",
    "updated_at",
]

ZOMBIE_COLUMNS = [
    "opportunity_id",
    "subscription_id",
    "crm_account_id",
    "churned_date",
    "subscription_start_date",
    "subscription_end_date",
    "opportunity_type",
    "total_contract_value",
    "monthly_revenue_leakage",
    "annual_revenue_at_risk",
    "days_billing_after_churn",
    "total_revenue_leaked",
    "updated_at",
]

SNAPSHOT_COLUMNS = [
    "mrr_snapshot_id",
    "report_month",
    "subscription_id",
    "crm_account_id",
    "opportunity_id",
    "opportunity_type",
    "is_multi_year_contract",
    "contract_term_months",
    "mrr_amount",
    "arr_amount",
    "subscription_status",
    "reconciliation_status",
    "data_quality_severity",
    "is_zombie_subscription",
    "has_mrr_mismatch",
    "annual_financial_impact",
    "updated_at",
]


def _ts(run_ts: dt.datetime):
    return F.lit(run_ts).cast("timestamp")


def account_dimension(accounts: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Accounts with one exact-match flag per segment and per region.

    Every account row is kept, repeats included; a NULL segment or region gives
    NULL flags, and off-list spellings give false.
    """
    seg, reg = F.col("segment"), F.col("region")
    return accounts.select(
        "account_id",
        "account_name",
        "segment",
        "region",
        (seg == "Large Enterprise").alias("is_enterprise"),
        (seg == "Mid-Market").alias("is_mid_market"),
        (seg == "SMB").alias("is_smb"),
        (reg == "AMER").alias("is_amer"),
        (reg == "EMEA").alias("is_emea"),
        (reg == "APAC").alias("is_apac"),
        _ts(run_ts).alias("updated_at"),
    )


def reconciliation_fact(reconciled: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Every reconciled row with its surrogate ``reconciliation_id``."""
    return reconciled.select(
        surrogate_key(F.col("opportunity_id")).alias("reconciliation_id"),
        *[c for c in FACT_COLUMNS if c not in ("reconciliation_id", "updated_at")],
        _ts(run_ts).alias("updated_at"),
    )


def subscription_mrr(fact: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Fact rows that carry a subscription, cancelled and zombie ones included."""
    return fact.where(F.col("subscription_id").isNotNull()).select(
        *[
            annualize(F.col("mrr_amount")).alias(c) if c == "arr_amount"
            else _ts(run_ts).alias(c) if c == "updated_at"
            else F.col(c)
            for c in SUBSCRIPTION_MRR_COLUMNS
        ]
    )


def zombie_subscriptions(fact: DataFrame, as_of: dt.date, run_ts: dt.datetime) -> DataFrame:
    """Zombies with days billed since churn and revenue leaked so far.

    Leakage runs from the close date to ``as_of`` even past the subscription's
    end, and is negative for deals dated after ``as_of``.
    """
    days = days_between(F.col("close_date"), F.lit(as_of))
    return fact.where(F.col("is_zombie_subscription")).select(
        "opportunity_id",
        "subscription_id",
        "crm_account_id",
        F.col("close_date").alias("churned_date"),
        "subscription_start_date",
        "subscription_end_date",
        "opportunity_type",
        "total_contract_value",
        F.col("mrr_amount").alias("monthly_revenue_leakage"),
        F.col("annual_financial_impact").alias("annual_revenue_at_risk"),
        days.alias("days_billing_after_churn"),
        leaked_revenue(F.col("mrr_amount"), days).alias("total_revenue_leaked"),
        _ts(run_ts).alias("updated_at"),
    )


def month_spine(spark, as_of: dt.date, lookback_months: int = LOOKBACK_MONTHS) -> DataFrame:
    """First-of-month dates of the snapshot window (``lookback_months + 1`` rows)."""
    first, last = month_window(as_of, lookback_months)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("report_month")
    )


def live_spans(fact: DataFrame, as_of: dt.date, lookback_months: int = LOOKBACK_MONTHS) -> DataFrame:
    """Billed fact rows live in the window, with their ``first_month`` and ``last_month`` there.

    A subscription counts in month ``m`` when ``month(start) <= m < month(end)``.
    NULL dates are dropped first (``greatest``/``least`` skip NULLs).
    """
    first, last = month_window(as_of, lookback_months)
    start, end = F.col("subscription_start_date"), F.col("subscription_end_date")
    lo = F.greatest(month_floor(start), F.lit(first))
    hi = F.least(F.add_months(month_floor(end), -1), F.lit(last))
    billed = fact.where(F.col("subscription_id").isNotNull() & start.isNotNull() & end.isNotNull() & (lo <= hi))
    return billed.select("*", lo.alias("first_month"), hi.alias("last_month"))


def each_month() -> F.Column:
    """One row for each month of a row of :func:`live_spans`."""
    lo, hi = F.col("first_month"), F.col("last_month")
    return F.explode(F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH")))).alias("report_month")


def live_months(fact: DataFrame, as_of: dt.date, lookback_months: int = LOOKBACK_MONTHS) -> DataFrame:
    """Expand billed fact rows into the window months they were live.

    Instead of a range join against a month spine (a nested-loop join in Spark),
    each row's interval is clipped to the window and exploded with ``sequence``:
    no exchange, and only kept rows are produced.
    """
    return live_spans(fact, as_of, lookback_months).select("*", each_month()).drop("first_month", "last_month")


def monthly_snapshot(
    fact: DataFrame,
    as_of: dt.date,
    run_ts: dt.datetime,
    lookback_months: int = LOOKBACK_MONTHS,
    carried: Sequence[str] = (),
) -> DataFrame:
    """One row per billed fact row and window month it was live.

    Today's status, severity and impact repeat in every month; the first month
    counts in full and the end month not at all, with no proration.  ``carried``
    names further columns of ``fact`` to keep.
    """
    expanded = live_months(fact, as_of, lookback_months)
    return expanded.select(
        surrogate_key(F.col("subscription_id"), F.col("report_month")).alias("mrr_snapshot_id"),
        "report_month",
        "subscription_id",
        "crm_account_id",
        "opportunity_id",
        "opportunity_type",
        "is_multi_year_contract",
        "contract_term_months",
        "mrr_amount",
        annualize(F.col("mrr_amount")).alias("arr_amount"),
        "subscription_status",
        "reconciliation_status",
        "data_quality_severity",
        "is_zombie_subscription",
        "has_mrr_mismatch",
        "annual_financial_impact",
        _ts(run_ts).alias("updated_at"),
        *carried,
    )
