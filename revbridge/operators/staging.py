"""Staging: typed, renamed views of the raw extracts with derived flags.

Values are used as the sources deliver them.  Comparisons are exact, so
``'closed won'`` or ``'Active '`` are neither won nor active, and a NULL input
gives a NULL flag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revbridge.functions.dates import month_boundaries
from revbridge.functions.money import to_money
from revbridge.schemas import STAGE_CHURNED, STAGE_WON


def stage_accounts(raw: DataFrame) -> DataFrame:
    """The four account columns, unchanged."""
    return raw.select("account_id", "account_name", "segment", "region")


def stage_opportunities(raw: DataFrame) -> DataFrame:
    """CRM deals with CRM-side names, typed columns and outcome flags."""
    term = F.col("contract_term_months").cast("int")
    return raw.select(
        F.col("opportunity_id"),
        F.col("account_id").alias("crm_account_id"),
        F.col("stage_name"),
        F.col("type").alias("opportunity_type"),
        to_money(F.col("amount")).alias("total_contract_value"),
        term.alias("contract_term_months"),
        F.col("close_date").cast("date").alias("close_date"),
        (term > 12).alias("is_multi_year_contract"),
        (F.col("stage_name") == F.lit(STAGE_WON)).alias("is_won"),
        (F.col("stage_name") == F.lit(STAGE_CHURNED)).alias("is_churned"),
    )


def stage_subscriptions(raw: DataFrame, *carried: str) -> DataFrame:
    """Billing subscriptions with billing-side names, actual term and status flags.

    Columns named in ``carried`` follow unchanged.

    ``actual_term_months`` counts calendar-month boundaries crossed, so a 365-day
    contract spanning a leap day shows 11 months for 12.
    """
    start = F.col("subscription_start_date").cast("date")
    end = F.col("subscription_end_date").cast("date")
    return raw.select(
        F.col("subscription_id"),
        F.col("crm_opportunity_id"),
        F.col("account_id"),
        F.col("status").alias("subscription_status"),
        F.col("currency").alias("currency_code"),
        to_money(F.col("mrr")).alias("mrr_amount"),
        start.alias("subscription_start_date"),
        end.alias("subscription_end_date"),
        month_boundaries(start, end).alias("actual_term_months"),
        (F.col("status") == F.lit("Active")).alias("is_active"),
        (F.col("status") == F.lit("Canceled")).alias("is_canceled"),
        *carried,
    )
