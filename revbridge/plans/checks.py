"""Declared data checks on the source tables and on the built marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revbridge.operators import marts, reports
from revbridge.operators.quality import WARN, Check, failed_rows, quality_report
from revbridge.plans import inputs
from revbridge.schemas import REGIONS, SEGMENTS, SEVERITIES, STATUSES, SUBSCRIPTION_STATUSES
from revbridge.session import ensure_checkpoint_dir
from revbridge.settings import DEFAULT_AS_OF, DEFAULT_RUN_TS, LOOKBACK_MONTHS
from revbridge.sources.tables import read_source


def raw_checks(accounts: DataFrame, opportunities: DataFrame, subscriptions: DataFrame):
    """The 15 declared checks of the three source tables."""
    return [
        (
            "accounts",
            accounts,
            [
                Check("unique", "account_id"),
                Check("not_null", "account_id"),
                Check("accepted_values", "segment", values=tuple(SEGMENTS)),
                Check("accepted_values", "region", values=tuple(REGIONS)),
            ],
        ),
        (
            "opportunities",
            opportunities,
            [
                Check("unique", "opportunity_id"),
                Check("not_null", "opportunity_id"),
                Check("not_null", "account_id"),
                Check("relationships", "account_id", parent=accounts, parent_column="account_id"),
                Check("non_negative", "amount"),
            ],
        ),
        (
            "subscriptions",
            subscriptions,
            [
                Check("unique", "subscription_id"),
                Check("not_null", "subscription_id"),
                Check("not_null", "crm_opportunity_id"),
                Check("relationships", "crm_opportunity_id", parent=opportunities, parent_column="opportunity_id"),
                Check("non_negative", "mrr"),
                Check("accepted_values", "status", values=tuple(SUBSCRIPTION_STATUSES)),
            ],
        ),
    ]


def raw_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure count and outcome of each declared source-table check."""
    tables = raw_checks(
        read_source(spark, "accounts", source_dir),
        read_source(spark, "opportunities", source_dir),
        read_source(spark, "subscriptions", source_dir),
    )
    return quality_report(tables)


def mart_checks(fact: DataFrame, snapshot: DataFrame, sub_mrr: DataFrame, zombies: DataFrame, dim: DataFrame):
    """The declared checks of the five revenue marts."""
    critical_has_cause = ~(
        F.coalesce(F.col("data_quality_severity") == "Critical", F.lit(False))
        & ~(
            F.coalesce(F.col("is_zombie_subscription"), F.lit(False))
            | F.coalesce(F.col("is_orphaned_opportunity"), F.lit(False))
        )
    )
    return [
        (
            "reconciliation_fact",
            fact,
            [
                Check("unique", "reconciliation_id"),
                Check("not_null", "reconciliation_id"),
                Check("unique", "opportunity_id"),
                Check("not_null", "opportunity_id"),
                Check("non_negative", "annual_financial_impact"),
                Check("expression", predicate=critical_has_cause, name="critical_cause"),
                Check("not_null", "reconciliation_status"),
                Check("not_null", "data_quality_severity"),
                Check("accepted_values", "reconciliation_status", values=tuple(STATUSES), severity=WARN),
                Check("accepted_values", "data_quality_severity", values=tuple(SEVERITIES)),
                Check(
                    "rows",
                    "mrr_variance_abs",
                    rows=reports.variance_tolerance_warnings(fact),
                    severity=WARN,
                    name="variance_tolerance",
                ),
            ],
        ),
        (
            "mrr_snapshot_monthly",
            snapshot,
            [
                Check("unique_combination", columns=("subscription_id", "report_month"), name="unique_combination"),
                Check("unique", "mrr_snapshot_id"),
                Check("not_null", "mrr_snapshot_id"),
                Check("not_null", "report_month"),
                Check("non_negative", "mrr_amount"),
            ],
        ),
        (
            "subscription_mrr",
            sub_mrr,
            [
                Check("unique", "subscription_id"),
                Check("not_null", "subscription_id"),
                Check("accepted_values", "subscription_status", values=tuple(SUBSCRIPTION_STATUSES)),
            ],
        ),
        (
            "zombie_subscriptions",
            zombies,
            [
                Check("unique", "subscription_id"),
                Check("not_null", "subscription_id"),
                Check("non_negative", "monthly_revenue_leakage"),
                Check("non_negative", "total_revenue_leaked"),
            ],
        ),
        (
            "account_dimension",
            dim,
            [
                Check("unique", "account_id"),
                Check("not_null", "account_id"),
                Check("not_null", "segment"),
                Check("accepted_values", "segment", values=tuple(SEGMENTS)),
                Check("not_null", "region"),
                Check("accepted_values", "region", values=tuple(REGIONS)),
            ],
        ),
    ]


#: The column that names a row of each mart.
MART_KEYS = {
    "reconciliation_fact": "opportunity_id",
    "mrr_snapshot_monthly": "mrr_snapshot_id",
    "subscription_mrr": "subscription_id",
    "zombie_subscriptions": "subscription_id",
    "account_dimension": "account_id",
}


def _checked_marts(
    spark: SparkSession, source_dir: str, as_of: dt.date, run_ts: dt.datetime, lookback_months: int
) -> list[tuple[str, DataFrame, list[Check]]]:
    """The five marts with their checks.

    The reconciliation fact is checkpointed once to the shared folder and the
    other marts derive from that copy, so the join runs once for all checks.
    """
    ensure_checkpoint_dir(spark)
    fact = inputs.fact(spark, source_dir, run_ts).checkpoint(eager=True)
    return mart_checks(
        fact,
        marts.monthly_snapshot(fact, as_of, run_ts, lookback_months),
        marts.subscription_mrr(fact, run_ts),
        marts.zombie_subscriptions(fact, as_of, run_ts),
        inputs.accounts_dim(spark, source_dir, run_ts),
    )


def mart_quality_report(
    spark: SparkSession,
    source_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    lookback_months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Failure count and outcome of each declared mart check."""
    return quality_report(_checked_marts(spark, source_dir, as_of, run_ts, lookback_months))


def mart_check_violations(
    spark: SparkSession,
    source_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    lookback_months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """The rows and values behind every failure that ``mart_quality_report`` counts."""
    return failed_rows(_checked_marts(spark, source_dir, as_of, run_ts, lookback_months), MART_KEYS)
