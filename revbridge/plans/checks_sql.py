"""Reference SQL (DuckDB dialect) for the check reports and the table builds."""

from __future__ import annotations

from revbridge.plans.reference_sql import (
    ACCOUNT_DIMENSION_SQL,
    MRR_SNAPSHOT_MONTHLY_SQL,
    RECONCILIATION_FACT_SQL,
    SUBSCRIPTION_MRR_SQL,
    VARIANCE_TOLERANCE_WARNINGS_SQL,
    ZOMBIE_SUBSCRIPTIONS_SQL,
)


def _check(table: str, name: str, severity: str, failures_sql: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{name}' AS check_name, '{severity}' AS severity, "
        f"CAST(({failures_sql}) AS BIGINT) AS failures"
    )


def _unique(rel: str, col: str) -> str:
    return f"SELECT count(*) FROM (SELECT {col} FROM {rel} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1)"


def _not_null(rel: str, col: str) -> str:
    return f"SELECT count(*) FROM {rel} WHERE {col} IS NULL"


def _accepted(rel: str, col: str, values: list[str]) -> str:
    listed = ", ".join(f"'{v}'" for v in values)
    return f"SELECT count(DISTINCT {col}) FROM {rel} WHERE {col} IS NOT NULL AND {col} NOT IN ({listed})"


def _non_negative(rel: str, col: str) -> str:
    return f"SELECT count(*) FROM {rel} WHERE {col} < 0"


def _relationship(rel: str, col: str, parent: str, field: str) -> str:
    return (
        f"SELECT count(*) FROM {rel} c WHERE c.{col} IS NOT NULL "
        f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{field} = c.{col})"
    )


def _report(checks: list[str], ctes: str = "") -> str:
    body = "\nUNION ALL\n".join(checks)
    return (
        f"{ctes}SELECT table_name, check_name, severity, failures, "
        f"CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS outcome FROM (\n{body}\n)"
    )


SEGMENTS = ["SMB", "Mid-Market", "Large Enterprise"]
REGIONS = ["AMER", "EMEA", "APAC"]
STATUSES = ["Active", "Canceled"]

RAW_QUALITY_REPORT_SQL = _report(
    [
        _check("accounts", "unique:account_id", "error", _unique("accounts", "account_id")),
        _check("accounts", "not_null:account_id", "error", _not_null("accounts", "account_id")),
        _check("accounts", "accepted_values:segment", "error", _accepted("accounts", "segment", SEGMENTS)),
        _check("accounts", "accepted_values:region", "error", _accepted("accounts", "region", REGIONS)),
        _check("opportunities", "unique:opportunity_id", "error", _unique("opportunities", "opportunity_id")),
        _check("opportunities", "not_null:opportunity_id", "error", _not_null("opportunities", "opportunity_id")),
        _check("opportunities", "not_null:account_id", "error", _not_null("opportunities", "account_id")),
        _check(
            "opportunities",
            "relationships:account_id",
            "error",
            _relationship("opportunities", "account_id", "accounts", "account_id"),
        ),
        _check("opportunities", "non_negative:amount", "error", _non_negative("opportunities", "amount")),
        _check("subscriptions", "unique:subscription_id", "error", _unique("subscriptions", "subscription_id")),
        _check("subscriptions", "not_null:subscription_id", "error", _not_null("subscriptions", "subscription_id")),
        _check(
            "subscriptions", "not_null:crm_opportunity_id", "error", _not_null("subscriptions", "crm_opportunity_id")
        ),
        _check(
            "subscriptions",
            "relationships:crm_opportunity_id",
            "error",
            _relationship("subscriptions", "crm_opportunity_id", "opportunities", "opportunity_id"),
        ),
        _check("subscriptions", "non_negative:mrr", "error", _non_negative("subscriptions", "mrr")),
        _check("subscriptions", "accepted_values:status", "error", _accepted("subscriptions", "status", STATUSES)),
    ]
)

_MART_CTES = f"""WITH f AS ({RECONCILIATION_FACT_SQL}),
snap AS ({MRR_SNAPSHOT_MONTHLY_SQL}),
sm AS ({SUBSCRIPTION_MRR_SQL}),
z AS ({ZOMBIE_SUBSCRIPTIONS_SQL}),
d AS ({ACCOUNT_DIMENSION_SQL}),
vt AS ({VARIANCE_TOLERANCE_WARNINGS_SQL})
"""

RECONCILIATION_STATUSES = [
    "Zombie Subscription", "Missing Subscription", "MRR Mismatch", "Date Slip", "Term Mismatch", "Matched",
]
SEVERITIES = ["Critical", "High", "Medium", "Low", "None"]

MART_QUALITY_REPORT_SQL = _report(
    [
        _check("reconciliation_fact", "unique:reconciliation_id", "error", _unique("f", "reconciliation_id")),
        _check("reconciliation_fact", "not_null:reconciliation_id", "error", _not_null("f", "reconciliation_id")),
        _check("reconciliation_fact", "unique:opportunity_id", "error", _unique("f", "opportunity_id")),
        _check("reconciliation_fact", "not_null:opportunity_id", "error", _not_null("f", "opportunity_id")),
        _check(
            "reconciliation_fact",
            "non_negative:annual_financial_impact",
            "error",
            _non_negative("f", "annual_financial_impact"),
        ),
        _check(
            "reconciliation_fact",
            "critical_cause",
            "error",
            "SELECT count(*) FROM f WHERE data_quality_severity = 'Critical' "
            "AND NOT (coalesce(is_zombie_subscription, false) OR coalesce(is_orphaned_opportunity, false))",
        ),
        _check("reconciliation_fact", "not_null:reconciliation_status", "error", _not_null("f", "reconciliation_status")),
        _check("reconciliation_fact", "not_null:data_quality_severity", "error", _not_null("f", "data_quality_severity")),
        _check(
            "reconciliation_fact",
            "accepted_values:reconciliation_status",
            "warn",
            _accepted("f", "reconciliation_status", RECONCILIATION_STATUSES),
        ),
        _check(
            "reconciliation_fact",
            "accepted_values:data_quality_severity",
            "error",
            _accepted("f", "data_quality_severity", SEVERITIES),
        ),
        _check("reconciliation_fact", "variance_tolerance", "warn", "SELECT count(*) FROM vt"),
        _check(
            "mrr_snapshot_monthly",
            "unique_combination",
            "error",
            "SELECT count(*) FROM (SELECT subscription_id, report_month FROM snap GROUP BY ALL HAVING count(*) > 1)",
        ),
        _check("mrr_snapshot_monthly", "unique:mrr_snapshot_id", "error", _unique("snap", "mrr_snapshot_id")),
        _check("mrr_snapshot_monthly", "not_null:mrr_snapshot_id", "error", _not_null("snap", "mrr_snapshot_id")),
        _check("mrr_snapshot_monthly", "not_null:report_month", "error", _not_null("snap", "report_month")),
        _check("mrr_snapshot_monthly", "non_negative:mrr_amount", "error", _non_negative("snap", "mrr_amount")),
        _check("subscription_mrr", "unique:subscription_id", "error", _unique("sm", "subscription_id")),
        _check("subscription_mrr", "not_null:subscription_id", "error", _not_null("sm", "subscription_id")),
        _check(
            "subscription_mrr",
            "accepted_values:subscription_status",
            "error",
            _accepted("sm", "subscription_status", STATUSES),
        ),
        _check("zombie_subscriptions", "unique:subscription_id", "error", _unique("z", "subscription_id")),
        _check("zombie_subscriptions", "not_null:subscription_id", "error", _not_null("z", "subscription_id")),
        _check(
            "zombie_subscriptions",
            "non_negative:monthly_revenue_leakage",
            "error",
            _non_negative("z", "monthly_revenue_leakage"),
        ),
        _check(
            "zombie_subscriptions", "non_negative:total_revenue_leaked", "error", _non_negative("z", "total_revenue_leaked")
        ),
        _check("account_dimension", "unique:account_id", "error", _unique("d", "account_id")),
        _check("account_dimension", "not_null:account_id", "error", _not_null("d", "account_id")),
        _check("account_dimension", "not_null:segment", "error", _not_null("d", "segment")),
        _check("account_dimension", "accepted_values:segment", "error", _accepted("d", "segment", SEGMENTS)),
        _check("account_dimension", "not_null:region", "error", _not_null("d", "region")),
        _check("account_dimension", "accepted_values:region", "error", _accepted("d", "region", REGIONS)),
    ],
    _MART_CTES,
)

REVENUE_MARTS_BUILD_SQL = f"""
SELECT 'account_dimension' AS mart_name, count(*) AS row_count FROM ({ACCOUNT_DIMENSION_SQL})
UNION ALL SELECT 'reconciliation_fact', count(*) FROM ({RECONCILIATION_FACT_SQL})
UNION ALL SELECT 'subscription_mrr', count(*) FROM ({SUBSCRIPTION_MRR_SQL})
UNION ALL SELECT 'zombie_subscriptions', count(*) FROM ({ZOMBIE_SUBSCRIPTIONS_SQL})
UNION ALL SELECT 'mrr_snapshot_monthly', count(*) FROM ({MRR_SNAPSHOT_MONTHLY_SQL})
"""

MONTH_END_SNAPSHOT_HISTORY_SQL = f"""
WITH runs AS (
  SELECT * FROM (VALUES (DATE '2025-01-31', DATE '2025-01-01'), (DATE '2025-02-28', DATE '2025-02-01'),
                        (DATE '2025-03-31', DATE '2025-03-01')) t(snapshot_as_of, month)
)
SELECT runs.snapshot_as_of, s.report_month, s.subscription_id, s.opportunity_id, s.mrr_amount, s.arr_amount,
       s.subscription_status, s.reconciliation_status, s.data_quality_severity
FROM ({MRR_SNAPSHOT_MONTHLY_SQL}) s JOIN runs ON s.report_month = runs.month
"""

CSV_EXTRACT_LOAD_SQL = """
SELECT 'accounts' AS table_name, count(*) AS row_count FROM accounts
UNION ALL SELECT 'opportunities', count(*) FROM opportunities
UNION ALL SELECT 'subscriptions', count(*) FROM subscriptions
"""


def reference_queries() -> dict[str, str]:
    """Reference SQL of the check reports and builds by query name."""
    return {
        "raw_quality_report": RAW_QUALITY_REPORT_SQL,
        "mart_quality_report": MART_QUALITY_REPORT_SQL,
        "revenue_marts_build": REVENUE_MARTS_BUILD_SQL,
        "month_end_snapshot_history": MONTH_END_SNAPSHOT_HISTORY_SQL,
        "csv_extract_load": CSV_EXTRACT_LOAD_SQL,
    }
