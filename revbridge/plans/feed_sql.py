"""Reference SQL (DuckDB dialect) for the change-feed jobs.

Runs over views named after the source tables.  The merge is stated with
window ranking (latest ``changed_at``, then largest ``change_id``) and a full
outer join to the extract, a different formulation from the Spark job's
maximum over a ranked union.
"""

from __future__ import annotations

from revbridge.plans.reference_sql import MRR_SNAPSHOT_MONTHLY_SQL, RECONCILIATION_FACT_SQL

STATE = "crm_opportunity_id, account_id, subscription_start_date, subscription_end_date, mrr, currency, status"

_VALID = """
SELECT * FROM subscription_changes
WHERE subscription_id IS NOT NULL AND changed_at IS NOT NULL
  AND change_type IN ('insert', 'update', 'cancel', 'delete')
"""

_CHANGES = f"""
SELECT change_id, subscription_id, change_type, changed_at, {STATE}
FROM (SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY received_at) AS rn FROM ({_VALID}))
WHERE rn = 1
"""

_BASE = f"SELECT DISTINCT subscription_id, {STATE} FROM subscriptions"

SUBSCRIPTION_CHANGE_MERGE_SQL = f"""
WITH base AS ({_BASE}),
win AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM ({_CHANGES})
  ) WHERE rn = 1
)
SELECT coalesce(w.subscription_id, b.subscription_id) AS subscription_id,
       CASE WHEN w.subscription_id IS NULL THEN b.crm_opportunity_id ELSE w.crm_opportunity_id END AS crm_opportunity_id,
       CASE WHEN w.subscription_id IS NULL THEN b.account_id ELSE w.account_id END AS account_id,
       CASE WHEN w.subscription_id IS NULL THEN b.subscription_start_date ELSE w.subscription_start_date END
         AS subscription_start_date,
       CASE WHEN w.subscription_id IS NULL THEN b.subscription_end_date ELSE w.subscription_end_date END
         AS subscription_end_date,
       CASE WHEN w.subscription_id IS NULL THEN b.mrr ELSE w.mrr END AS mrr,
       CASE WHEN w.subscription_id IS NULL THEN b.currency ELSE w.currency END AS currency,
       CASE WHEN w.subscription_id IS NULL THEN b.status ELSE w.status END AS status,
       w.change_id AS last_change_id, w.changed_at AS last_changed_at
FROM base b FULL JOIN win w ON b.subscription_id = w.subscription_id
WHERE w.change_type IS DISTINCT FROM 'delete'
"""

CHANGE_FEED_QUARANTINE_SQL = """
SELECT DISTINCT change_id, received_at, subscription_id, change_type, changed_at,
       CASE WHEN subscription_id IS NULL THEN 'missing subscription_id'
            WHEN changed_at IS NULL THEN 'missing changed_at'
            ELSE 'unknown change_type' END AS reason
FROM subscription_changes
WHERE subscription_id IS NULL OR changed_at IS NULL
   OR change_type IS NULL OR change_type NOT IN ('insert', 'update', 'cancel', 'delete')
"""

CHANGE_DELIVERY_DEDUP_SQL = """
SELECT change_id, max(subscription_id) AS subscription_id, max(change_type) AS change_type,
       max(changed_at) AS changed_at, max(mrr) AS mrr, max(status) AS status,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at, count(*) AS deliveries
FROM subscription_changes GROUP BY change_id
"""

SUBSCRIPTION_HISTORY_SQL = f"""
WITH u AS (
  SELECT subscription_id, CAST(NULL AS BIGINT) AS change_id, CAST(NULL AS VARCHAR) AS change_type,
         CAST(NULL AS TIMESTAMPTZ) AS changed_at, {STATE}
  FROM ({_BASE})
  UNION ALL
  SELECT subscription_id, change_id, change_type, changed_at, {STATE} FROM ({_CHANGES})
), v AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY subscription_id
                                   ORDER BY changed_at NULLS FIRST, change_id NULLS FIRST) AS valid_to
  FROM u
)
SELECT subscription_id, change_id, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current, {STATE}
FROM v WHERE change_type IS DISTINCT FROM 'delete'
"""

SUBSCRIPTION_STATE_AS_OF_SQL = f"""
SELECT subscription_id, change_id, {STATE}
FROM ({SUBSCRIPTION_HISTORY_SQL})
WHERE (valid_from IS NULL OR valid_from <= TIMESTAMPTZ '2025-02-15 00:00:00+00')
  AND (valid_to IS NULL OR TIMESTAMPTZ '2025-02-15 00:00:00+00' < valid_to)
"""

LATE_CHANGE_ARRIVALS_SQL = """
SELECT DISTINCT change_id, received_at, subscription_id, change_type, changed_at,
       CAST((epoch_us(received_at) - epoch_us(changed_at)) // 60000000 AS BIGINT) AS lateness_minutes
FROM subscription_changes
WHERE changed_at IS NOT NULL AND epoch_us(received_at) - epoch_us(changed_at) > 86400000000
"""

_SUBS_FROM = "FROM subscriptions\n"
if RECONCILIATION_FACT_SQL.count(_SUBS_FROM) != 1:
    raise RuntimeError("the reconciliation SQL must read subscriptions exactly once")

MERGED_FACT_SQL = RECONCILIATION_FACT_SQL.replace(
    _SUBS_FROM, f"FROM ({SUBSCRIPTION_CHANGE_MERGE_SQL}) merged\n"
)

MERGED_RECONCILIATION_SQL = f"""
SELECT reconciliation_id, opportunity_id, subscription_id, subscription_status, mrr_amount, crm_expected_mrr,
       mrr_variance_abs, annual_financial_impact, is_orphaned_opportunity, is_zombie_subscription,
       reconciliation_status, data_quality_severity
FROM ({MERGED_FACT_SQL})
"""

MERGED_MRR_SNAPSHOT_SQL = f"""
SELECT mrr_snapshot_id, report_month, subscription_id, opportunity_id, mrr_amount, arr_amount,
       subscription_status, reconciliation_status, data_quality_severity
FROM ({MRR_SNAPSHOT_MONTHLY_SQL.replace(RECONCILIATION_FACT_SQL, MERGED_FACT_SQL)})
"""

_DEAL_STATUS = """
SELECT opportunity_id,
       ['Zombie Subscription', 'Missing Subscription', 'MRR Mismatch', 'Date Slip', 'Term Mismatch', 'Matched'][
         min(CASE reconciliation_status WHEN 'Zombie Subscription' THEN 1 WHEN 'Missing Subscription' THEN 2
             WHEN 'MRR Mismatch' THEN 3 WHEN 'Date Slip' THEN 4 WHEN 'Term Mismatch' THEN 5 ELSE 6 END)] AS status
FROM ({fact}) GROUP BY opportunity_id
"""

STATUS_SHIFT_AFTER_FEED_SQL = f"""
SELECT b.status AS status_before, a.status AS status_after, count(DISTINCT coalesce(b.opportunity_id, a.opportunity_id))
         AS deals
FROM ({_DEAL_STATUS.format(fact=RECONCILIATION_FACT_SQL)}) b
FULL JOIN ({_DEAL_STATUS.format(fact=MERGED_FACT_SQL)}) a ON a.opportunity_id = b.opportunity_id
GROUP BY ALL
"""


# After the whole feed is consumed the incremental store holds the post-feed mart.
RECONCILIATION_INCREMENTAL_REFRESH_SQL = MERGED_RECONCILIATION_SQL


def reference_queries() -> dict[str, str]:
    """Reference SQL of the change-feed jobs by query name."""
    return {
        "reconciliation_incremental_refresh": RECONCILIATION_INCREMENTAL_REFRESH_SQL,
        "subscription_change_merge": SUBSCRIPTION_CHANGE_MERGE_SQL,
        "change_feed_quarantine": CHANGE_FEED_QUARANTINE_SQL,
        "change_delivery_dedup": CHANGE_DELIVERY_DEDUP_SQL,
        "subscription_history": SUBSCRIPTION_HISTORY_SQL,
        "subscription_state_as_of": SUBSCRIPTION_STATE_AS_OF_SQL,
        "late_change_arrivals": LATE_CHANGE_ARRIVALS_SQL,
        "merged_reconciliation": MERGED_RECONCILIATION_SQL,
        "merged_mrr_snapshot": MERGED_MRR_SNAPSHOT_SQL,
        "status_shift_after_feed": STATUS_SHIFT_AFTER_FEED_SQL,
    }
