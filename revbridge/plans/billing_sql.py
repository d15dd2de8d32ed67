"""Reference SQL (DuckDB dialect) for jobs on billing changes over time, repair and currency.

Runs over views named after the source tables, with the jobs' default parameters as literals.
"""

from __future__ import annotations

from revbridge.plans.feed_sql import STATE, SUBSCRIPTION_CHANGE_MERGE_SQL, SUBSCRIPTION_HISTORY_SQL
from revbridge.plans.reference_sql import (
    AS_OF,
    CURRENT_MONTH,
    DEAL_BILLING_MATCH_SQL,
    FIRST_MONTH,
    MRR_SNAPSHOT_MONTHLY_SQL,
    RECONCILIATION_FACT_SQL,
)

_HELD = f"""
SELECT * FROM ({SUBSCRIPTION_HISTORY_SQL}) WHERE valid_from IS NULL OR valid_to IS NULL OR valid_from <> valid_to
"""

# The reconciliation with every version as a subscription of its own and each deal once.
_VERSION_FACT = RECONCILIATION_FACT_SQL.replace("FROM opportunities\n", "FROM (SELECT DISTINCT * FROM opportunities) one\n").replace(
    "FROM subscriptions\n",
    f"FROM (SELECT subscription_id || '/' || coalesce(change_id, -1) AS subscription_id, {STATE} FROM ({_HELD})) versions\n",
)

DISCREPANCY_EPISODES_SQL = f"""
WITH v AS (
  SELECT h.subscription_id, h.valid_from, h.valid_to, f.opportunity_id, f.reconciliation_status, f.annual_financial_impact
  FROM ({_HELD}) h JOIN ({_VERSION_FACT}) f ON f.subscription_id = h.subscription_id || '/' || coalesce(h.change_id, -1)
), marked AS (
  SELECT *, CASE WHEN lag(valid_to) OVER w = valid_from AND lag(opportunity_id) OVER w = opportunity_id
                  AND lag(reconciliation_status) OVER w = reconciliation_status THEN 0 ELSE 1 END AS begins
  FROM v WINDOW w AS (PARTITION BY subscription_id ORDER BY valid_from NULLS FIRST)
), runs AS (
  SELECT *, sum(begins) OVER (PARTITION BY subscription_id ORDER BY valid_from NULLS FIRST) AS run,
         row_number() OVER (PARTITION BY subscription_id ORDER BY valid_from NULLS FIRST) AS n
  FROM marked
), edges AS (
  SELECT *, min(n) OVER (PARTITION BY subscription_id, run) AS low, max(n) OVER (PARTITION BY subscription_id, run) AS high FROM runs
)
SELECT a.subscription_id, a.valid_from AS started_at, b.valid_to AS ended_at, a.opportunity_id, a.reconciliation_status,
       a.high - a.low + 1 AS versions, b.annual_financial_impact
FROM edges a JOIN edges b ON a.subscription_id = b.subscription_id AND a.run = b.run AND a.n = a.low AND b.n = b.high
WHERE a.reconciliation_status <> 'Matched'
"""

_KEY = r"lower(regexp_replace({0}, '^\s+|\s+$', '', 'g'))"

UNLINKED_BILLING_REPAIR_SQL = f"""
WITH s AS (
  SELECT DISTINCT subscription_id, account_id, subscription_start_date, mrr FROM subscriptions
  WHERE NOT EXISTS (SELECT 1 FROM opportunities WHERE {_KEY.format('opportunity_id')} = {_KEY.format('crm_opportunity_id')})
), o AS (
  SELECT DISTINCT opportunity_id, crm_account_id, close_date, crm_expected_mrr FROM ({DEAL_BILLING_MATCH_SQL}) d
  WHERE is_won AND NOT EXISTS (
    SELECT 1 FROM subscriptions WHERE {_KEY.format('crm_opportunity_id')} = {_KEY.format('d.opportunity_id')})
), p AS (
  SELECT s.subscription_id, o.opportunity_id, s.account_id, s.mrr, o.crm_expected_mrr
  FROM s JOIN o ON s.account_id = o.crm_account_id AND abs(date_diff('day', close_date, subscription_start_date)) <= 5
               AND abs(mrr - crm_expected_mrr) <= 0.05
)
SELECT *, count(*) OVER (PARTITION BY subscription_id) AS deals_for_subscription,
       count(*) OVER (PARTITION BY opportunity_id) AS subscriptions_for_deal,
       count(*) OVER (PARTITION BY subscription_id) = 1 AND count(*) OVER (PARTITION BY opportunity_id) = 1 AS is_certain
FROM p
"""

_CHANGES_ONCE = """
SELECT * FROM subscription_changes
WHERE subscription_id IS NOT NULL AND changed_at IS NOT NULL AND change_type IN ('insert', 'update', 'cancel', 'delete')
QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY received_at) = 1
"""

_ACTIVE = "CASE WHEN status = 'Active' THEN coalesce(mrr, 0) ELSE 0 END"

CLOSE_RESTATEMENT_SQL = f"""
WITH closes AS (
  SELECT unnest([TIMESTAMPTZ '2025-02-01 00:00:00+00', TIMESTAMPTZ '2025-03-01 00:00:00+00',
                 TIMESTAMPTZ '2025-04-01 00:00:00+00']) AS close_at
), once AS ({_CHANGES_ONCE}),
base AS (SELECT DISTINCT subscription_id, {_ACTIVE} AS active FROM subscriptions),
ids AS (SELECT subscription_id FROM base UNION SELECT subscription_id FROM once),
amounts AS (
  SELECT close_at, subscription_id,
    coalesce((SELECT {_ACTIVE} FROM once c WHERE c.subscription_id = ids.subscription_id AND changed_at < close_at
                AND received_at < close_at ORDER BY changed_at DESC, change_id DESC LIMIT 1),
             (SELECT active FROM base b WHERE b.subscription_id = ids.subscription_id), 0) AS known,
    coalesce((SELECT {_ACTIVE} FROM once c WHERE c.subscription_id = ids.subscription_id AND changed_at < close_at
                ORDER BY changed_at DESC, change_id DESC LIMIT 1),
             (SELECT active FROM base b WHERE b.subscription_id = ids.subscription_id), 0) AS restated
  FROM closes, ids
)
SELECT close_at, CAST(sum(known) AS DECIMAL(38,2)) AS known_mrr, CAST(sum(restated) AS DECIMAL(38,2)) AS restated_mrr,
       (SELECT count(*) FROM once c WHERE c.changed_at < a.close_at AND c.received_at >= a.close_at) AS late_changes,
       count(*) FILTER (WHERE known <> restated) AS restated_subscriptions
FROM amounts a GROUP BY close_at
"""

MRR_CHANGE_BY_REASON_SQL = f"""
WITH states AS (
  SELECT DISTINCT subscription_id, NULL AS change_id, NULL AS changed_at, NULL AS change_type, NULL AS change_reason,
         {_ACTIVE} AS active FROM subscriptions
  UNION ALL
  SELECT subscription_id, change_id, changed_at, change_type, change_reason, {_ACTIVE} FROM ({_CHANGES_ONCE})
), effects AS (
  SELECT *, active - coalesce(lag(active) OVER (PARTITION BY subscription_id
                              ORDER BY changed_at NULLS FIRST, change_id NULLS FIRST), 0) AS effect FROM states
)
SELECT CAST(date_trunc('month', changed_at AT TIME ZONE 'UTC') AS DATE) AS change_month, change_type, change_reason,
       count(*) AS changes, count(DISTINCT subscription_id) AS subscriptions, CAST(sum(effect) AS DECIMAL(38,2)) AS mrr_delta
FROM effects WHERE change_id IS NOT NULL GROUP BY ALL
"""

RENEWAL_OUTCOMES_SQL = f"""
WITH due AS (
  SELECT DISTINCT subscription_id, account_id, subscription_end_date AS ends, mrr FROM subscriptions
  WHERE status = 'Active' AND subscription_end_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
), o AS (
  SELECT due.*, m.mrr AS now_mrr,
         CASE WHEN m.subscription_id IS NULL OR m.status = 'Canceled' THEN 'canceled'
              WHEN m.subscription_end_date > due.ends THEN 'renewed' ELSE 'lapsed' END AS outcome
  FROM due LEFT JOIN ({SUBSCRIPTION_CHANGE_MERGE_SQL}) m USING (subscription_id)
)
SELECT CAST(date_trunc('month', ends) AS DATE) AS due_month, a.segment, count(*) AS due,
       count(*) FILTER (WHERE outcome = 'renewed') AS renewed, count(*) FILTER (WHERE outcome = 'canceled') AS canceled,
       count(*) FILTER (WHERE outcome = 'lapsed') AS lapsed, CAST(coalesce(sum(mrr), 0) AS DECIMAL(38,2)) AS due_mrr,
       CAST(coalesce(sum(now_mrr) FILTER (WHERE outcome = 'renewed'), 0) AS DECIMAL(38,2)) AS renewed_mrr,
       count(*) FILTER (WHERE outcome = 'renewed') / count(*) AS renewal_rate
FROM o LEFT JOIN (SELECT DISTINCT account_id, segment FROM accounts) a ON o.account_id = a.account_id
GROUP BY ALL
"""

MRR_SNAPSHOT_USD_SQL = f"""
WITH codes AS (SELECT DISTINCT subscription_id, currency FROM subscriptions),
rated AS (
  SELECT m.report_month, m.subscription_id, m.opportunity_id, c.currency AS currency_code, m.mrr_amount,
         CASE WHEN coalesce(upper(c.currency), 'USD') = 'USD' THEN CAST(1 AS DECIMAL(18,8)) ELSE
           (SELECT usd_rate FROM exchange_rates r
            WHERE r.currency = upper(c.currency) AND usd_rate IS NOT NULL AND rate_date <= m.report_month
            ORDER BY rate_date DESC LIMIT 1) END AS usd_rate
  FROM ({MRR_SNAPSHOT_MONTHLY_SQL}) m JOIN codes c ON c.subscription_id = m.subscription_id
)
SELECT *, CAST(round(CAST(mrr_amount AS DECIMAL(20,2)) * usd_rate, 2) AS DECIMAL(38,2)) AS mrr_usd FROM rated
"""


# Value in cents that a contract has earned after k months.
_EARNED = "CAST(sign(cents) * ((2 * abs(cents) * greatest(0, least({k}, term)) + term) // (2 * term)) AS HUGEINT)"


def _dollars(cents: str) -> str:
    return f"CAST(CAST(coalesce(sum({cents}), 0) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2))"


CONTRACT_BACKLOG_MONTHLY_SQL = f"""
WITH deals AS (
  SELECT DISTINCT opportunity_id, date_trunc('month', close_date) AS closed, CAST(amount * 100 AS HUGEINT) AS cents,
         CAST(contract_term_months AS HUGEINT) AS term
  FROM opportunities
  WHERE stage_name = 'Closed Won' AND close_date IS NOT NULL AND amount IS NOT NULL AND contract_term_months > 0
), months AS (
  SELECT CAST(m AS DATE) AS report_month
  FROM generate_series(CAST({FIRST_MONTH} AS TIMESTAMP), CAST({CURRENT_MONTH} AS TIMESTAMP), INTERVAL 1 MONTH) t(m)
), k AS (
  SELECT *, date_diff('month', closed, report_month) + 1 AS k FROM months LEFT JOIN deals ON closed <= report_month
)
SELECT report_month, {_dollars(f"CASE WHEN k > 1 THEN cents - {_EARNED.format(k='k - 1')} END")} AS opening_backlog,
       {_dollars("CASE WHEN k = 1 THEN cents END")} AS booked,
       {_dollars(f"{_EARNED.format(k='k')} - {_EARNED.format(k='k - 1')}")} AS earned,
       {_dollars(f"cents - {_EARNED.format(k='k')}")} AS closing_backlog,
       {_dollars(f"{_EARNED.format(k='k + 12')} - {_EARNED.format(k='k')}")} AS due_in_12_months
FROM k GROUP BY report_month
"""

SUBSCRIPTION_SURVIVAL_SQL = f"""
WITH s AS (
  SELECT DISTINCT subscription_id, account_id, subscription_start_date AS b, subscription_end_date AS e, status FROM subscriptions
), o AS (
  SELECT a.segment, date_diff('day', b, least(e, {AS_OF})) AS d, coalesce(status = 'Canceled' AND e <= {AS_OF}, false) AS gone
  FROM s LEFT JOIN (SELECT DISTINCT account_id, segment FROM accounts) a ON s.account_id = a.account_id
  WHERE b < e AND b < {AS_OF}
), steps AS (
  SELECT segment, d, count(*) FILTER (WHERE gone) AS canceled,
         (SELECT count(*) FROM o x WHERE x.segment IS NOT DISTINCT FROM o.segment AND x.d >= o.d) AS at_risk
  FROM o GROUP BY segment, d HAVING count(*) FILTER (WHERE gone) > 0
)
SELECT segment, CAST(d AS INTEGER) AS duration_days, at_risk, canceled,
       (SELECT product(1 - x.canceled / x.at_risk) FROM steps x
        WHERE x.segment IS NOT DISTINCT FROM steps.segment AND x.d <= steps.d) AS survival
FROM steps
"""


def reference_queries() -> dict[str, str]:
    """Reference SQL by query name."""
    return {
        "discrepancy_episodes": DISCREPANCY_EPISODES_SQL,
        "unlinked_billing_repair": UNLINKED_BILLING_REPAIR_SQL,
        "close_restatement": CLOSE_RESTATEMENT_SQL,
        "mrr_change_by_reason": MRR_CHANGE_BY_REASON_SQL,
        "renewal_outcomes": RENEWAL_OUTCOMES_SQL,
    }
