"""Reference SQL (DuckDB dialect) stating what the reconciliation queries return.

The statements run over views named after the source tables (``accounts``,
``opportunities``, ``subscriptions``) with the default parameters of
:mod:`revbridge.settings` written in as literals.  Money is computed in whole
cents with integer half-away-from-zero division, independently of the decimal
arithmetic the Spark jobs use, so agreement between the two is a real check.
The test suite runs each statement and compares it with the job of the same name.
"""

from __future__ import annotations

AS_OF = "DATE '2025-03-31'"
RUN_TS = "TIMESTAMP '2025-04-01 00:00:00'"
FIRST_MONTH = "DATE '2023-03-01'"
CURRENT_MONTH = "DATE '2025-03-01'"


def _half_up_div(n: str, d: str) -> str:
    """Integer n / d rounded half away from zero (d may be negative)."""
    return f"(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))))"


def _cents_to_money(cents: str, type_name: str = "DECIMAL(16,2)") -> str:
    return f"CAST(CAST({cents} AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS {type_name})"


_AMOUNT_CENTS = "CAST(o.total_contract_value * 100 AS HUGEINT)"

STAGED_OPPORTUNITIES_SQL = """
SELECT opportunity_id, account_id AS crm_account_id, stage_name, type AS opportunity_type,
       CAST(amount AS DECIMAL(16,2)) AS total_contract_value,
       CAST(contract_term_months AS INTEGER) AS contract_term_months, close_date,
       contract_term_months > 12 AS is_multi_year_contract,
       stage_name = 'Closed Won' AS is_won,
       stage_name = 'Closed Lost - Churn' AS is_churned
FROM opportunities
"""

STAGED_SUBSCRIPTIONS_SQL = """
SELECT subscription_id, crm_opportunity_id, account_id, status AS subscription_status,
       currency AS currency_code, CAST(mrr AS DECIMAL(16,2)) AS mrr_amount,
       subscription_start_date, subscription_end_date,
       CAST((year(subscription_end_date) - year(subscription_start_date)) * 12
            + month(subscription_end_date) - month(subscription_start_date) AS INTEGER) AS actual_term_months,
       status = 'Active' AS is_active,
       status = 'Canceled' AS is_canceled
FROM subscriptions
"""

_EXPECTED = (
    "CASE WHEN o.contract_term_months IS NULL OR o.contract_term_months = 0 THEN NULL ELSE "
    + _cents_to_money(_half_up_div(_AMOUNT_CENTS, "o.contract_term_months"))
    + " END"
)

DEAL_BILLING_MATCH_SQL = f"""
WITH o AS ({STAGED_OPPORTUNITIES_SQL}), s AS ({STAGED_SUBSCRIPTIONS_SQL}),
j AS (
  SELECT o.opportunity_id, o.crm_account_id, s.subscription_id, o.stage_name, o.opportunity_type, o.close_date,
         o.total_contract_value, o.contract_term_months, o.is_multi_year_contract, o.is_won, o.is_churned,
         s.subscription_status, s.subscription_start_date, s.subscription_end_date, s.mrr_amount,
         s.actual_term_months, s.is_active, s.is_canceled,
         {_EXPECTED} AS crm_expected_mrr
  FROM o LEFT JOIN s ON s.crm_opportunity_id = o.opportunity_id
)
SELECT *,
       CAST(crm_expected_mrr - coalesce(mrr_amount, CAST(0 AS DECIMAL(16,2))) AS DECIMAL(17,2)) AS mrr_variance,
       CAST(abs(crm_expected_mrr - coalesce(mrr_amount, CAST(0 AS DECIMAL(16,2)))) AS DECIMAL(17,2)) AS mrr_variance_abs,
       CAST(date_diff('day', close_date, subscription_start_date) AS INTEGER) AS days_to_billing_start,
       CAST(abs(contract_term_months - coalesce(actual_term_months, contract_term_months)) AS INTEGER)
         AS term_variance_months
FROM j
"""

_FLAGGED = f"""
SELECT *,
       (subscription_id IS NULL) AND is_won AS is_orphaned_opportunity,
       subscription_start_date > close_date AS has_date_slip,
       mrr_variance_abs > 0.05 AS has_mrr_mismatch,
       term_variance_months > 0 AS has_term_mismatch,
       is_churned AND (subscription_id IS NOT NULL) AND is_active AS is_zombie_subscription
FROM ({DEAL_BILLING_MATCH_SQL})
"""

_CLASSIFIED = f"""
SELECT *,
  CASE WHEN is_zombie_subscription THEN 'Zombie Subscription'
       WHEN is_orphaned_opportunity THEN 'Missing Subscription'
       WHEN mrr_variance_abs > 0.05 THEN 'MRR Mismatch'
       WHEN has_date_slip THEN 'Date Slip'
       WHEN has_term_mismatch THEN 'Term Mismatch'
       ELSE 'Matched' END AS reconciliation_status,
  CASE WHEN is_zombie_subscription THEN 'Critical'
       WHEN is_orphaned_opportunity THEN 'Critical'
       WHEN mrr_variance_abs > 100 THEN 'High'
       WHEN mrr_variance_abs > 10 THEN 'Medium'
       WHEN has_date_slip THEN 'Medium'
       WHEN mrr_variance_abs > 0.05 THEN 'Low'
       ELSE 'None' END AS data_quality_severity,
  CAST(CASE WHEN is_zombie_subscription THEN mrr_amount * 12
       WHEN is_orphaned_opportunity THEN crm_expected_mrr * 12
       WHEN mrr_variance_abs > 0.05 THEN mrr_variance_abs * 12
       ELSE 0 END AS DECIMAL(16,2)) AS annual_financial_impact
FROM ({_FLAGGED})
"""

RECONCILIATION_FACT_SQL = f"""
SELECT md5(opportunity_id) AS reconciliation_id, opportunity_id, subscription_id, crm_account_id, close_date,
       subscription_start_date, subscription_end_date, stage_name, opportunity_type, subscription_status,
       is_multi_year_contract, is_won, is_churned, is_active, is_canceled, total_contract_value,
       contract_term_months, crm_expected_mrr, mrr_amount, mrr_variance, mrr_variance_abs,
       days_to_billing_start, term_variance_months, annual_financial_impact, is_orphaned_opportunity,
       has_date_slip, has_mrr_mismatch, has_term_mismatch, is_zombie_subscription, reconciliation_status,
       data_quality_severity, {RUN_TS} AS updated_at
FROM ({_CLASSIFIED})
"""

ACCOUNT_DIMENSION_SQL = f"""
SELECT account_id, account_name, segment, region,
       segment = 'Large Enterprise' AS is_enterprise, segment = 'Mid-Market' AS is_mid_market,
       segment = 'SMB' AS is_smb, region = 'AMER' AS is_amer, region = 'EMEA' AS is_emea,
       region = 'APAC' AS is_apac, {RUN_TS} AS updated_at
FROM accounts
"""

SUBSCRIPTION_MRR_SQL = f"""
SELECT subscription_id, opportunity_id, crm_account_id, subscription_start_date, subscription_end_date, close_date,
       mrr_amount, CAST(mrr_amount * 12 AS DECIMAL(18,2)) AS arr_amount, total_contract_value,
       contract_term_months, subscription_status, is_active, is_canceled, opportunity_type,
       is_multi_year_contract, stage_name, {RUN_TS} AS updated_at
FROM ({RECONCILIATION_FACT_SQL}) WHERE subscription_id IS NOT NULL
"""

_DAYS = f"CAST(date_diff('day', close_date, {AS_OF}) AS INTEGER)"
_RATIO_MICRO = _half_up_div(f"CAST({_DAYS} AS HUGEINT) * 1000000", "30")
_LEAKED = _cents_to_money(
    _half_up_div(f"CAST(mrr_amount * 100 AS HUGEINT) * {_RATIO_MICRO}", "1000000")
)

ZOMBIE_SUBSCRIPTIONS_SQL = f"""
SELECT opportunity_id, subscription_id, crm_account_id, close_date AS churned_date, subscription_start_date,
       subscription_end_date, opportunity_type, total_contract_value, mrr_amount AS monthly_revenue_leakage,
       annual_financial_impact AS annual_revenue_at_risk, {_DAYS} AS days_billing_after_churn,
       {_LEAKED} AS total_revenue_leaked, {RUN_TS} AS updated_at
FROM ({RECONCILIATION_FACT_SQL}) WHERE is_zombie_subscription
"""

MRR_SNAPSHOT_MONTHLY_SQL = f"""
WITH months AS (
  SELECT CAST(m AS DATE) AS report_month
  FROM generate_series(CAST({FIRST_MONTH} AS TIMESTAMP), CAST({CURRENT_MONTH} AS TIMESTAMP), INTERVAL 1 MONTH) t(m)
), f AS ({RECONCILIATION_FACT_SQL})
SELECT md5(f.subscription_id || '-' || strftime(months.report_month, '%Y-%m-%d')) AS mrr_snapshot_id,
       months.report_month, subscription_id, crm_account_id, opportunity_id, opportunity_type,
       is_multi_year_contract, contract_term_months, mrr_amount, CAST(mrr_amount * 12 AS DECIMAL(18,2)) AS arr_amount,
       subscription_status, reconciliation_status, data_quality_severity, is_zombie_subscription,
       has_mrr_mismatch, annual_financial_impact, {RUN_TS} AS updated_at
FROM f JOIN months
  ON CAST(date_trunc('month', f.subscription_start_date) AS DATE) <= months.report_month
 AND months.report_month < CAST(date_trunc('month', f.subscription_end_date) AS DATE)
WHERE f.subscription_id IS NOT NULL
"""

EXECUTIVE_SUMMARY_SQL = f"""
WITH g AS (
  SELECT reconciliation_status, data_quality_severity, count(*) AS issue_count,
         CAST(sum(annual_financial_impact) AS DECIMAL(38,2)) AS total_financial_impact
  FROM ({RECONCILIATION_FACT_SQL}) GROUP BY ALL
)
SELECT reconciliation_status, data_quality_severity, issue_count, total_financial_impact,
       CAST(CAST({_half_up_div('CAST(issue_count AS HUGEINT) * 10000', 'CAST(sum(issue_count) OVER () AS HUGEINT)')}
            AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(5,2)) AS pct_of_total
FROM g
ORDER BY total_financial_impact DESC NULLS LAST, reconciliation_status, data_quality_severity
"""

MRR_TREND_SQL = f"""
SELECT report_month, count(DISTINCT subscription_id) AS active_subscriptions,
       CAST(sum(mrr_amount) AS DECIMAL(38,2)) AS total_mrr,
       CAST(sum(arr_amount) AS DECIMAL(38,2)) AS total_arr,
       CAST(sum(CASE WHEN reconciliation_status = 'Matched' THEN mrr_amount ELSE 0 END) AS DECIMAL(38,2)) AS clean_mrr,
       CAST(sum(CASE WHEN data_quality_severity = 'Critical' THEN mrr_amount ELSE 0 END) AS DECIMAL(38,2)) AS at_risk_mrr
FROM ({MRR_SNAPSHOT_MONTHLY_SQL})
GROUP BY report_month ORDER BY report_month DESC
"""

MRR_BY_SEGMENT_SQL = f"""
SELECT a.segment, a.region, count(DISTINCT m.subscription_id) AS active_subscriptions,
       CAST(sum(m.mrr_amount) AS DECIMAL(38,2)) AS total_mrr, CAST(sum(m.arr_amount) AS DECIMAL(38,2)) AS total_arr
FROM ({MRR_SNAPSHOT_MONTHLY_SQL}) m JOIN accounts a ON m.crm_account_id = a.account_id
WHERE m.report_month = {CURRENT_MONTH}
GROUP BY a.segment, a.region
ORDER BY total_mrr DESC, a.segment, a.region
"""

MRR_TREND_BY_SEGMENT_SQL = f"""
SELECT m.report_month, a.segment, a.region, count(DISTINCT m.subscription_id) AS active_subscriptions,
       CAST(sum(m.mrr_amount) AS DECIMAL(38,2)) AS total_mrr, CAST(sum(m.arr_amount) AS DECIMAL(38,2)) AS total_arr
FROM ({MRR_SNAPSHOT_MONTHLY_SQL}) m JOIN accounts a ON m.crm_account_id = a.account_id
GROUP BY m.report_month, a.segment, a.region
"""

_EXP_CENTS = "CAST(crm_expected_mrr * 100 AS HUGEINT)"

ORPHAN_SUMMARY_SQL = f"""
SELECT count(*) AS orphaned_opportunities,
       CAST(sum(crm_expected_mrr) AS DECIMAL(38,2)) AS total_monthly_revenue_loss,
       CAST(sum(annual_financial_impact) AS DECIMAL(38,2)) AS total_annual_revenue_loss,
       CASE WHEN count(crm_expected_mrr) = 0 THEN NULL ELSE
         {_cents_to_money(_half_up_div(f'sum({_EXP_CENTS})', 'CAST(count(crm_expected_mrr) AS HUGEINT)'), 'DECIMAL(20,2)')}
       END AS avg_mrr_per_orphan,
       min(close_date) AS earliest_orphan_date, max(close_date) AS latest_orphan_date
FROM ({RECONCILIATION_FACT_SQL}) WHERE reconciliation_status = 'Missing Subscription'
"""

ORPHANED_OPPORTUNITIES_SQL = f"""
SELECT opportunity_id, crm_account_id, close_date, opportunity_type, crm_expected_mrr, annual_financial_impact,
       CAST(date_diff('day', close_date, {AS_OF}) AS INTEGER) AS days_unbilled
FROM ({RECONCILIATION_FACT_SQL}) WHERE reconciliation_status = 'Missing Subscription'
"""

ZOMBIE_REPORT_SQL = f"""
SELECT subscription_id, crm_account_id, churned_date, monthly_revenue_leakage, annual_revenue_at_risk,
       days_billing_after_churn, total_revenue_leaked
FROM ({ZOMBIE_SUBSCRIPTIONS_SQL})
ORDER BY annual_revenue_at_risk DESC NULLS LAST, subscription_id
"""

SOURCE_PROFILE_SQL = f"""
WITH o AS (
  SELECT count(*) AS opportunities, count(*) FILTER (WHERE stage_name = 'Closed Won') AS won,
         count(*) FILTER (WHERE stage_name = 'Closed Lost - Churn') AS churned,
         count(*) FILTER (WHERE contract_term_months > 12) AS multi_year
  FROM opportunities),
s AS (
  SELECT count(*) AS subscriptions, count(*) FILTER (WHERE status = 'Active') AS active,
         count(*) FILTER (WHERE status = 'Canceled') AS canceled
  FROM subscriptions)
SELECT opportunities, won, churned, multi_year,
       CASE WHEN opportunities = 0 THEN NULL ELSE
         CAST(CAST({_half_up_div('CAST(multi_year AS HUGEINT) * 1000', 'CAST(opportunities AS HUGEINT)')} AS DECIMAL(38,0))
              * CAST(0.1 AS DECIMAL(2,1)) AS DECIMAL(4,1)) END AS pct_multi_year,
       subscriptions, active, canceled
FROM o, s
"""

RECONCILIATION_BY_SEGMENT_SQL = f"""
SELECT a.segment, a.region, f.reconciliation_status, count(*) AS deals,
       CAST(sum(f.annual_financial_impact) AS DECIMAL(38,2)) AS total_financial_impact,
       CAST(sum(f.crm_expected_mrr) AS DECIMAL(38,2)) AS expected_mrr
FROM ({RECONCILIATION_FACT_SQL}) f LEFT JOIN accounts a ON f.crm_account_id = a.account_id
GROUP BY ALL
"""

RECONCILIATION_BY_CLOSE_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', close_date) AS DATE) AS close_month, reconciliation_status, count(*) AS deals,
       CAST(sum(annual_financial_impact) AS DECIMAL(38,2)) AS total_financial_impact,
       CAST(sum(crm_expected_mrr) AS DECIMAL(38,2)) AS expected_mrr,
       CAST(sum(mrr_amount) AS DECIMAL(38,2)) AS billed_mrr
FROM ({RECONCILIATION_FACT_SQL}) GROUP BY ALL
"""

ZOMBIE_LEAKAGE_BY_SEGMENT_SQL = f"""
SELECT a.segment, a.region, count(DISTINCT z.subscription_id) AS zombies,
       CAST(sum(z.monthly_revenue_leakage) AS DECIMAL(38,2)) AS monthly_leakage,
       CAST(sum(z.annual_revenue_at_risk) AS DECIMAL(38,2)) AS annual_at_risk,
       CAST(sum(z.total_revenue_leaked) AS DECIMAL(38,2)) AS total_leaked
FROM ({ZOMBIE_SUBSCRIPTIONS_SQL}) z LEFT JOIN accounts a ON z.crm_account_id = a.account_id
GROUP BY ALL
"""

TOP_ACCOUNTS_BY_IMPACT_SQL = f"""
WITH g AS (
  SELECT crm_account_id, CAST(sum(annual_financial_impact) AS DECIMAL(38,2)) AS total_impact, count(*) AS deals,
         count(*) FILTER (WHERE data_quality_severity = 'Critical') AS critical_deals
  FROM ({RECONCILIATION_FACT_SQL}) WHERE crm_account_id IS NOT NULL GROUP BY crm_account_id
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY total_impact DESC, crm_account_id COLLATE "binary") AS INTEGER) AS impact_rank, *
  FROM g WHERE total_impact IS NOT NULL
)
SELECT impact_rank, crm_account_id, total_impact, deals, critical_deals FROM r WHERE impact_rank <= 20
"""

ACCOUNT_REVENUE_PROFILE_SQL = f"""
SELECT crm_account_id, count(*) AS deals, count(DISTINCT subscription_id) AS subscriptions,
       CAST(sum(crm_expected_mrr) AS DECIMAL(38,2)) AS expected_mrr,
       CAST(sum(mrr_amount) AS DECIMAL(38,2)) AS billed_mrr,
       CAST(sum(annual_financial_impact) AS DECIMAL(38,2)) AS total_impact,
       ['Critical', 'High', 'Medium', 'Low', 'None'][min(CASE data_quality_severity
           WHEN 'Critical' THEN 1 WHEN 'High' THEN 2 WHEN 'Medium' THEN 3 WHEN 'Low' THEN 4 WHEN 'None' THEN 5 END)]
         AS worst_severity
FROM ({RECONCILIATION_FACT_SQL}) GROUP BY crm_account_id
"""

UPSELL_ATTACH_RATE_SQL = f"""
WITH won AS (
  SELECT crm_account_id, bool_or(opportunity_type = 'New Business') AS has_new,
         bool_or(opportunity_type = 'Add-On Business') AS has_addon
  FROM ({STAGED_OPPORTUNITIES_SQL}) WHERE is_won AND crm_account_id IS NOT NULL GROUP BY crm_account_id
), seg AS (SELECT DISTINCT account_id, segment FROM accounts)
SELECT seg.segment,
       count(DISTINCT CASE WHEN coalesce(has_new, false) THEN won.crm_account_id END) AS new_accounts,
       count(DISTINCT CASE WHEN coalesce(has_new, false) AND coalesce(has_addon, false) THEN won.crm_account_id END)
         AS addon_accounts,
       CAST(count(DISTINCT CASE WHEN coalesce(has_new, false) AND coalesce(has_addon, false) THEN won.crm_account_id END)
            AS DOUBLE) / nullif(count(DISTINCT CASE WHEN coalesce(has_new, false) THEN won.crm_account_id END), 0)
         AS attach_rate
FROM won LEFT JOIN seg ON won.crm_account_id = seg.account_id
GROUP BY seg.segment
"""

BILLING_START_LAG_SQL = f"""
WITH g AS (
  SELECT opportunity_type, days_to_billing_start, count(*) AS deals
  FROM ({RECONCILIATION_FACT_SQL}) WHERE days_to_billing_start IS NOT NULL GROUP BY ALL
)
SELECT opportunity_type, days_to_billing_start, deals,
       CAST(deals AS DOUBLE) / sum(deals) OVER (PARTITION BY opportunity_type) AS share
FROM g
"""

UNBILLED_CHURNED_DEALS_SQL = f"""
SELECT opportunity_id, crm_account_id, close_date, crm_expected_mrr, mrr_variance_abs, reconciliation_status,
       data_quality_severity, annual_financial_impact
FROM ({RECONCILIATION_FACT_SQL}) WHERE is_churned AND subscription_id IS NULL
"""

TERM_MISMATCH_DETAILS_SQL = f"""
SELECT opportunity_id, subscription_id, contract_term_months, actual_term_months, term_variance_months,
       subscription_status, subscription_start_date, subscription_end_date
FROM ({DEAL_BILLING_MATCH_SQL}) WHERE term_variance_months > 0
"""

VARIANCE_TOLERANCE_WARNINGS_SQL = f"""
SELECT opportunity_id, mrr_variance_abs, reconciliation_status
FROM ({RECONCILIATION_FACT_SQL})
WHERE mrr_variance_abs > 1000 AND reconciliation_status <> 'Zombie Subscription'
"""

UPCOMING_RENEWALS_SQL = f"""
SELECT DISTINCT subscription_id, opportunity_id, crm_account_id, subscription_end_date,
       CAST(date_diff('day', {AS_OF}, subscription_end_date) AS INTEGER) AS days_to_end, mrr_amount, arr_amount
FROM ({SUBSCRIPTION_MRR_SQL})
WHERE subscription_status = 'Active' AND subscription_end_date >= {AS_OF}
  AND subscription_end_date < {AS_OF} + INTERVAL 90 DAY
"""

ACTIVE_PAST_END_SQL = f"""
SELECT DISTINCT subscription_id, crm_opportunity_id, account_id, subscription_end_date,
       CAST(date_diff('day', subscription_end_date, {AS_OF}) AS INTEGER) AS days_past_end, mrr
FROM subscriptions WHERE status = 'Active' AND subscription_end_date < {AS_OF}
"""

EARLY_CANCELLATIONS_SQL = """
SELECT DISTINCT subscription_id, crm_opportunity_id, account_id, mrr,
       CAST(date_diff('day', subscription_start_date, subscription_end_date) AS INTEGER) AS served_days,
       CAST((year(subscription_end_date) - year(subscription_start_date)) * 12
            + month(subscription_end_date) - month(subscription_start_date) AS INTEGER) AS served_months
FROM subscriptions
WHERE status = 'Canceled' AND subscription_start_date IS NOT NULL AND subscription_end_date IS NOT NULL
"""

CURRENCY_EXCEPTIONS_SQL = """
SELECT DISTINCT subscription_id, crm_opportunity_id, currency, mrr, status
FROM subscriptions WHERE currency IS NULL OR currency <> 'USD'
"""

BILLING_ACCOUNT_MISMATCH_SQL = """
SELECT s.subscription_id, o.opportunity_id, o.account_id AS crm_account_id, s.account_id AS billing_account_id
FROM subscriptions s JOIN opportunities o ON s.crm_opportunity_id = o.opportunity_id
WHERE o.account_id IS DISTINCT FROM s.account_id
"""

DEALS_BILLED_TWICE_SQL = """
WITH s AS (
  SELECT DISTINCT subscription_id, crm_opportunity_id, mrr, subscription_start_date FROM subscriptions
  WHERE crm_opportunity_id IN (SELECT opportunity_id FROM opportunities)
)
SELECT crm_opportunity_id AS opportunity_id, count(DISTINCT subscription_id) AS subscriptions,
       CAST(sum(mrr) AS DECIMAL(38,2)) AS total_mrr, min(subscription_start_date) AS first_start
FROM s GROUP BY crm_opportunity_id HAVING count(DISTINCT subscription_id) >= 2
"""

KEY_DUPLICATES_SQL = """
SELECT 'accounts' AS table_name, account_id AS key_value, count(*) AS occurrences,
       count(DISTINCT (account_id, account_name, segment, region)) AS distinct_rows
FROM accounts WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1
UNION ALL
SELECT 'opportunities', opportunity_id, count(*),
       count(DISTINCT (opportunity_id, account_id, stage_name, close_date, amount, type, contract_term_months))
FROM opportunities WHERE opportunity_id IS NOT NULL GROUP BY opportunity_id HAVING count(*) > 1
UNION ALL
SELECT 'subscriptions', subscription_id, count(*),
       count(DISTINCT (subscription_id, crm_opportunity_id, account_id, subscription_start_date,
                       subscription_end_date, mrr, currency, status))
FROM subscriptions WHERE subscription_id IS NOT NULL GROUP BY subscription_id HAVING count(*) > 1
"""

REQUIRED_VALUE_GAPS_SQL = """
SELECT 'accounts' AS table_name, 'account_id' AS column_name, account_id AS row_key FROM accounts WHERE account_id IS NULL
UNION ALL SELECT 'opportunities', 'opportunity_id', opportunity_id FROM opportunities WHERE opportunity_id IS NULL
UNION ALL SELECT 'opportunities', 'account_id', opportunity_id FROM opportunities WHERE account_id IS NULL
UNION ALL SELECT 'subscriptions', 'subscription_id', subscription_id FROM subscriptions WHERE subscription_id IS NULL
UNION ALL SELECT 'subscriptions', 'crm_opportunity_id', subscription_id FROM subscriptions WHERE crm_opportunity_id IS NULL
"""

UNACCEPTED_VALUES_SQL = """
SELECT 'accounts' AS table_name, 'segment' AS column_name, segment AS value, count(*) AS occurrences
FROM accounts WHERE segment IS NOT NULL AND segment NOT IN ('SMB', 'Mid-Market', 'Large Enterprise') GROUP BY segment
UNION ALL
SELECT 'accounts', 'region', region, count(*)
FROM accounts WHERE region IS NOT NULL AND region NOT IN ('AMER', 'EMEA', 'APAC') GROUP BY region
UNION ALL
SELECT 'subscriptions', 'status', status, count(*)
FROM subscriptions WHERE status IS NOT NULL AND status NOT IN ('Active', 'Canceled') GROUP BY status
"""

DANGLING_REFERENCES_SQL = """
SELECT 'opportunity_account' AS relationship, opportunity_id AS child_key, account_id AS missing_value
FROM opportunities o
WHERE account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = o.account_id)
UNION ALL
SELECT 'subscription_opportunity', subscription_id, crm_opportunity_id
FROM subscriptions s
WHERE crm_opportunity_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM opportunities o WHERE o.opportunity_id = s.crm_opportunity_id)
"""

NEGATIVE_AMOUNTS_SQL = """
SELECT 'opportunities' AS table_name, 'amount' AS column_name, opportunity_id AS row_key, amount AS value
FROM opportunities WHERE amount < 0
UNION ALL
SELECT 'subscriptions', 'mrr', subscription_id, mrr FROM subscriptions WHERE mrr < 0
"""

SNAPSHOT_GRAIN_DUPLICATES_SQL = f"""
SELECT subscription_id, report_month, count(*) AS occurrences
FROM ({MRR_SNAPSHOT_MONTHLY_SQL}) GROUP BY subscription_id, report_month HAVING count(*) > 1
"""


DISCREPANCY_AGING_SQL = f"""
WITH d AS (
  SELECT CASE reconciliation_status WHEN 'Zombie Subscription' THEN 'zombie'
                                    WHEN 'Missing Subscription' THEN 'orphan' END AS kind,
         date_diff('day', close_date, {AS_OF}) AS days, annual_financial_impact
  FROM ({RECONCILIATION_FACT_SQL})
)
SELECT kind,
       CASE WHEN days IS NULL THEN 'unknown' WHEN days < 0 THEN 'not yet due' WHEN days <= 30 THEN '0-30'
            WHEN days <= 90 THEN '31-90' WHEN days <= 180 THEN '91-180' WHEN days <= 365 THEN '181-365'
            ELSE 'over 365' END AS age_bucket,
       count(*) AS deals, CAST(sum(annual_financial_impact) AS DECIMAL(38,2)) AS total_financial_impact
FROM d WHERE kind IS NOT NULL GROUP BY ALL
"""


_MONTH_DAYS = (
    "greatest(0, date_diff('day', greatest(m.report_month, f.close_date), "
    f"least(CAST(m.report_month + INTERVAL 1 MONTH AS DATE), {AS_OF})))"
)
_MONTH_RATIO = _half_up_div(f"CAST({_MONTH_DAYS} AS HUGEINT) * 1000000", "30")
_MONTH_LEAKED = _cents_to_money(_half_up_div(f"CAST(f.mrr_amount * 100 AS HUGEINT) * {_MONTH_RATIO}", "1000000"))

REVENUE_LEAKAGE_BY_MONTH_SQL = f"""
WITH f AS ({RECONCILIATION_FACT_SQL}),
months AS (
  SELECT CAST(m AS DATE) AS report_month
  FROM generate_series(CAST({FIRST_MONTH} AS TIMESTAMP), CAST({CURRENT_MONTH} AS TIMESTAMP), INTERVAL 1 MONTH) t(m)
),
rows AS (
  SELECT m.report_month, {_MONTH_LEAKED} AS leaked, CAST(NULL AS DECIMAL(16,2)) AS unbilled
  FROM f JOIN months m ON m.report_month >= CAST(date_trunc('month', f.close_date) AS DATE)
  WHERE f.is_zombie_subscription AND f.close_date IS NOT NULL
  UNION ALL
  SELECT m.report_month, CAST(NULL AS DECIMAL(16,2)), f.crm_expected_mrr
  FROM f JOIN months m ON m.report_month >= CAST(date_trunc('month', f.close_date) AS DATE)
    AND m.report_month < date_trunc('month', f.close_date) + to_months(f.contract_term_months)
  WHERE f.reconciliation_status = 'Missing Subscription' AND f.close_date IS NOT NULL
)
SELECT report_month, CAST(sum(leaked) AS DECIMAL(38,2)) AS zombie_leaked,
       CAST(sum(unbilled) AS DECIMAL(38,2)) AS orphan_unbilled
FROM rows GROUP BY report_month
"""


def reference_queries() -> dict[str, str]:
    """Reference SQL by query name."""
    return {
    }
