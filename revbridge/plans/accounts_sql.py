"""Reference SQL (DuckDB dialect) for the account-level jobs.

Movements are stated over a dense account x month grid with ``lag``, and the
account groups with a recursive reachability query: both are brute-force
formulations of what the Spark jobs compute without a grid or a loop of joins.
"""

from __future__ import annotations

from revbridge.plans.reference_sql import CURRENT_MONTH, FIRST_MONTH, MRR_SNAPSHOT_MONTHLY_SQL

ACCOUNT_MRR_MONTHLY_SQL = f"""
SELECT crm_account_id, report_month, count(DISTINCT subscription_id) AS subscriptions,
       CAST(sum(mrr_amount) AS DECIMAL(38,2)) AS mrr, CAST(sum(arr_amount) AS DECIMAL(38,2)) AS arr
FROM ({MRR_SNAPSHOT_MONTHLY_SQL}) GROUP BY crm_account_id, report_month
"""

_GRID = f"""
WITH am AS ({ACCOUNT_MRR_MONTHLY_SQL}),
months AS (
  SELECT CAST(m AS DATE) AS report_month
  FROM generate_series(CAST({FIRST_MONTH} AS TIMESTAMP), CAST({CURRENT_MONTH} AS TIMESTAMP), INTERVAL 1 MONTH) t(m)
),
acc AS (SELECT DISTINCT crm_account_id FROM am WHERE crm_account_id IS NOT NULL),
grid AS (
  SELECT acc.crm_account_id, months.report_month, CAST(coalesce(am.mrr, 0) AS DECIMAL(38,2)) AS v
  FROM acc CROSS JOIN months
  LEFT JOIN am ON am.crm_account_id = acc.crm_account_id AND am.report_month = months.report_month
),
lagged AS (
  SELECT *, lag(v) OVER (PARTITION BY crm_account_id ORDER BY report_month) AS p FROM grid
)
"""

_KIND = (
    "CASE WHEN p = 0 THEN 'new' WHEN v = 0 THEN 'churn' WHEN v - p > 0 THEN 'expansion' ELSE 'contraction' END"
)

MRR_MOVEMENTS_SQL = f"""{_GRID}
SELECT crm_account_id, report_month, CAST(p AS DECIMAL(38,2)) AS previous_mrr, v AS current_mrr,
       CAST(v - p AS DECIMAL(38,2)) AS delta_mrr, {_KIND} AS movement
FROM lagged WHERE p IS NOT NULL AND v <> p
"""

MRR_BRIDGE_MONTHLY_SQL = f"""{_GRID}
SELECT report_month, CAST(sum(p) AS DECIMAL(38,2)) AS opening_mrr,
       CAST(coalesce(sum(v - p) FILTER (WHERE v <> p AND {_KIND} = 'new'), 0) AS DECIMAL(38,2)) AS new_mrr,
       CAST(coalesce(sum(v - p) FILTER (WHERE v <> p AND {_KIND} = 'expansion'), 0) AS DECIMAL(38,2))
         AS expansion_mrr,
       CAST(coalesce(sum(v - p) FILTER (WHERE v <> p AND {_KIND} = 'contraction'), 0) AS DECIMAL(38,2))
         AS contraction_mrr,
       CAST(coalesce(sum(v - p) FILTER (WHERE v <> p AND {_KIND} = 'churn'), 0) AS DECIMAL(38,2)) AS churn_mrr,
       CAST(sum(v) AS DECIMAL(38,2)) AS closing_mrr
FROM (SELECT * FROM lagged WHERE p IS NOT NULL
      UNION ALL
      SELECT NULL, report_month, 0, 0 FROM months WHERE report_month > {FIRST_MONTH})
GROUP BY report_month
"""

COHORT_MRR_RETENTION_SQL = f"""
WITH am AS ({ACCOUNT_MRR_MONTHLY_SQL}),
r AS (SELECT crm_account_id, report_month, mrr FROM am WHERE crm_account_id IS NOT NULL),
coh AS (SELECT crm_account_id, min(report_month) AS cohort_month FROM r GROUP BY crm_account_id),
cells AS (
  SELECT cohort_month, CAST(date_diff('month', cohort_month, report_month) AS INTEGER) AS months_since,
         count(*) AS accounts, sum(mrr) AS mrr
  FROM r JOIN coh USING (crm_account_id) GROUP BY ALL
),
grid AS (
  SELECT DISTINCT cohort_month,
         CAST(unnest(generate_series(0, date_diff('month', cohort_month, {CURRENT_MONTH}))) AS INTEGER) AS months_since
  FROM coh
),
filled AS (
  SELECT g.cohort_month, g.months_since, coalesce(c.accounts, 0) AS accounts,
         CAST(coalesce(c.mrr, 0) AS DECIMAL(38,2)) AS mrr
  FROM grid g LEFT JOIN cells c USING (cohort_month, months_since)
)
SELECT f.cohort_month, f.months_since, f.accounts, f.mrr,
       CAST(f.mrr AS DOUBLE) / nullif(CAST(b.mrr AS DOUBLE), 0) AS retention
FROM filled f JOIN filled b ON b.cohort_month = f.cohort_month AND b.months_since = 0
"""

DEAL_BILLING_NORMALIZED_MATCH_SQL = """
WITH d AS (SELECT DISTINCT opportunity_id FROM opportunities)
SELECT DISTINCT s.subscription_id, s.crm_opportunity_id, d.opportunity_id
FROM subscriptions s
JOIN d ON lower(regexp_replace(s.crm_opportunity_id, '^\\s+|\\s+$', '', 'g'))
        = lower(regexp_replace(d.opportunity_id, '^\\s+|\\s+$', '', 'g'))
WHERE s.crm_opportunity_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM d d2 WHERE d2.opportunity_id = s.crm_opportunity_id)
"""

ACCOUNT_LINK_GROUPS_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT o.account_id AS a, s.account_id AS b
  FROM subscriptions s JOIN opportunities o ON s.crm_opportunity_id = o.opportunity_id
  WHERE o.account_id IS NOT NULL AND s.account_id IS NOT NULL AND o.account_id <> s.account_id
),
e AS (SELECT a AS u, b AS v FROM links UNION SELECT b, a FROM links),
reach(node, label) AS (
  SELECT DISTINCT u, u FROM e
  UNION
  SELECT e.v, reach.label FROM reach JOIN e ON e.u = reach.node
),
g AS (SELECT node, min(label COLLATE "binary") AS group_id FROM reach GROUP BY node)
SELECT node AS account_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g
"""


def reference_queries() -> dict[str, str]:
    """Reference SQL of the account-level jobs by query name."""
    return {
        "account_mrr_monthly": ACCOUNT_MRR_MONTHLY_SQL,
        "mrr_movements": MRR_MOVEMENTS_SQL,
        "mrr_bridge_monthly": MRR_BRIDGE_MONTHLY_SQL,
        "cohort_mrr_retention": COHORT_MRR_RETENTION_SQL,
        "deal_billing_normalized_match": DEAL_BILLING_NORMALIZED_MATCH_SQL,
        "account_link_groups": ACCOUNT_LINK_GROUPS_SQL,
    }
