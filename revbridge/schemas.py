"""Fixed schemas of the source extracts, the billing change feed and exchange rates.

Every field is nullable so that dirty rows load and the checks can report them.
Money is decimal(16,2); dates are DateType; feed instants are UTC timestamps.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(16, 2)

ACCOUNTS = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("account_name", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("region", T.StringType()),
])

OPPORTUNITIES = T.StructType([
    T.StructField("opportunity_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("stage_name", T.StringType()),
    T.StructField("close_date", T.DateType()),
    T.StructField("amount", MONEY),
    T.StructField("type", T.StringType()),
    T.StructField("contract_term_months", T.IntegerType()),
])

SUBSCRIPTIONS = T.StructType([
    T.StructField("subscription_id", T.StringType()),
    T.StructField("crm_opportunity_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("subscription_start_date", T.DateType()),
    T.StructField("subscription_end_date", T.DateType()),
    T.StructField("mrr", MONEY),
    T.StructField("currency", T.StringType()),
    T.StructField("status", T.StringType()),
])

SUBSCRIPTION_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("subscription_id", T.StringType()),
    T.StructField("change_type", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("crm_opportunity_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("subscription_start_date", T.DateType()),
    T.StructField("subscription_end_date", T.DateType()),
    T.StructField("mrr", MONEY),
    T.StructField("currency", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("change_reason", T.StringType()),
])

EXCHANGE_RATES = T.StructType([
    T.StructField("currency", T.StringType()),
    T.StructField("rate_date", T.DateType()),
    T.StructField("usd_rate", T.DecimalType(18, 8)),
])

SOURCE_SCHEMAS = {
    "accounts": ACCOUNTS,
    "opportunities": OPPORTUNITIES,
    "subscriptions": SUBSCRIPTIONS,
    "subscription_changes": SUBSCRIPTION_CHANGES,
    "exchange_rates": EXCHANGE_RATES,
}

# Columns that describe a subscription's billing state, in source order.
SUBSCRIPTION_STATE_COLUMNS = [
    "crm_opportunity_id",
    "account_id",
    "subscription_start_date",
    "subscription_end_date",
    "mrr",
    "currency",
    "status",
]

# Accepted values of the enumerated source columns.
SEGMENTS = ["SMB", "Mid-Market", "Large Enterprise"]
REGIONS = ["AMER", "EMEA", "APAC"]
SUBSCRIPTION_STATUSES = ["Active", "Canceled"]
CHANGE_TYPES = ["insert", "update", "cancel", "delete"]

# Stage names and deal types with a meaning in the reconciliation.
STAGE_WON = "Closed Won"
STAGE_CHURNED = "Closed Lost - Churn"
TYPE_NEW = "New Business"
TYPE_ADD_ON = "Add-On Business"

# Reconciliation statuses in ladder order, and severities from worst to best.
STATUSES = [
    "Zombie Subscription",
    "Missing Subscription",
    "MRR Mismatch",
    "Date Slip",
    "Term Mismatch",
    "Matched",
]
SEVERITIES = ["Critical", "High", "Medium", "Low", "None"]
