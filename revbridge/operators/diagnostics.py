"""Row-level diagnostics of the raw extracts and of the snapshot grain."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revbridge.schemas import REGIONS, SEGMENTS, SUBSCRIPTION_STATUSES


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def key_duplicates(tables: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Key values occurring in more than one row, per table.

    ``distinct_rows`` counts distinct whole rows among the repeats (NULLs equal),
    so 1 means only exact copies and more means conflicting versions.  Rows are
    first grouped by their full content, which collapses copies before the
    shuffle on the key.
    """
    parts = []
    for name, df, key in tables:
        by_row = df.where(F.col(key).isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            by_row.groupBy(F.col(key).alias("key_value"))
            .agg(F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(name).alias("table_name"), "key_value", "occurrences", "distinct_rows")
        )
    return _union(parts)


def required_value_gaps(tables: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """One row per source row and required column that is NULL there."""
    parts = []
    for name, df, required in tables:
        first = df.columns[0]
        for col in required:
            parts.append(
                df.where(F.col(col).isNull()).select(
                    F.lit(name).alias("table_name"),
                    F.lit(col).alias("column_name"),
                    F.col(first).cast("string").alias("row_key"),
                )
            )
    return _union(parts)


def unaccepted_values(accounts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Non-NULL values outside the accepted lists, with the rows holding each."""
    specs = [
        ("accounts", accounts, "segment", SEGMENTS),
        ("accounts", accounts, "region", REGIONS),
        ("subscriptions", subscriptions, "status", SUBSCRIPTION_STATUSES),
    ]
    parts = []
    for table, df, col, values in specs:
        c = F.col(col)
        parts.append(
            df.where(c.isNotNull() & ~c.isin(values))
            .groupBy(c.alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "value", "occurrences")
        )
    return _union(parts)


def dangling_references(accounts: DataFrame, opportunities: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Deals naming no known account and subscriptions naming no known deal.

    Anti-joins against the distinct parent keys; adaptive execution broadcasts
    the key set when it is measured small and splits a hot child key otherwise.
    """
    acct_keys = accounts.select(F.col("account_id").alias("k")).distinct()
    opp_keys = opportunities.select(F.col("opportunity_id").alias("k")).distinct()
    deals = (
        opportunities.where(F.col("account_id").isNotNull())
        .join(acct_keys, F.col("account_id") == F.col("k"), "left_anti")
        .select(
            F.lit("opportunity_account").alias("relationship"),
            F.col("opportunity_id").alias("child_key"),
            F.col("account_id").alias("missing_value"),
        )
    )
    subs = (
        subscriptions.where(F.col("crm_opportunity_id").isNotNull())
        .join(opp_keys, F.col("crm_opportunity_id") == F.col("k"), "left_anti")
        .select(
            F.lit("subscription_opportunity").alias("relationship"),
            F.col("subscription_id").alias("child_key"),
            F.col("crm_opportunity_id").alias("missing_value"),
        )
    )
    return deals.unionByName(subs)


def negative_amounts(opportunities: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Deals with a negative contract value and subscriptions with a negative MRR."""
    deals = opportunities.where(F.col("amount") < 0).select(
        F.lit("opportunities").alias("table_name"),
        F.lit("amount").alias("column_name"),
        F.col("opportunity_id").alias("row_key"),
        F.col("amount").alias("value"),
    )
    subs = subscriptions.where(F.col("mrr") < 0).select(
        F.lit("subscriptions").alias("table_name"),
        F.lit("mrr").alias("column_name"),
        F.col("subscription_id").alias("row_key"),
        F.col("mrr").alias("value"),
    )
    return deals.unionByName(subs)


def snapshot_grain_duplicates(snapshot: DataFrame) -> DataFrame:
    """Subscription-months held by more than one snapshot row."""
    return (
        snapshot.groupBy("subscription_id", "report_month")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )
