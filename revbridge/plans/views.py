"""Expose the staged and intermediate results to SQL as temporary views.

Views store nothing: each query against them is planned from the sources, so
Catalyst still prunes columns and pushes filters into the Parquet scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from revbridge.operators.classify import classify
from revbridge.operators.matching import deal_billing_match
from revbridge.plans import inputs
from revbridge.settings import DEFAULT_AS_OF, DEFAULT_RUN_TS
from revbridge.sources.sinks import publish_view
from revbridge.sources.tables import read_source


def register_views(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, run_ts: dt.datetime = DEFAULT_RUN_TS
) -> list[str]:
    """Register the source, staged, matched, reconciled and mart views; return their names."""
    opps = inputs.staged_opportunities(spark, source_dir)
    subs = inputs.staged_subscriptions(spark, source_dir)
    matched = deal_billing_match(opps, subs)
    views = {
        "accounts": read_source(spark, "accounts", source_dir),
        "opportunities": read_source(spark, "opportunities", source_dir),
        "subscriptions": read_source(spark, "subscriptions", source_dir),
        "subscription_changes": read_source(spark, "subscription_changes", source_dir),
        "staged_opportunities": opps,
        "staged_subscriptions": subs,
        "deal_billing_match": matched,
        "reconciled": classify(matched),
        "reconciliation_fact": inputs.fact(spark, source_dir, run_ts),
        "account_dimension": inputs.accounts_dim(spark, source_dir, run_ts),
        "mrr_snapshot_monthly": inputs.snapshot(spark, source_dir, as_of, run_ts),
        "zombie_subscriptions": inputs.zombies(spark, source_dir, as_of, run_ts),
    }
    for name, df in views.items():
        publish_view(df, name)
    return list(views)
