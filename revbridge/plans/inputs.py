"""Shared inputs of the jobs: staged sources and the reconciliation fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from revbridge.operators.classify import reconcile
from revbridge.operators.marts import account_dimension, monthly_snapshot, reconciliation_fact, zombie_subscriptions
from revbridge.operators.staging import stage_accounts, stage_opportunities, stage_subscriptions
from revbridge.settings import DEFAULT_AS_OF, DEFAULT_RUN_TS, LOOKBACK_MONTHS
from revbridge.sources.tables import read_source


def staged_opportunities(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_opportunities(read_source(spark, "opportunities", source_dir))


def staged_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_subscriptions(read_source(spark, "subscriptions", source_dir))


def fact(spark: SparkSession, source_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The reconciliation fact built from the source extracts."""
    reconciled = reconcile(staged_opportunities(spark, source_dir), staged_subscriptions(spark, source_dir))
    return reconciliation_fact(reconciled, run_ts)


def fact_on(spark: SparkSession, source_dir: str, subscriptions: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The reconciliation fact with ``subscriptions`` (raw shape) as billing state."""
    reconciled = reconcile(staged_opportunities(spark, source_dir), stage_subscriptions(subscriptions))
    return reconciliation_fact(reconciled, run_ts)


def snapshot(
    spark: SparkSession,
    source_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    lookback_months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """The monthly MRR snapshot built from the source extracts."""
    return monthly_snapshot(fact(spark, source_dir, run_ts), as_of, run_ts, lookback_months)


def zombies(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, run_ts: dt.datetime = DEFAULT_RUN_TS
) -> DataFrame:
    return zombie_subscriptions(fact(spark, source_dir, run_ts), as_of, run_ts)


def accounts_dim(spark: SparkSession, source_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    return account_dimension(stage_accounts(read_source(spark, "accounts", source_dir)), run_ts)
