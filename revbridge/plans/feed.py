"""Jobs over the billing change feed: quarantine, merge, history and effects.

Jobs whose purpose is a stored table write it (replacing any earlier content)
under ``output_dir``, by default a fresh folder in the cluster's shared
checkpoint location, and return the table as read back from storage.
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from revbridge.operators import changes, episodes, marts, revenue_changes
from revbridge.plans import inputs
from revbridge.session import new_work_dir
from revbridge.settings import DEFAULT_AS_OF, DEFAULT_RUN_TS, LOOKBACK_MONTHS
from revbridge.sources.sinks import publish_table
from revbridge.sources.tables import read_source

# Instant used by the point-in-time job when the caller gives none.
DEFAULT_STATE_AT = dt.datetime(2025, 2, 15, 0, 0, 0, tzinfo=dt.timezone.utc)

# Month-end closes (the first instant after each month) of the change feed.
DEFAULT_CLOSES = tuple(dt.datetime(2025, month, 1, tzinfo=dt.timezone.utc) for month in (2, 3, 4))

# First and last end date of the subscriptions whose renewal is followed.
DEFAULT_RENEWAL_WINDOW = (dt.date(2025, 1, 1), dt.date(2025, 3, 31))

MERGED_RECONCILIATION_COLUMNS = [
    "reconciliation_id",
    "opportunity_id",
    "subscription_id",
    "subscription_status",
    "mrr_amount",
    "crm_expected_mrr",
    "mrr_variance_abs",
    "annual_financial_impact",
    "is_orphaned_opportunity",
    "is_zombie_subscription",
    "reconciliation_status",
    "data_quality_severity",
]

MERGED_SNAPSHOT_COLUMNS = [
    "mrr_snapshot_id",
    "report_month",
    "subscription_id",
    "opportunity_id",
    "mrr_amount",
    "arr_amount",
    "subscription_status",
    "reconciliation_status",
    "data_quality_severity",
]


def _stored(spark: SparkSession, df: DataFrame, name: str, output_dir: str | None) -> DataFrame:
    path = f"{output_dir or new_work_dir(spark, name)}/{name}"
    publish_table(df, path)
    return spark.read.parquet(path)


def _feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, "subscription_changes", source_dir)


def merged_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriptions after the whole change feed (lazy)."""
    base = changes.base_state(read_source(spark, "subscriptions", source_dir))
    return changes.merged_subscriptions(base, changes.valid_changes(_feed(spark, source_dir)))


def change_feed_quarantine(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store the feed rows that cannot be applied, with the reason."""
    return _stored(spark, changes.quarantine(_feed(spark, source_dir)), "change_feed_quarantine", output_dir)


def change_delivery_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per change with first arrival and delivery count."""
    return changes.delivery_dedup(_feed(spark, source_dir))


def subscription_change_merge(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store each subscription's billing state after the feed."""
    return _stored(spark, merged_state(spark, source_dir), "subscription_change_merge", output_dir)


def history(spark: SparkSession, source_dir: str) -> DataFrame:
    base = changes.base_state(read_source(spark, "subscriptions", source_dir))
    return changes.subscription_history(base, changes.valid_changes(_feed(spark, source_dir)))


def subscription_history(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store every version of each subscription with its validity interval."""
    return _stored(spark, history(spark, source_dir), "subscription_history", output_dir)


def subscription_state_as_of(spark: SparkSession, source_dir: str, at: dt.datetime = DEFAULT_STATE_AT) -> DataFrame:
    """Each subscription's billing state at instant ``at``."""
    base = changes.base_state(read_source(spark, "subscriptions", source_dir))
    return changes.state_as_of(base, changes.valid_changes(_feed(spark, source_dir)), at)


def late_change_arrivals(spark: SparkSession, source_dir: str, limit_hours: int = 24) -> DataFrame:
    """Deliveries that arrived more than ``limit_hours`` after the change."""
    return changes.late_arrivals(_feed(spark, source_dir), dt.timedelta(hours=limit_hours))


def feed_lag_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate daily percentiles of delivery lag."""
    return changes.lag_percentiles(_feed(spark, source_dir))


def merged_fact(spark: SparkSession, source_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The full reconciliation fact over the billing state after the feed."""
    return inputs.fact_on(spark, source_dir, changes.as_subscriptions(merged_state(spark, source_dir)), run_ts)


def merged_reconciliation(spark: SparkSession, source_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Reconciliation against the billing state after the change feed."""
    return merged_fact(spark, source_dir, run_ts).select(*MERGED_RECONCILIATION_COLUMNS)


def merged_mrr_snapshot(
    spark: SparkSession,
    source_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    lookback_months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Monthly MRR snapshot over the billing state after the change feed."""
    snap = marts.monthly_snapshot(merged_fact(spark, source_dir, run_ts), as_of, run_ts, lookback_months)
    return snap.select(*MERGED_SNAPSHOT_COLUMNS)


def status_shift_after_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """How deals move between statuses once the feed is applied."""
    return changes.status_shift(inputs.fact(spark, source_dir), merged_fact(spark, source_dir))


def discrepancy_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each subscription's discrepancies began and ended, and their annual cost."""
    return episodes.discrepancy_episodes(history(spark, source_dir), read_source(spark, "opportunities", source_dir))


def _base(spark: SparkSession, source_dir: str) -> DataFrame:
    return changes.base_state(read_source(spark, "subscriptions", source_dir))


def close_restatement(
    spark: SparkSession, source_dir: str, closes: Sequence[dt.datetime] = DEFAULT_CLOSES
) -> DataFrame:
    """Active MRR at each close as known then, and as changes that arrived later restate it."""
    known = changes.valid_changes(_feed(spark, source_dir), "received_at")
    return revenue_changes.close_restatement(_base(spark, source_dir), known, closes)


def mrr_change_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    """How active MRR moved from the extract to its current state, by month, kind of change and reason."""
    reasons = changes.valid_changes(_feed(spark, source_dir), "change_reason")
    return revenue_changes.mrr_change_by_reason(_base(spark, source_dir), reasons)


def renewal_outcomes(
    spark: SparkSession, source_dir: str, window: tuple[dt.date, dt.date] = DEFAULT_RENEWAL_WINDOW
) -> DataFrame:
    """Renewal rate by month and segment of the subscriptions due to end within ``window``."""
    accounts = read_source(spark, "accounts", source_dir)
    return revenue_changes.renewal_outcomes(accounts, _base(spark, source_dir), merged_state(spark, source_dir), *window)
