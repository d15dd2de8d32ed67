"""Discrepancies over time: runs of subscription versions with one and the same discrepancy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revbridge.operators.classify import classify
from revbridge.operators.matching import with_variances
from revbridge.operators.staging import stage_opportunities, stage_subscriptions


def classified_versions(history: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Versions that bill a known deal, with status and impact as the reconciliation gives them.

    ``history`` holds versions with ``valid_from`` and ``valid_to``.  Versions that were replaced
    at the instant they began never held and are left out; repeated deal rows count once.
    """
    held = history.where(F.col("valid_from").isNull() | F.col("valid_to").isNull() | (F.col("valid_from") != F.col("valid_to")))
    versions = stage_subscriptions(held, "valid_from", "valid_to")
    deals = stage_opportunities(opportunities).distinct()
    paired = versions.join(deals, versions["crm_opportunity_id"] == deals["opportunity_id"])
    return classify(with_variances(paired)).select(
        "subscription_id", "valid_from", "valid_to", "opportunity_id", "reconciliation_status", "annual_financial_impact"
    )


def discrepancy_episodes(history: DataFrame, opportunities: DataFrame) -> DataFrame:
    """One row per episode: adjacent versions of a subscription with the same deal and discrepancy.

    A version continues an episode if it starts at the instant at which the one before ends.
    ``started_at`` is NULL if the episode was there from the extract on, ``ended_at`` if it is
    still open.  The annual impact is the last version's.  Runs without a discrepancy are left out.
    """
    order = Window.partitionBy("subscription_id").orderBy(F.asc_nulls_first("valid_from"))
    before = F.lag(F.struct("valid_to", "opportunity_id", "reconciliation_status")).over(order)
    continues = before == F.struct(F.col("valid_from"), F.col("opportunity_id"), F.col("reconciliation_status"))
    begins = F.when(F.coalesce(continues & F.col("valid_from").isNotNull(), F.lit(False)), 0).otherwise(1)
    numbered = (
        classified_versions(history, opportunities)
        .withColumn("begins", begins)
        .withColumn("episode", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    )
    # Structs order NULL before any instant, so the extract's version counts as the earliest.
    return (
        numbered.where("reconciliation_status != 'Matched'")
        .groupBy("subscription_id", "episode", "opportunity_id", "reconciliation_status")
        .agg(
            F.min(F.struct("valid_from")).alias("first"),
            F.max(F.struct("valid_from", "valid_to", "annual_financial_impact")).alias("last"),
            F.count(F.lit(1)).alias("versions"),
        )
        .select(
            "subscription_id",
            F.col("first.valid_from").alias("started_at"),
            F.col("last.valid_to").alias("ended_at"),
            "opportunity_id",
            "reconciliation_status",
            "versions",
            F.col("last.annual_financial_impact").alias("annual_financial_impact"),
        )
    )
