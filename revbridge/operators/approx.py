"""Approximate aggregates for dashboards over very large tables.

All of them are single-pass, mergeable sketches evaluated by Spark's partial
aggregation: a DataSketches HyperLogLog for distinct counts and the
Greenwald-Khanna based ``percentile_approx`` for quantiles, each with a stated
error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revbridge.session import ensure_checkpoint_dir

TOTAL = "decimal(38,2)"


def approx_active_subscriptions(snapshot: DataFrame, lg_k: int = 16) -> DataFrame:
    """Approximate distinct subscriptions and exact MRR per snapshot month.

    The sketch has ``2**lg_k`` buckets: at 16 its relative standard error is
    about 0.4%, so a 2% tolerance sits five standard errors out.  The sketch is
    a compact binary buffer (about 32 KB), which keeps the aggregate inside
    generated code; Spark's HLL++ at a comparable error needs thousands of
    buffer fields.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("subscription_id", lg_k))
    return snapshot.groupBy("report_month").agg(
        estimate.cast("double").alias("approx_subscriptions"),
        F.sum("mrr_amount").cast(TOTAL).alias("total_mrr"),
    )


def variance_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of absolute MRR variance per severity.

    Rank error is at most 1/accuracy of the group's rows; returned values are
    always values of the group.
    """
    q = F.percentile_approx(F.col("mrr_variance_abs").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        fact.where(F.col("mrr_variance_abs").isNotNull())
        .groupBy("data_quality_severity")
        .agg(F.count(F.lit(1)).alias("row_count"), q.alias("q"))
        .select(
            "data_quality_severity",
            "row_count",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def heavy_accounts(subscriptions: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Billing accounts holding at least ``threshold`` of all subscription rows.

    One scan: a ``rollup`` over ``account_id`` yields every account's count and
    the grand total in the same aggregate, with partial counts per partition,
    so a hot account is one counter per task.  The aggregate (one row per
    account) is checkpointed to the shared folder, so the large table is read
    once; the share divides by the total row, read back as a scalar subquery.
    The counts are exact, so the result meets any stated tolerance.
    """
    ensure_checkpoint_dir(subscriptions.sparkSession)
    counted = (
        subscriptions.rollup("account_id")
        .agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("g"))
        .checkpoint(eager=True)
    )
    total = counted.where(F.col("g") == 1).select("n").scalar()
    per_account = counted.where((F.col("g") == 0) & F.col("account_id").isNotNull())
    return per_account.select("account_id", (F.col("n").cast("double") / total).alias("share")).where(
        F.col("share") >= F.lit(threshold)
    )
