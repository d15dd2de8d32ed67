"""The daily finance reports: named tables computed from the stored revenue marts only.

The marts and the reports live in one catalog database, so SQL users and dashboards read
``finance.mrr_trend`` and the like.  Raw tables may change at any time; reports follow only
when the marts are built again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revbridge.operators import reports
from revbridge.plans.builds import build_marts
from revbridge.session import new_work_dir
from revbridge.settings import DEFAULT_AS_OF, DEFAULT_RUN_TS, LOOKBACK_MONTHS
from revbridge.sources.sinks import name_table, publish_table

#: Reports in publishing order, with the column whose sum is their control total.
CONTROL_COLUMNS = {
    "executive_summary": "total_financial_impact",
    "mrr_trend": "total_mrr",
    "mrr_by_segment": "total_mrr",
    "orphan_summary": "total_annual_revenue_loss",
    "zombie_report": "annual_revenue_at_risk",
}


def store_marts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    database: str = "finance",
    as_of: dt.date = DEFAULT_AS_OF,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    lookback_months: int = LOOKBACK_MONTHS,
) -> None:
    """Build the five marts under ``output_dir`` and name them in ``database``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{output_dir}/{database}'")
    build_marts(spark, source_dir, output_dir, as_of, run_ts, lookback_months, database)


def report(spark: SparkSession, name: str, database: str = "finance", as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """A finance report computed from the named marts."""

    def mart(table: str) -> DataFrame:
        return spark.table(f"{database}.{table}")

    if name == "executive_summary":
        return reports.executive_summary(mart("reconciliation_fact"))
    if name == "mrr_trend":
        return reports.mrr_trend(mart("mrr_snapshot_monthly"))
    if name == "mrr_by_segment":
        return reports.mrr_by_segment(mart("mrr_snapshot_monthly"), mart("account_dimension"), as_of)
    if name == "orphan_summary":
        return reports.orphan_summary(mart("reconciliation_fact"))
    if name == "zombie_report":
        return reports.zombie_report(mart("zombie_subscriptions"))
    raise ValueError(f"no finance report is called {name!r}")


def publish_reports(
    spark: SparkSession, output_dir: str, database: str = "finance", as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Store every report as a named table, replacing what it held; one row per report with its control total."""
    totals = []
    for name, column in CONTROL_COLUMNS.items():
        path = f"{output_dir}/reports/{name}"
        rows = report(spark, name, database, as_of)
        publish_table(rows, path)
        stored = name_table(spark, f"{database}.{name}", path, rows.schema)
        totals.append(
            stored.agg(F.count(F.lit(1)).alias("row_count"), F.sum(column).cast("decimal(38,2)").alias("control_total")).select(
                F.lit(name).alias("report_name"), "row_count", "control_total"
            )
        )
    result = totals[0]
    for one in totals[1:]:
        result = result.unionByName(one)
    return result


def finance_reports_build(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    database: str = "finance",
    as_of: dt.date = DEFAULT_AS_OF,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    lookback_months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Daily run: rebuild the marts, then publish the five finance reports from them."""
    out = output_dir or new_work_dir(spark, "finance")
    store_marts(spark, source_dir, out, database, as_of, run_ts, lookback_months)
    return publish_reports(spark, out, database, as_of)
