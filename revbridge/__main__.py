"""Command line: ``python -m revbridge <command> --source DIR [options]``.

Commands:

* ``build``   rebuild the five revenue marts under ``--output``;
* ``checks``  run the declared checks on the sources and on the marts;
* ``report``  show one report (``--name``), e.g. ``executive_summary``;
* ``refresh`` consume newly arrived change-feed rows into an incremental store.

Dates are ``YYYY-MM-DD``.  The session is the one ``spark-submit`` provides, or a
local one when run directly.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from revbridge.settings import LOOKBACK_MONTHS

REPORTS = (
    "executive_summary",
    "mrr_trend",
    "mrr_by_segment",
    "mrr_trend_by_segment",
    "orphan_summary",
    "orphaned_opportunities",
    "zombie_report",
    "source_profile",
    "reconciliation_by_segment",
    "reconciliation_by_close_month",
    "zombie_leakage_by_segment",
    "top_accounts_by_impact",
    "account_revenue_profile",
    "upcoming_renewals",
    "active_past_end",
    "variance_tolerance_warnings",
    "discrepancy_aging",
    "revenue_leakage_by_month",
)


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    from revbridge.session import build_session

    return build_session()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="revbridge", description=__doc__.splitlines()[0])
    parser.add_argument("command", choices=["build", "checks", "report", "refresh"])
    parser.add_argument("--source", required=True, help="folder holding <table>.parquet extracts")
    parser.add_argument("--output", help="folder for written tables (build, refresh)")
    parser.add_argument("--as-of", type=_date, default=dt.date.today(), help="reporting date, today by default")
    parser.add_argument("--lookback", type=int, default=LOOKBACK_MONTHS, help="months before the current one in the snapshot (build, checks)")
    parser.add_argument("--name", choices=REPORTS, help="report to show")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    args = parser.parse_args(argv)
    spark = _session()
    now = dt.datetime.now(dt.timezone.utc)

    if args.command == "build":
        from revbridge.plans import builds

        if not args.output:
            parser.error("build needs --output")
        builds.revenue_marts_build(
            spark, args.source, args.output, as_of=args.as_of, run_ts=now, lookback_months=args.lookback
        ).show()
    elif args.command == "checks":
        from revbridge.plans import checks

        report = checks.raw_quality_report(spark, args.source).unionByName(
            checks.mart_quality_report(
                spark, args.source, as_of=args.as_of, run_ts=now, lookback_months=args.lookback
            )
        )
        report.show(args.rows, truncate=False)
        if report.where("outcome = 'error'").count():
            return 1
    elif args.command == "report":
        from revbridge.plans import reporting

        if not args.name:
            parser.error("report needs --name")
        job = getattr(reporting, args.name)
        kwargs = {"as_of": args.as_of} if "as_of" in job.__code__.co_varnames else {}
        job(spark, args.source, **kwargs).show(args.rows, truncate=False)
    else:
        from revbridge.plans import refresh

        if not args.output:
            parser.error("refresh needs --output")
        version = refresh.refresh(spark, args.source, args.output, None, run_ts=now)
        version = refresh.compact_when_due(spark, args.output) or version
        print(f"committed version {version}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
