"""Table-writing runs: the nightly marts build, month-end freezes, CSV loads."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revbridge.operators import marts
from revbridge.operators.classify import reconcile
from revbridge.operators.staging import stage_accounts, stage_opportunities, stage_subscriptions
from revbridge.schemas import SOURCE_SCHEMAS
from revbridge.session import ensure_checkpoint_dir, new_work_dir
from revbridge.settings import DEFAULT_AS_OF, DEFAULT_RUN_TS, LOOKBACK_MONTHS
from revbridge.sources.csv import ExtractLoadError, load_checked, write_csv
from revbridge.sources.sinks import name_table, publish_table
from revbridge.sources.tables import read_source

MART_NAMES = [
    "account_dimension",
    "reconciliation_fact",
    "subscription_mrr",
    "zombie_subscriptions",
    "mrr_snapshot_monthly",
]

_COUNTS = T.StructType([T.StructField("mart_name", T.StringType()), T.StructField("row_count", T.LongType())])


def build_marts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    lookback_months: int = LOOKBACK_MONTHS,
    database: str | None = None,
) -> dict[str, int]:
    """Read the sources, reconcile, and replace the five marts under ``output_dir``.

    The reconciliation fact is written first and the three facts derived from
    it read the stored copy: the join runs once, and a lost executor later in
    the run recomputes from storage rather than from the sources.  Each write
    fully replaces its table (the snapshot loses months that left the window), so a
    rerun or a restart leaves one copy of each row.  The snapshot keeps the months of
    a subscription together: its ids repeat from row to row and take next to no space,
    while a folder for every month would store them all again.
    With a ``database`` the marts can be read by name there.  Returns the rows written per mart.
    """
    accounts = stage_accounts(read_source(spark, "accounts", source_dir))
    opportunities = stage_opportunities(read_source(spark, "opportunities", source_dir))
    subscriptions = stage_subscriptions(read_source(spark, "subscriptions", source_dir))
    counts: dict[str, int] = {}

    def publish(name: str, df: DataFrame) -> None:
        counts[name] = publish_table(df, f"{output_dir}/{name}")
        if database:
            name_table(spark, f"{database}.{name}", f"{output_dir}/{name}", df.schema)

    publish("account_dimension", marts.account_dimension(accounts, run_ts))
    publish("reconciliation_fact", marts.reconciliation_fact(reconcile(opportunities, subscriptions), run_ts))
    stored = spark.read.parquet(f"{output_dir}/reconciliation_fact")
    publish("subscription_mrr", marts.subscription_mrr(stored, run_ts))
    publish("zombie_subscriptions", marts.zombie_subscriptions(stored, as_of, run_ts))
    publish("mrr_snapshot_monthly", marts.monthly_snapshot(stored, as_of, run_ts, lookback_months))
    return counts


def read_mart(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """A mart written by :func:`build_marts`, columns in their defined order."""
    df = spark.read.parquet(f"{output_dir}/{name}")
    order = {
        "account_dimension": marts.ACCOUNT_DIMENSION_COLUMNS,
        "reconciliation_fact": marts.FACT_COLUMNS,
        "subscription_mrr": marts.SUBSCRIPTION_MRR_COLUMNS,
        "zombie_subscriptions": marts.ZOMBIE_COLUMNS,
        "mrr_snapshot_monthly": marts.SNAPSHOT_COLUMNS,
    }[name]
    return df.select(*order) if order else df


def revenue_marts_build(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    lookback_months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Nightly run: rebuild the five marts; one row per mart with rows written."""
    out = output_dir or new_work_dir(spark, "revenue_marts")
    counts = build_marts(spark, source_dir, out, as_of, run_ts, lookback_months)
    return spark.createDataFrame([(name, counts[name]) for name in MART_NAMES], _COUNTS)


# Month-end dates frozen by default: three month ends, and a rerun of March.
DEFAULT_FREEZE_DATES = (
    dt.date(2025, 1, 31),
    dt.date(2025, 2, 28),
    dt.date(2025, 3, 15),
    dt.date(2025, 3, 31),
)

HISTORY_COLUMNS = [
    "snapshot_as_of",
    "report_month",
    "subscription_id",
    "opportunity_id",
    "mrr_amount",
    "arr_amount",
    "subscription_status",
    "reconciliation_status",
    "data_quality_severity",
]


def freeze_month(fact: DataFrame, as_of: dt.date, run_ts: dt.datetime, path: str) -> None:
    """Store ``as_of``'s own month of the snapshot, replacing that month only.

    Each month has a folder of its own, which the run overwrites as a whole, so a
    rerun without rows empties the month; other months are left alone.
    """
    rows = marts.monthly_snapshot(fact, as_of, run_ts, lookback_months=0).select(
        F.lit(as_of).alias("snapshot_as_of"), *HISTORY_COLUMNS[1:]
    )
    rows.drop("report_month").write.mode("overwrite").parquet(f"{path}/report_month={as_of.replace(day=1)}")


def month_end_snapshot_history(
    spark: SparkSession,
    source_dir: str,
    as_of_dates: Sequence[dt.date] = DEFAULT_FREEZE_DATES,
    output_dir: str | None = None,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Freeze each listed date's month of the MRR snapshot, one run per date.

    A later run for the same month replaces that month's rows.  The fact is
    checkpointed once and shared by the runs.
    """
    ensure_checkpoint_dir(spark)
    path = f"{output_dir or new_work_dir(spark, 'month_end_snapshot_history')}/month_end_snapshot_history"
    opportunities = stage_opportunities(read_source(spark, "opportunities", source_dir))
    subscriptions = stage_subscriptions(read_source(spark, "subscriptions", source_dir))
    fact = marts.reconciliation_fact(reconcile(opportunities, subscriptions), run_ts).checkpoint(eager=True)
    for as_of in as_of_dates:
        freeze_month(fact, as_of, run_ts, path)
    schema = marts.monthly_snapshot(fact, max(as_of_dates), run_ts, lookback_months=0).select(
        F.current_date().alias("snapshot_as_of"), *HISTORY_COLUMNS[1:]
    ).schema
    return spark.read.schema(schema).parquet(path).select(*HISTORY_COLUMNS)


CSV_TABLES = ("accounts", "opportunities", "subscriptions")
_LOADED = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])


def csv_extract_load(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    tables: Sequence[str] = CSV_TABLES,
) -> DataFrame:
    """Round-trip the source tables through headered CSV extracts and load them.

    Each table is written as a folder of CSV files, loaded back with its fixed
    schema (header names and order checked, unparsable values fail the load),
    and compared with its source as a multiset of rows; any difference raises.
    Returns the rows loaded per table.
    """
    ensure_checkpoint_dir(spark)
    root = work_dir or new_work_dir(spark, "csv_extract_load")
    counts = []
    for name in tables:
        source = read_source(spark, name, source_dir)
        path = f"{root}/{name}"
        write_csv(source, path)
        loaded = load_checked(spark, name, SOURCE_SCHEMAS[name], path)
        both = source.withColumn("_copies", F.lit(1)).unionByName(loaded.withColumn("_copies", F.lit(-1)))
        if not both.groupBy(*source.columns).agg(F.sum("_copies").alias("_copies")).where("_copies != 0").isEmpty():
            raise ExtractLoadError(f"table {name} changed in the CSV round trip")
        counts.append((name, loaded.count()))
    return spark.createDataFrame(counts, _LOADED)
