"""Table-writing runs: full replacement, month replacement and strict CSV loads."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from revbridge.operators import reports
from revbridge.plans import builds
from revbridge.schemas import ACCOUNTS
from revbridge.sources.csv import ExtractLoadError, load_checked, write_csv
from revbridge.sources.sinks import publish_table
from revbridge.sources.tables import read_source


def test_trend_counts_a_subscription_once_a_month(spark):
    months = [dt.date(2024, 12, 1), dt.date(2025, 1, 1)]
    billed = [("S1", months[0], 5), ("S1", months[0], 7), ("S1", months[1], 7), ("S2", months[1], None), (None, months[1], 1)]
    snapshot = spark.createDataFrame(billed, "subscription_id string, report_month date, mrr int").select(
        "subscription_id",
        "report_month",
        F.col("mrr").cast("decimal(16,2)").alias("mrr_amount"),
        (F.col("mrr") * 12).cast("decimal(18,2)").alias("arr_amount"),
        F.lit("Matched").alias("reconciliation_status"),
        F.lit("None").alias("data_quality_severity"),
    )
    got = [(r.report_month, r.active_subscriptions, int(r.total_mrr), int(r.total_arr)) for r in reports.mrr_trend(snapshot).collect()]
    assert got == [(months[1], 2, 8, 96), (months[0], 1, 12, 144)]


def test_csv_round_trip_keeps_odd_values(spark, odd_dir, scratch):
    out = builds.csv_extract_load(spark, odd_dir, work_dir=scratch)
    counts = dict(out.collect())
    assert counts["accounts"] == read_source(spark, "accounts", odd_dir).count()


def _write_lines(path, lines):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_csv_header_in_wrong_order_fails(spark, scratch):
    # Made-up extract rows for the test.
    path = os.path.join(scratch, "accounts")
    _write_lines(path, ["account_name,account_id,segment,region", "Acme,A1,SMB,AMER"])
    with pytest.raises(ExtractLoadError, match="accounts"):
        load_checked(spark, "accounts", ACCOUNTS, path)


def test_csv_header_with_other_case_fails(spark, scratch):
    # Made-up extract rows for the test.
    path = os.path.join(scratch, "accounts")
    _write_lines(path, ["Account_ID,account_name,segment,region", "A1,Acme,SMB,AMER"])
    with pytest.raises(ExtractLoadError, match="accounts"):
        load_checked(spark, "accounts", ACCOUNTS, path)


def test_csv_unparsable_value_fails(spark, scratch):
    from revbridge.schemas import OPPORTUNITIES

    # Made-up extract with an impossible date, for the test.
    path = os.path.join(scratch, "opportunities")
    _write_lines(
        path,
        [
            "opportunity_id,account_id,stage_name,close_date,amount,type,contract_term_months",
            "O1,A1,Closed Won,2024-13-45,100.00,New Business,12",
        ],
    )
    with pytest.raises(ExtractLoadError, match="opportunities"):
        load_checked(spark, "opportunities", OPPORTUNITIES, path)


def test_csv_null_and_empty_text_stay_distinct(spark, scratch):
    # Made-up accounts for the test: NULL, empty, padded, quoted and multi-line text.
    rows = [("A1", None, "SMB", "AMER"), ("A2", "", " SMB", "emea"), ("A3", 'say "hi"\nthere ', None, "")]
    df = spark.createDataFrame(rows, ACCOUNTS)
    path = os.path.join(scratch, "accounts")
    write_csv(df, path)
    loaded = load_checked(spark, "accounts", ACCOUNTS, path)
    assert sorted(loaded.collect()) == sorted(df.collect())


def test_partitioned_table_is_written_without_a_shuffle(spark, scratch):
    rows = spark.range(0, 400, numPartitions=4).selectExpr("id", "id % 3 AS part")
    assert publish_table(rows, f"{scratch}/table", ["part"]) == 400
    stored = spark.read.parquet(f"{scratch}/table")
    files = stored.select("part", F.input_file_name()).distinct().groupBy("part").count()
    assert dict(files.collect()) == {0: 4, 1: 4, 2: 4}  # one of each task that made the rows
    assert stored.exceptAll(rows).isEmpty()


def test_published_hashes_take_little_more_than_their_bytes(spark, scratch):
    rows = spark.range(20_000).select(F.md5(F.col("id").cast("string")).alias("key"))
    assert publish_table(rows, f"{scratch}/t") == 20_000
    written = sum(file.stat().st_size for file in Path(scratch, "t").glob("*.parquet"))
    assert written < 20_000 * 16 * 1.3
