"""Rows behind failed checks, and values that a CSV load must keep."""

from __future__ import annotations

from decimal import Decimal as M

from pyspark.sql import functions as F

from revbridge.operators.quality import Check, failed_rows
from revbridge.plans.checks import mart_check_violations, mart_quality_report
from revbridge.schemas import SOURCE_SCHEMAS
from revbridge.sources.csv import load_checked, write_csv


def test_each_counted_failure_is_listed(spark, odd_dir):
    counted = mart_quality_report(spark, odd_dir).where("failures > 0")
    listed = mart_check_violations(spark, odd_dir).groupBy("table_name", "check_name").agg(F.count(F.lit(1)).alias("n"))
    expected = {(r.table_name, r.check_name): r.failures for r in counted.collect()}
    assert expected
    assert {(r.table_name, r.check_name): r.n for r in listed.collect()} == expected


def test_violations_name_rows_values_and_amounts(spark):
    table = spark.createDataFrame(
        [("a", M("1250"), "x", 1), ("a", M("-1250"), None, 1), (None, None, "y", 2)], "id string, n decimal(16,2), kind string, day int"
    )
    checks = [
        Check("unique", "id"), Check("not_null", "id"), Check("non_negative", "n"), Check("accepted_values", "kind", values=("x",)),
        Check("unique_combination", columns=("id", "day"), severity="warn"), Check("expression", predicate=F.col("day") < 2, name="early"),
        Check("rows", "n", rows=table.where("n > 0"), name="large"),
    ]
    got = [tuple(r) for r in failed_rows([("t", table, checks)], {"t": "id"}).collect()]
    assert sorted(got, key=str) == sorted(
        [
            ("t", "unique:id", "error", None, "a"),
            ("t", "not_null:id", "error", None, None),
            ("t", "non_negative:n", "error", "a", "-1250.00"),
            ("t", "accepted_values:kind", "error", None, "y"),
            ("t", "unique_combination", "warn", "a", None),
            ("t", "early", "error", None, None),
            ("t", "large", "error", "a", "1250.00"),
        ],
        key=str,
    )


def test_csv_keeps_control_characters(spark, scratch):
    # Made-up account names: one NUL character, empty text and no name at all.
    schema = SOURCE_SCHEMAS["accounts"]
    names = {"A1": "\u0000", "A2": "", "A3": None}
    rows = [tuple({"account_id": key, "account_name": name}.get(f.name) for f in schema) for key, name in names.items()]
    write_csv(spark.createDataFrame(rows, schema), f"{scratch}/accounts")
    loaded = load_checked(spark, "accounts", schema, f"{scratch}/accounts")
    assert {r.account_id: r.account_name for r in loaded.collect()} == names


def test_csv_extracts_are_cut_into_files(spark, scratch):
    rows = spark.range(25).select(*[F.concat(F.lit(name), "id").alias(name) for name in SOURCE_SCHEMAS["accounts"].names])
    write_csv(rows.coalesce(1), f"{scratch}/cut", rows_per_file=10)
    loaded = load_checked(spark, "accounts", SOURCE_SCHEMAS["accounts"], f"{scratch}/cut")
    assert len(spark.read.text(f"{scratch}/cut").inputFiles()) == 3
    assert loaded.exceptAll(rows).isEmpty()
