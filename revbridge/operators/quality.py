"""Declarative data-quality checks.

Each ``check_*`` operator returns the violating rows (or values).
:func:`quality_report` runs a list of declared checks and returns one row per
check with its failure count and outcome; :func:`failed_rows` lists what failed.  Row-level
checks of one table are folded into a single aggregate, so a table is scanned
once for all of them; uniqueness and relationship checks each add one
aggregate or anti-join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERROR = "error"
WARN = "warn"


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` that occur in more than one row, with counts."""
    return df.where(F.col(col).isNotNull()).groupBy(col).count().where(F.col("count") > 1)


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Non-NULL values outside ``values`` (exact comparison), with row counts."""
    c = F.col(col)
    return df.where(c.isNotNull() & ~c.isin(list(values))).groupBy(col).count()


def check_relationship(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` equals no ``parent_col`` value exactly."""
    keys = parent.select(F.col(parent_col).alias("__parent_key")).where(F.col("__parent_key").isNotNull()).distinct()
    return child.where(F.col(col).isNotNull()).join(
        keys, F.col(col) == F.col("__parent_key"), "left_anti"
    )


def check_unique_combination(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Combinations of ``cols`` that occur in more than one row; NULLs group together."""
    return df.groupBy(*cols).count().where(F.col("count") > 1)


@dataclass(frozen=True)
class Check:
    """One declared check on a table.

    ``kind`` is one of ``unique``, ``not_null``, ``accepted_values``,
    ``relationships``, ``non_negative``, ``unique_combination``, ``expression``
    or ``rows`` (the failures are the rows of a given DataFrame).
    """

    kind: str
    column: str | None = None
    values: tuple[str, ...] = ()
    parent: DataFrame | None = field(default=None, compare=False)
    parent_column: str | None = None
    columns: tuple[str, ...] = ()
    predicate: Column | None = field(default=None, compare=False)
    rows: DataFrame | None = field(default=None, compare=False)
    severity: str = ERROR
    name: str | None = None

    @property
    def check_name(self) -> str:
        if self.name:
            return self.name
        return f"{self.kind}:{self.column}" if self.column else self.kind


def _fails(check: Check) -> Column | None:
    """Whether a row fails a row-level check; None for other checks.  A NULL predicate passes."""
    if check.kind == "not_null":
        return F.col(check.column).isNull()
    if check.kind == "non_negative":
        return F.col(check.column) < 0
    if check.kind == "expression":
        return ~check.predicate
    return None


def _row_level_count(check: Check) -> Column | None:
    """Aggregate expression counting failures that one scan can count, else None."""
    if check.kind == "accepted_values":
        c = F.col(check.column)
        return F.count_distinct(F.when(c.isNotNull() & ~c.isin(list(check.values)), c))
    fails = _fails(check)
    return None if fails is None else F.count_if(fails)


def _count_of(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failures"))


def _violating(table: DataFrame, check: Check) -> DataFrame:
    """The violating rows, values or combinations of a check that is not row-level."""
    if check.kind == "unique":
        return check_unique(table, check.column)
    if check.kind == "accepted_values":
        return check_accepted_values(table, check.column, check.values)
    if check.kind == "relationships":
        return check_relationship(table, check.column, check.parent, check.parent_column)
    if check.kind == "unique_combination":
        return check_unique_combination(table, check.columns)
    if check.kind == "rows":
        return check.rows
    raise ValueError(f"unknown check kind {check.kind!r}")


def failed_rows(tables: Sequence[tuple[str, DataFrame, Sequence[Check]]], keys: Mapping[str, str]) -> DataFrame:
    """What stands behind each failure that :func:`quality_report` counts, one row per failure.

    Columns: ``table_name, check_name, severity, row_key, failing_value``.  Checks on values list
    each repeated or unaccepted value without a key; other checks list each violating row by the
    table's column in ``keys``, with the checked amount, if there is one, as plain text.  A
    repeated combination is listed once.  All row-level checks of a table share one scan.
    """

    def listed(rows: DataFrame, table: str, name: Column, severity: Column, key: Column, value: Column) -> DataFrame:
        columns = {"check_name": name, "severity": severity, "row_key": key.cast("string"), "failing_value": value.cast("string")}
        return rows.select(F.lit(table).alias("table_name"), *[column.alias(c) for c, column in columns.items()])

    def amount(check: Check) -> Column:
        shown = check.kind in ("non_negative", "rows") and check.column
        return (F.col(check.column).cast("decimal(38,2)") if shown else F.lit(None)).cast("string")

    parts: list[DataFrame] = []
    for table_name, table, checks in tables:
        key = F.col(keys[table_name])
        failing = [
            F.when(_fails(c), F.struct(F.lit(c.check_name).alias("name"), F.lit(c.severity).alias("severity"), amount(c).alias("value")))
            for c in checks
            if _fails(c) is not None
        ]
        if failing:
            rows = table.select(key, F.explode(F.array_compact(F.array(*failing))).alias("_check"))
            parts.append(listed(rows, table_name, F.col("_check.name"), F.col("_check.severity"), key, F.col("_check.value")))
        for c in checks:
            if _fails(c) is not None:
                continue
            rows, row_key, value = _violating(table, c), key, amount(c)
            if c.kind in ("unique", "accepted_values"):
                row_key, value = F.lit(None), F.col(c.column)
            elif c.kind == "unique_combination":
                groups = table.groupBy(*c.columns).agg(F.count(F.lit(1)).alias("_rows"), F.min(key).alias("_key"))
                rows, row_key = groups.where("_rows > 1"), F.col("_key")
            parts.append(listed(rows, table_name, F.lit(c.check_name), F.lit(c.severity), row_key, value))
    return reduce(DataFrame.unionByName, parts)


def quality_report(tables: Sequence[tuple[str, DataFrame, Sequence[Check]]]) -> DataFrame:
    """Run declared checks; one row per check with failures and outcome.

    Columns: ``table_name, check_name, severity, failures, outcome``; outcome is
    ``pass`` at zero failures and the check's severity otherwise.
    """
    parts: list[DataFrame] = []
    for table_name, table, checks in tables:
        folded = [(c, _row_level_count(c)) for c in checks]
        row_level = [(c, e) for c, e in folded if e is not None]
        if row_level:
            agg = table.agg(*[e.cast("bigint").alias(f"c{i}") for i, (_, e) in enumerate(row_level)])
            stack = F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(c.check_name).alias("check_name"),
                            F.lit(c.severity).alias("severity"),
                            F.col(f"c{i}").alias("failures"),
                        )
                        for i, (c, _) in enumerate(row_level)
                    ]
                )
            ).alias("r")
            parts.append(agg.select(stack).select(F.lit(table_name).alias("table_name"), "r.*"))
        for c, e in folded:
            if e is None:
                parts.append(
                    _count_of(_violating(table, c)).select(
                        F.lit(table_name).alias("table_name"),
                        F.lit(c.check_name).alias("check_name"),
                        F.lit(c.severity).alias("severity"),
                        F.col("failures").cast("bigint").alias("failures"),
                    )
                )
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.select(
        "table_name",
        "check_name",
        "severity",
        "failures",
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity")).alias("outcome"),
    )
