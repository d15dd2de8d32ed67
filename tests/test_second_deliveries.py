"""Changes delivered again with other values: only the first delivery counts, however the feed is cut.

The feed is made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from revbridge.functions.dates import day_of_instant
from revbridge.operators import changes
from revbridge.plans import feed, refresh
from revbridge.schemas import OPPORTUNITIES, SUBSCRIPTION_CHANGES, SUBSCRIPTIONS
from revbridge.streaming import activity, change_stream, zombie_alerts

START, END = dt.date(2024, 1, 1), dt.date(2025, 1, 1)


def _at(day: int) -> dt.datetime:
    return dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc)


def _row(n: int, i: str | None, kind: str, happened: int, arrived: int, mrr: str = "1.00", status: str = "Active"):
    state = (None,) * 7 if kind == "delete" else (f"O-{i}", "A", START, END, Decimal(mrr), "USD", status)
    return (n, i, kind, _at(happened), _at(arrived), *state, None)


FEED = [
    _row(1, "a", "update", 2, 3, "2.00"),
    _row(2, "a", "update", 4, 5, "3.00"),
    _row(1, "a", "update", 9, 10, "9.00"),  # again, now dated after change 2 and on another day
    _row(3, "b", "cancel", 5, 6, status="Canceled"),
    _row(3, "b", "update", 7, 11, "5.00"),  # again, now active
    _row(4, "c", "delete", 6, 7),
    _row(5, "d", "insert", 7, 8, "4.00"),
    _row(5, "d", "delete", 8, 12),
    _row(6, None, "update", 8, 9),  # cannot be applied
    _row(7, "d", "upsert", 8, 9),
    _row(6, None, "update", 8, 9),
]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("source"))
    subscriptions = [(i, f"O-{i}", "A", START, END, Decimal("1.00"), "USD", "Active") for i in "abc"]
    deals = [(f"O-{i}", "A", "Closed Lost - Churn", START, Decimal("12.00"), "New Business", 12) for i in "abcd"]
    spark.createDataFrame(subscriptions, SUBSCRIPTIONS).write.parquet(f"{folder}/subscriptions.parquet")
    spark.createDataFrame(deals, OPPORTUNITIES).write.parquet(f"{folder}/opportunities.parquet")
    spark.createDataFrame(FEED, SUBSCRIPTION_CHANGES).write.parquet(f"{folder}/subscription_changes.parquet")
    return folder


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _landed(spark, folder: str, upto: int, since: int = 0) -> None:
    rows = [r for r in FEED if since < r[4].day <= upto]
    spark.createDataFrame(rows, SUBSCRIPTION_CHANGES).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("cuts", [[31], [5, 9, 31]])
def test_streams_count_the_first_delivery(spark, source, scratch, cuts):
    landing, state, before = f"{scratch}/landing", f"{scratch}/state", 0
    subscriptions, deals = (spark.read.parquet(f"{source}/{name}.parquet") for name in ("subscriptions", "opportunities"))
    for cut in cuts:
        _landed(spark, landing, cut, before)
        before = cut
        change_stream.run_change_stream(spark, subscriptions, landing, state, state_partitions=2)
        activity.run_activity(spark, landing, state, state_partitions=2)
        zombie_alerts.run_zombie_alerts(spark, subscriptions, deals, landing, state, state_partitions=2)
    merged = change_stream.read_merged(spark, state)
    assert _rows(merged) == _rows(feed.merged_state(spark, source))
    assert {r.subscription_id: r.mrr for r in merged.collect()} == {"a": 3, "b": 1, "d": 4}
    once = changes.valid_changes(spark.read.parquet(f"{source}/subscription_changes.parquet"))
    days = activity.day_totals(once.withColumn("change_day", day_of_instant(F.col("changed_at"))))
    assert _rows(activity.read_totals(spark, state)) == _rows(days.select(*activity.TOTALS_COLUMNS))
    assert activity.read_totals(spark, state).agg(F.sum("change_count")).first()[0] == 5
    assert {(r.subscription_id, r.mrr) for r in zombie_alerts.read_alerts(spark, state).collect()} == {("a", 3), ("d", 4)}
    events = {(r.event, r.subscription_id) for r in zombie_alerts.read_alert_events(spark, state).collect()}
    assert events == {("retract", "b"), ("retract", "c"), ("raise", "d")}
    bad = change_stream.read_quarantine(spark, state).collect()
    assert sorted((r.change_id, r.reason) for r in bad) == [(6, "missing subscription_id"), (7, "unknown change_type")]


@pytest.mark.parametrize("cuts", [[None], [5, 9, None]])
def test_the_stored_mart_counts_the_first_delivery(spark, source, scratch, cuts):
    ends = [None if cut is None else _at(cut) for cut in cuts]
    got = refresh.reconciliation_incremental_refresh(spark, source, ends, f"{scratch}/store")
    assert _rows(got) == _rows(feed.merged_reconciliation(spark, source))
    assert {r.subscription_id: r.mrr_amount for r in got.collect() if r.subscription_id} == {"a": 3, "b": 1, "d": 4}
