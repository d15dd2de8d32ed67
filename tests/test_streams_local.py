"""The merged-state stream over landed files, with compaction and a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from revbridge.plans import feed
from revbridge.sources.tables import read_source
from revbridge.streaming import change_stream


def test_stream_with_compaction_equals_batch_merge(spark, sf_small, scratch):
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    changes = read_source(spark, "subscription_changes", sf_small)
    subs = read_source(spark, "subscriptions", sf_small)
    month = F.month("received_at")
    # Land the feed month by month of arrival, stopping and restarting after three.
    slices = [month == 1, month == 2, month == 3, month == 4, month > 4]
    for i, cond in enumerate(slices):
        changes.where(cond).coalesce(1).write.mode("append").parquet(landing)
        if i in (2, 4):
            change_stream.run_change_stream(spark, subs, landing, state, max_files_per_trigger=1, compact_every=2)
    got = change_stream.read_merged(spark, state)
    expected = feed.merged_state(spark, sf_small)
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
    assert os.path.isdir(os.path.join(state, "compacted"))


def test_alert_stream_with_compaction_equals_batch_definition(spark, sf_small, scratch):
    from revbridge.streaming import zombie_alerts

    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    changes = read_source(spark, "subscription_changes", sf_small)
    subs = read_source(spark, "subscriptions", sf_small)
    opps = read_source(spark, "opportunities", sf_small)
    month = F.month("received_at")
    for i, cond in enumerate([month == 1, month == 2, month == 3, month == 4, month > 4]):
        changes.where(cond).coalesce(1).write.mode("append").parquet(landing)
        if i in (2, 4):
            zombie_alerts.run_zombie_alerts(spark, subs, opps, landing, state, max_files_per_trigger=1, compact_every=2)
    merged = feed.merged_state(spark, sf_small)
    churned = zombie_alerts.churned_deals(opps)
    expected = (
        merged.where(F.col("status") == "Active")
        .join(churned, merged["crm_opportunity_id"] == churned["churned_id"])
        .select("subscription_id", F.col("crm_opportunity_id").alias("opportunity_id"), "mrr",
                (F.col("mrr") * 12).cast("decimal(18,2)").alias("annual_revenue_at_risk"), "last_changed_at")
    )
    got = zombie_alerts.read_alerts(spark, state)
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
    events = {r["event"]: r["count"] for r in zombie_alerts.read_alert_events(spark, state).groupBy("event").count().collect()}
    at_first = spark.read.parquet(os.path.join(state, "alert_base")).where("is_zombie").count()
    assert at_first + events.get("raise", 0) - events.get("retract", 0) == got.count() > 0


def test_activity_stream_with_compaction_equals_batch_totals(spark, sf_small, scratch):
    from revbridge.operators.changes import valid_changes
    from revbridge.functions.dates import day_of_instant
    from revbridge.streaming import activity

    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    changes = read_source(spark, "subscription_changes", sf_small)
    month = F.month("received_at")
    for i, cond in enumerate([month == 1, month == 2, month == 3, month == 4, month > 4]):
        changes.where(cond).coalesce(1).write.mode("append").parquet(landing)
        if i in (2, 4):
            activity.run_activity(spark, landing, state, max_files_per_trigger=1, compact_every=2)
    once = valid_changes(changes).withColumn("change_day", day_of_instant(F.col("changed_at")))
    expected = activity.day_totals(once).select(*activity.TOTALS_COLUMNS)
    got = activity.read_totals(spark, state)
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
    assert os.path.isdir(os.path.join(state, "activity_compacted"))


def test_compaction_replay_does_not_read_its_own_output(spark, sf_small, scratch):
    from revbridge.streaming import change_stream

    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    changes = read_source(spark, "subscription_changes", sf_small)
    subs = read_source(spark, "subscriptions", sf_small)
    month = F.month("received_at")
    for cond in [month == 1, month == 2, month > 2]:
        changes.where(cond).coalesce(1).write.mode("append").parquet(landing)
    change_stream.run_change_stream(spark, subs, landing, state, max_files_per_trigger=1, compact_every=2)
    # Replaying the compaction of batch 2 (as after a crash) rewrites it from
    # the layers and the compaction below it, with the same result.
    before = sorted(map(tuple, change_stream.read_merged(spark, state).collect()), key=repr)
    change_stream.compact_winners(spark, state, 2)
    after = sorted(map(tuple, change_stream.read_merged(spark, state).collect()), key=repr)
    assert before == after
