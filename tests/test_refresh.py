"""The incremental reconciliation store converges to the post-feed mart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from revbridge.plans import feed, refresh
from revbridge.sources.progress import latest_commit

UTC = dt.timezone.utc


def _same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_any_slicing_gives_the_merged_mart(spark, sf_small, scratch):
    expected = feed.merged_reconciliation(spark, sf_small)
    one = refresh.reconciliation_incremental_refresh(spark, sf_small, [None], f"{scratch}/one")
    many = refresh.reconciliation_incremental_refresh(
        spark,
        sf_small,
        [dt.datetime(2025, 1, 5, tzinfo=UTC), dt.datetime(2025, 2, 20, tzinfo=UTC), None, None],
        f"{scratch}/many",
    )
    assert _same(one, expected)
    assert _same(many, expected)


def test_replayed_slice_and_crashed_run_change_nothing(spark, sf_small, scratch):
    store = f"{scratch}/store"
    first = dt.datetime(2025, 2, 1, tzinfo=UTC)
    refresh.refresh(spark, sf_small, store, first)
    refresh.refresh(spark, sf_small, store, first)
    version, payload = latest_commit(spark, store)
    # A run that died after writing part of its next version: leftovers are
    # ignored by readers and rewritten by the restarted run.
    partial = spark.read.parquet(f"{store}/fact/v=0").limit(3)
    partial.write.mode("overwrite").parquet(f"{store}/fact/v={version + 1}")
    assert refresh.read_store(spark, store).count() == spark.read.parquet(f"{store}/fact/v=0").count()
    refresh.refresh(spark, sf_small, store, None)
    got = refresh.read_store(spark, store).select(*feed.MERGED_RECONCILIATION_COLUMNS)
    assert _same(got, feed.merged_reconciliation(spark, sf_small))


def test_only_changed_deals_are_rewritten(spark, sf_mid, scratch):
    store = f"{scratch}/store"
    refresh.refresh(spark, sf_mid, store, dt.datetime(2025, 1, 2, tzinfo=UTC))
    version, _ = latest_commit(spark, store)
    base = spark.read.parquet(f"{store}/fact/v=0").count()
    rewritten = spark.read.parquet(f"{store}/fact/v={version}").count()
    assert 0 < rewritten < base / 10
    touched = spark.read.parquet(f"{store}/subs/v={version}").count()
    assert touched < spark.read.parquet(f"{store}/subs/v=0").count() / 10
    assert spark.read.parquet(f"{store}/fact/v={version}").where(F.col("opportunity_id").isNull()).isEmpty()


def test_compaction_keeps_the_mart_and_moves_the_base(spark, sf_small, scratch):
    store = f"{scratch}/store"
    refresh.refresh(spark, sf_small, store, dt.datetime(2025, 1, 20, tzinfo=UTC))
    refresh.refresh(spark, sf_small, store, dt.datetime(2025, 2, 20, tzinfo=UTC))
    before = refresh.read_store(spark, store)
    new_base = refresh.compact(spark, store)
    assert latest_commit(spark, store)[1]["base"] == new_base
    assert _same(refresh.read_store(spark, store), before)
    refresh.refresh(spark, sf_small, store, None)
    got = refresh.read_store(spark, store).select(*feed.MERGED_RECONCILIATION_COLUMNS)
    assert _same(got, feed.merged_reconciliation(spark, sf_small))


def test_layers_are_folded_when_enough_have_gathered(spark, sf_small, scratch):
    store = f"{scratch}/store"
    assert refresh.compact_when_due(spark, store) is None
    refresh.refresh(spark, sf_small, store, dt.datetime(2025, 1, 20, tzinfo=UTC))
    assert refresh.compact_when_due(spark, store, max_layers=2) is None
    refresh.refresh(spark, sf_small, store, None)
    version = refresh.compact_when_due(spark, store, max_layers=2)
    assert latest_commit(spark, store) == (version, {**latest_commit(spark, store)[1], "base": version})
    assert refresh.compact_when_due(spark, store, max_layers=2) is None
    got = refresh.read_store(spark, store).select(*feed.MERGED_RECONCILIATION_COLUMNS)
    assert _same(got, feed.merged_reconciliation(spark, sf_small))
