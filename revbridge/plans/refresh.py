"""Incremental refresh of the stored reconciliation mart from the change feed.

The store holds versioned layers under one folder:

* ``subs/v=<n>``: the winning change (or extract row) of every subscription
  that changed in version ``n``;
* ``fact/v=<n>``: the reconciliation rows of every deal whose billing changed
  in version ``n``;
* ``_commits/<n>.json``: version ``n`` is complete and has consumed the feed up
  to the recorded ``received_at``.

Version 0 is the full build from the extract.  A refresh reads the feed rows
that arrived after the committed position (up to an optional slice end),
computes the new winners of the subscriptions they touch, recomputes only the
deals that those subscriptions billed before or bill now, writes both as the
next version and commits.  The current mart is, per deal, the rows of the
newest version holding it.  Winners are maxima, so re-reading a slice or
replaying a failed run changes nothing, and a run stopped before its commit is
redone from the previous commit.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revbridge.operators import changes
from revbridge.operators.classify import reconcile
from revbridge.operators.marts import reconciliation_fact
from revbridge.operators.staging import stage_opportunities, stage_subscriptions
from revbridge.plans.feed import MERGED_RECONCILIATION_COLUMNS
from revbridge.schemas import SUBSCRIPTION_STATE_COLUMNS
from revbridge.session import ensure_checkpoint_dir, new_work_dir
from revbridge.settings import DEFAULT_RUN_TS
from revbridge.sources.progress import commit, latest_commit
from revbridge.sources.tables import read_source

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

_RANKED = ["is_change", "changed_at", "change_id", "change_type", *SUBSCRIPTION_STATE_COLUMNS]


def _new_changes(feed: DataFrame, arrived: DataFrame, position: dt.datetime | None) -> DataFrame:
    """Changes delivered for the first time in ``arrived``, the part of ``feed`` after ``position``.

    A change that an earlier run consumed keeps the values it had then, whatever
    a second delivery says.  Only ids of the slice are looked up in the older part.
    """
    first = changes.valid_changes(arrived)
    if position is not None:
        older = feed.where(changes.is_valid_change() & (F.col("received_at") <= F.lit(position))).select("change_id")
        ids = first.select("change_id").distinct()
        first = first.join(older.join(ids, "change_id", "left_semi").distinct(), "change_id", "left_anti")
    return first.select("subscription_id", F.lit(1).alias("is_change"), "changed_at", "change_id", "change_type", *SUBSCRIPTION_STATE_COLUMNS)


def _ranked_base(subscriptions: DataFrame) -> DataFrame:
    return changes.base_state(subscriptions).select(
        "subscription_id",
        F.lit(0).alias("is_change"),
        F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(None).cast("bigint").alias("change_id"),
        F.lit(None).cast("string").alias("change_type"),
        *SUBSCRIPTION_STATE_COLUMNS,
    )


def _latest(rows: DataFrame) -> DataFrame:
    """Per subscription, the maximum ranked row."""
    won = rows.groupBy("subscription_id").agg(F.max(F.struct(*_RANKED)).alias("w"))
    return won.select("subscription_id", *[F.col(f"w.{c}").alias(c) for c in _RANKED])


def _live(state: DataFrame) -> DataFrame:
    """Winners that are not deletes, in the shape of the subscriptions extract."""
    return state.where(F.coalesce(F.col("change_type"), F.lit("")) != "delete").select(
        "subscription_id", *SUBSCRIPTION_STATE_COLUMNS
    )


def _layers(spark: SparkSession, root: str, upto: int, base: int = 0) -> DataFrame:
    """Layers ``base`` to ``upto``; partition pruning skips the other versions."""
    df = spark.read.option("basePath", root).parquet(root)
    return df.where((F.col("v") >= base) & (F.col("v") <= upto))


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The current reconciliation mart held by the store (committed versions).

    Per deal, the rows of the newest version holding it.  The newest version is
    found by an aggregate, combined on each partition before its shuffle, and
    applied by a semi-join, so a deal with many rows is never one task's work.
    """
    done = latest_commit(spark, store_dir)
    if done is None:
        raise FileNotFoundError(f"no committed reconciliation store under {store_dir}")
    facts = _layers(spark, f"{store_dir}/fact", done[0], done[1].get("base", 0))
    newest = facts.groupBy("opportunity_id").agg(F.max("v").alias("v"))
    return facts.join(newest, ["opportunity_id", "v"], "left_semi").drop("v")


def initialize(spark: SparkSession, source_dir: str, store_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> None:
    """Version 0: the full reconciliation of the extract and its subscription state.

    The extract enters as the merge sees it, one row per subscription id (its
    repeats are copies), so the store converges to the post-feed mart.
    """
    subs = read_source(spark, "subscriptions", source_dir)
    opps = stage_opportunities(read_source(spark, "opportunities", source_dir))
    _ranked_base(subs).write.mode("overwrite").parquet(f"{store_dir}/subs/v=0")
    fact = reconciliation_fact(reconcile(opps, stage_subscriptions(changes.base_state(subs))), run_ts)
    fact.write.mode("overwrite").parquet(f"{store_dir}/fact/v=0")
    commit(spark, store_dir, 0, {"received_at": None})


def refresh(
    spark: SparkSession,
    source_dir: str,
    store_dir: str,
    until: dt.datetime | None = None,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
) -> int:
    """Consume feed rows that arrived after the committed position (up to ``until``).

    Returns the committed version afterwards.
    """
    done = latest_commit(spark, store_dir)
    if done is None:
        initialize(spark, source_dir, store_dir, run_ts)
        done = (0, {"received_at": None})
    version, payload = done
    position = payload.get("received_at")
    since = None if position is None else dt.datetime.fromisoformat(position)
    base = payload.get("base", 0)
    feed = read_source(spark, "subscription_changes", source_dir)
    window = F.lit(True)
    if since is not None:
        window = window & (F.col("received_at") > F.lit(since))
    if until is not None:
        window = window & (F.col("received_at") <= F.lit(until))
    ensure_checkpoint_dir(spark)
    arrived = feed.where(window)
    slice_rows = _new_changes(feed, arrived, since).checkpoint(eager=True)
    if until is not None:
        new_position = until.isoformat()
    else:
        last = arrived.agg(F.max(F.unix_micros(F.col("received_at")))).first()[0]
        new_position = (
            (EPOCH + dt.timedelta(microseconds=last)).isoformat() if last is not None else position
        )
    if slice_rows.isEmpty():
        # Empty layers replace whatever a run that stopped before its commit left there.
        for table in ("subs", "fact"):
            layer = _layers(spark, f"{store_dir}/{table}", version, base).drop("v").limit(0)
            layer.write.mode("overwrite").parquet(f"{store_dir}/{table}/v={version + 1}")
        commit(spark, store_dir, version + 1, {"received_at": new_position, "base": base})
        return version + 1

    nxt = version + 1
    stored_subs = _layers(spark, f"{store_dir}/subs", version, base).drop("v")
    touched = slice_rows.select("subscription_id").distinct()
    before = _latest(stored_subs.join(touched, "subscription_id", "left_semi"))
    after = _latest(before.unionByName(slice_rows))
    after.write.mode("overwrite").parquet(f"{store_dir}/subs/v={nxt}")

    stored_after = spark.read.parquet(f"{store_dir}/subs/v={nxt}")
    deals = (
        _live(before).select(F.col("crm_opportunity_id").alias("opportunity_id"))
        .unionByName(_live(stored_after).select(F.col("crm_opportunity_id").alias("opportunity_id")))
        .where(F.col("opportunity_id").isNotNull())
        .distinct()
    )
    # Current billing of the affected deals.  Only subscriptions that referenced
    # one of them in some layer can bill them now, so the latest state is
    # computed for those ids alone rather than for the whole table.
    layers = _layers(spark, f"{store_dir}/subs", nxt, base).drop("v")
    deal_keys = deals.withColumnRenamed("opportunity_id", "crm_opportunity_id")
    candidates = layers.join(deal_keys, "crm_opportunity_id", "left_semi").select("subscription_id").distinct()
    current = _live(_latest(layers.join(candidates, "subscription_id", "left_semi")))
    deal_subs = current.join(deal_keys, "crm_opportunity_id", "left_semi")
    opps = stage_opportunities(read_source(spark, "opportunities", source_dir)).join(
        deals, "opportunity_id", "left_semi"
    )
    fact = reconciliation_fact(reconcile(opps, stage_subscriptions(deal_subs)), run_ts)
    fact.write.mode("overwrite").parquet(f"{store_dir}/fact/v={nxt}")
    commit(spark, store_dir, nxt, {"received_at": new_position, "base": base})
    return nxt


def compact(spark: SparkSession, store_dir: str) -> int:
    """Fold all committed layers into one full version and make it the new base.

    Readers then read from the new base only, so the cost of a refresh stays
    proportional to the data, not to the number of earlier runs.  Versions
    below the base are no longer read; removing them is left to the storage
    retention policy.  Returns the new version.
    """
    done = latest_commit(spark, store_dir)
    if done is None:
        raise FileNotFoundError(f"no committed reconciliation store under {store_dir}")
    version, payload = done
    base = payload.get("base", 0)
    nxt = version + 1
    subs = _latest(_layers(spark, f"{store_dir}/subs", version, base).drop("v"))
    subs.write.mode("overwrite").parquet(f"{store_dir}/subs/v={nxt}")
    read_store(spark, store_dir).write.mode("overwrite").parquet(f"{store_dir}/fact/v={nxt}")
    commit(spark, store_dir, nxt, {"received_at": payload.get("received_at"), "base": nxt})
    return nxt


def compact_when_due(spark: SparkSession, store_dir: str, max_layers: int = 10) -> int | None:
    """Fold the layers once ``max_layers`` lie above the base; returns the new version, if any."""
    version, payload = latest_commit(spark, store_dir) or (0, {})
    return compact(spark, store_dir) if version - payload.get("base", 0) >= max_layers else None


# Slice ends used when a caller gives none: a month, the same slice again, six
# more weeks, and finally everything that has arrived.
DEFAULT_SLICE_ENDS: tuple[dt.datetime | None, ...] = (
    dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc),
    dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc),
    dt.datetime(2025, 3, 15, tzinfo=dt.timezone.utc),
    None,
)


def reconciliation_incremental_refresh(
    spark: SparkSession,
    source_dir: str,
    slice_ends: Sequence[dt.datetime | None] = DEFAULT_SLICE_ENDS,
    store_dir: str | None = None,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    compact_after: int = 10,
) -> DataFrame:
    """Build the store once, consume the feed slice by slice, return the mart.

    After every ``compact_after`` refreshes the layers are folded into a new base.
    """
    store = store_dir or new_work_dir(spark, "reconciliation_store")
    for i, end in enumerate(slice_ends, start=1):
        refresh(spark, source_dir, store, end, run_ts)
        if compact_after and i % compact_after == 0:
            compact(spark, store)
    return read_store(spark, store).select(*MERGED_RECONCILIATION_COLUMNS)
