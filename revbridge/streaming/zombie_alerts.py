"""Zombie alerts kept current from the streamed change feed.

A zombie is a subscription whose billing status is exactly ``Active`` while
the CRM deal it bills churned.  The stream keeps the first delivery of each
change in the state store (as :mod:`revbridge.streaming.change_stream` does);
every micro-batch stores the alert flag of each subscription's latest change as a
batch-numbered layer and records ``raise`` and ``retract`` events where the flag
of the latest change of all flipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from revbridge.functions.money import annualize
from revbridge.schemas import STAGE_CHURNED
from revbridge.sources.progress import commit, latest_commit
from revbridge.session import session_conf
from revbridge.streaming.change_stream import (
    SHUFFLE_PARTITIONS,
    feed_stream,
    first_deliveries,
    latest_per_subscription,
    use_rocksdb_state_store,
)
from revbridge.streaming.layers import exists, read_layers, write_layer

FLAG_SCHEMA = T.StructType([
    T.StructField("subscription_id", T.StringType()),
    T.StructField("is_zombie", T.BooleanType()),
    T.StructField("opportunity_id", T.StringType()),
    T.StructField("mrr", T.DecimalType(16, 2)),
    T.StructField("last_changed_at", T.TimestampType()),
    T.StructField("last_change_id", T.LongType()),
])

ALERT_COLUMNS = ["subscription_id", "opportunity_id", "mrr", "annual_revenue_at_risk", "last_changed_at"]


def churned_deals(opportunities: DataFrame) -> DataFrame:
    """Distinct ids of deals whose stage is exactly the churn stage."""
    return (
        opportunities.where(F.col("stage_name") == STAGE_CHURNED)
        .select(F.col("opportunity_id").alias("churned_id"))
        .distinct()
    )


def zombie_flags(state: DataFrame, churned: DataFrame) -> DataFrame:
    """Alert flag per subscription of ``state`` (extract or winner rows)."""
    changed = "change_type" in state.columns
    deleted = F.col("change_type") == "delete" if changed else F.lit(False)
    joined = state.join(churned, state["crm_opportunity_id"] == churned["churned_id"], "left")
    flag = (
        ~F.coalesce(deleted, F.lit(False))
        & F.coalesce(F.col("status") == "Active", F.lit(False))
        & F.col("churned_id").isNotNull()
    )
    return joined.select(
        "subscription_id",
        flag.alias("is_zombie"),
        F.col("crm_opportunity_id").alias("opportunity_id"),
        "mrr",
        (F.col("changed_at") if changed else F.lit(None).cast("timestamp")).alias("last_changed_at"),
        (F.col("change_id") if changed else F.lit(None).cast("long")).alias("last_change_id"),
    ).distinct()


def _current(flags: DataFrame) -> DataFrame:
    """Flag row of each subscription's latest change; the extract's is older than any."""
    order = ["last_changed_at", "last_change_id"]
    cols = order + [c for c in FLAG_SCHEMA.fieldNames() if c not in ("subscription_id", *order)]
    latest = flags.groupBy("subscription_id").agg(F.max(F.struct(*cols)).alias("x"))
    return latest.select(*[F.col(c if c == "subscription_id" else f"x.{c}").alias(c) for c in FLAG_SCHEMA.fieldNames()])


def _all_flags(
    spark: SparkSession, state_dir: str, before: int | None = None, compaction_below: int | None = None
) -> DataFrame:
    """Flag rows below batch ``before``: the latest usable compaction (or the
    extract's flags) plus the layers after it."""
    below = before if compaction_below is None else compaction_below
    done = latest_commit(spark, f"{state_dir}/alert_compacted", below=below)
    layers = read_layers(spark, f"{state_dir}/alert_flags", FLAG_SCHEMA, before)
    if done is None:
        start = spark.read.schema(FLAG_SCHEMA).parquet(f"{state_dir}/alert_base").withColumn(
            "batch_id", F.lit(-1).cast("long")
        )
        return start.unionByName(layers)
    c = done[0]
    start = spark.read.schema(FLAG_SCHEMA).parquet(f"{state_dir}/alert_compacted/c={c}").withColumn(
        "batch_id", F.lit(c).cast("long")
    )
    return start.unionByName(layers.where(F.col("batch_id") > c))


def compact_flags(spark: SparkSession, state_dir: str, batch_id: int) -> None:
    """Fold flags up to ``batch_id`` into one compacted layer and commit it."""
    folded = _current(_all_flags(spark, state_dir, before=batch_id + 1, compaction_below=batch_id))
    folded.write.mode("overwrite").parquet(f"{state_dir}/alert_compacted/c={batch_id}")
    commit(spark, f"{state_dir}/alert_compacted", batch_id, {})


def ensure_alert_base(spark: SparkSession, subscriptions: DataFrame, churned: DataFrame, state_dir: str) -> None:
    """Flags of the extract, stored once as the starting state."""
    path = f"{state_dir}/alert_base"
    if not exists(spark, f"{path}/_SUCCESS"):
        zombie_flags(subscriptions.distinct(), churned).write.mode("overwrite").parquet(path)


def start_zombie_alerts(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    churned: DataFrame,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    compact_every: int = 10,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Stream alert flags and raise/retract events for changed subscriptions.

    Every ``compact_every`` batches the flag layers are folded into one.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        now = zombie_flags(latest_per_subscription(batch), churned)
        write_layer(now, f"{state_dir}/alert_flags", batch_id)
        before = _current(_all_flags(spark, state_dir, before=batch_id))
        stored = spark.read.parquet(f"{state_dir}/alert_flags/batch_id={batch_id}")
        prev = before.select(
            "subscription_id", F.col("is_zombie").alias("was_zombie"), F.struct("last_changed_at", "last_change_id").alias("known")
        )
        newer = F.col("known").isNull() | (F.struct("last_changed_at", "last_change_id") > F.col("known"))
        flipped = stored.join(prev, "subscription_id", "left").where(
            newer & (F.col("is_zombie") != F.coalesce(F.col("was_zombie"), F.lit(False)))
        )
        events = flipped.select(
            F.when(F.col("is_zombie"), F.lit("raise")).otherwise(F.lit("retract")).alias("event"),
            "subscription_id",
            "opportunity_id",
            "mrr",
            "last_changed_at",
        )
        write_layer(events, f"{state_dir}/alert_events", batch_id)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            compact_flags(spark, state_dir, batch_id)

    writer = (
        first_deliveries(feed_stream(spark, landing_dir, max_files_per_trigger))
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{state_dir}/checkpoints/zombie_alerts")
        .foreachBatch(store)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with session_conf(spark, SHUFFLE_PARTITIONS, None if state_partitions is None else str(state_partitions)):
        return writer.start()


def run_zombie_alerts(
    spark: SparkSession,
    subscriptions: DataFrame,
    opportunities: DataFrame,
    landing_dir: str,
    state_dir: str,
    max_files_per_trigger: int | None = None,
    compact_every: int = 10,
    state_partitions: int | None = None,
) -> None:
    """Process everything landed so far and stop (a scheduled, restartable run)."""
    use_rocksdb_state_store(spark)
    churned = churned_deals(opportunities)
    ensure_alert_base(spark, subscriptions, churned, state_dir)
    start_zombie_alerts(
        spark, landing_dir, state_dir, churned, True, max_files_per_trigger, compact_every, state_partitions
    ).awaitTermination()


def read_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Subscriptions currently raising a zombie alert."""
    current = _current(_all_flags(spark, state_dir)).where(F.col("is_zombie"))
    return current.select(
        "subscription_id",
        "opportunity_id",
        "mrr",
        annualize(F.col("mrr")).alias("annual_revenue_at_risk"),
        "last_changed_at",
    )


def read_alert_events(spark: SparkSession, state_dir: str) -> DataFrame:
    """Raise and retract events in batch order."""
    schema = T.StructType([T.StructField("event", T.StringType()), *FLAG_SCHEMA.fields[:1], *FLAG_SCHEMA.fields[2:5]])
    return read_layers(spark, f"{state_dir}/alert_events", schema)
