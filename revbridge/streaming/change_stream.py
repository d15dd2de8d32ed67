"""Keep the merged subscription state current from the streamed change feed.

Two queries read the landing folder:

* ``quarantine`` writes invalid rows, one per delivery, through the file sink
  (exactly-once by its own commit log);
* ``merge`` keeps, in the state store, the first delivery of each change and, in
  update mode, hands every micro-batch's changes to ``foreachBatch``, which
  stores each subscription's winner among them (the maximum by ``changed_at``
  then ``change_id``) as a batch-numbered layer.  There is no watermark: a change
  of any age still competes, an older one never displaces the winner, and a
  change delivered again counts with its first delivery, whatever the second says.

The merged table is the extract overlaid with the winners
(:func:`read_merged`); it equals the batch merge of the whole feed, whatever
the batch boundaries or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from revbridge.operators import changes
from revbridge.schemas import SUBSCRIPTION_CHANGES, SUBSCRIPTION_STATE_COLUMNS
from revbridge.session import session_conf
from revbridge.sources.progress import commit, latest_commit
from revbridge.streaming.layers import exists, read_layers, write_layer

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state_store(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed to the shared
    folder) instead of executor heap, unless another provider was chosen.

    The state holds one row per change, which grows with the feed.  The provider is fixed in a query's checkpoint at its
    first start, so this only affects new queries.
    """
    if spark.conf.get(STATE_STORE_KEY).endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_PROVIDER)


WINNER_COLUMNS = ["subscription_id", "changed_at", "change_id", "change_type", *SUBSCRIPTION_STATE_COLUMNS]


def feed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed as a stream of landed Parquet files, in arrival order.

    A batch takes all files that have landed, unless a limit is given.
    """
    limit = {} if max_files_per_trigger is None else {"maxFilesPerTrigger": max_files_per_trigger}
    return (
        spark.readStream.schema(SUBSCRIPTION_CHANGES)
        .options(**limit)
        .parquet(landing_dir)
    )


def first_deliveries(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: every valid change with the values of its first delivery.

    Files land in order of arrival, so a delivery in a later micro-batch only
    hands out the same row again.
    """
    cols = [c for c in WINNER_COLUMNS if c != "change_id"]
    first = stream.where(changes.is_valid_change()).groupBy("change_id").agg(F.min(F.struct("received_at", *cols)).alias("c"))
    return first.select(*[F.col(c if c == "change_id" else f"c.{c}").alias(c) for c in WINNER_COLUMNS])


def winner_schema() -> T.StructType:
    fields = {f.name: f for f in SUBSCRIPTION_CHANGES.fields}
    return T.StructType([fields[c] for c in WINNER_COLUMNS])


def ensure_base(spark: SparkSession, subscriptions: DataFrame, state_dir: str) -> None:
    """Store the extract once as the starting state (kept across restarts)."""
    path = f"{state_dir}/base"
    if not exists(spark, f"{path}/_SUCCESS"):
        changes.base_state(subscriptions).write.mode("overwrite").parquet(path)


def start_quarantine(spark: SparkSession, landing_dir: str, state_dir: str, available_now: bool = True,
                     max_files_per_trigger: int | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Stream invalid feed rows, with their reason, to the quarantine table."""
    feed = feed_stream(spark, landing_dir, max_files_per_trigger)
    bad = changes.quarantine_rows(feed).dropDuplicates(["change_id", "received_at"])
    writer = (
        bad.writeStream.format("parquet")
        .option("checkpointLocation", f"{state_dir}/checkpoints/quarantine")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with session_conf(spark, SHUFFLE_PARTITIONS, None if state_partitions is None else str(state_partitions)):
        return writer.start(f"{state_dir}/quarantine")


def start_merge(spark: SparkSession, landing_dir: str, state_dir: str, available_now: bool = True,
                max_files_per_trigger: int | None = None, compact_every: int = 10,
                state_partitions: int | None = None) -> StreamingQuery:
    """Stream winning changes into batch-numbered layers of the merged table.

    Every ``compact_every`` batches the layers are folded into one compacted
    layer, so reading the table costs the same however long the stream runs.
    ``state_partitions`` sets how many partitions the state is split into at
    the query's first start (later restarts keep it); by default the session's
    shuffle partition count.
    """
    root = f"{state_dir}/winners"

    def store(batch: DataFrame, batch_id: int) -> None:
        write_layer(latest_per_subscription(batch), root, batch_id)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            compact_winners(spark, state_dir, batch_id)

    writer = (
        first_deliveries(feed_stream(spark, landing_dir, max_files_per_trigger))
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{state_dir}/checkpoints/merge")
        .foreachBatch(store)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with session_conf(spark, SHUFFLE_PARTITIONS, None if state_partitions is None else str(state_partitions)):
        return writer.start()


def run_change_stream(
    spark: SparkSession,
    subscriptions: DataFrame,
    landing_dir: str,
    state_dir: str,
    max_files_per_trigger: int | None = None,
    compact_every: int = 10,
    state_partitions: int | None = None,
) -> None:
    """Process everything landed so far and stop (a scheduled, restartable run)."""
    use_rocksdb_state_store(spark)
    ensure_base(spark, subscriptions, state_dir)
    queries = [
        start_quarantine(spark, landing_dir, state_dir, True, max_files_per_trigger, state_partitions),
        start_merge(spark, landing_dir, state_dir, True, max_files_per_trigger, compact_every, state_partitions),
    ]
    for q in queries:
        q.awaitTermination()


def _winner_rows(spark: SparkSession, state_dir: str, upto: int | None = None) -> DataFrame:
    """Winner rows with their batch id: the latest compaction plus later layers.

    With ``upto``, only layers up to that batch and a compaction strictly below
    it are used (a replayed batch may already have its own compaction).
    """
    done = latest_commit(spark, f"{state_dir}/compacted", below=upto)
    layers = read_layers(spark, f"{state_dir}/winners", winner_schema())
    if upto is not None:
        layers = layers.where(F.col("batch_id") <= upto)
    if done is None:
        return layers
    since = done[0]
    compacted = spark.read.schema(winner_schema()).parquet(f"{state_dir}/compacted/c={since}")
    return compacted.withColumn("batch_id", F.lit(since).cast("long")).unionByName(
        layers.where(F.col("batch_id") > since)
    )


def latest_per_subscription(rows: DataFrame) -> DataFrame:
    """Each subscription's winning change among ``rows``."""
    cols = WINNER_COLUMNS[1:]
    latest = rows.groupBy("subscription_id").agg(F.max(F.struct(*cols)).alias("w"))
    return latest.select("subscription_id", *[F.col(f"w.{c}").alias(c) for c in cols])


def compact_winners(spark: SparkSession, state_dir: str, batch_id: int) -> None:
    """Fold the layers up to ``batch_id`` into one compacted layer and commit it.

    A replayed batch rewrites the same compaction, so the step is idempotent;
    readers use a compaction only once its commit exists.
    """
    folded = latest_per_subscription(_winner_rows(spark, state_dir, upto=batch_id))
    folded.write.mode("overwrite").parquet(f"{state_dir}/compacted/c={batch_id}")
    commit(spark, f"{state_dir}/compacted", batch_id, {})


def read_winners(spark: SparkSession, state_dir: str) -> DataFrame:
    """Each subscription's current winner over all layers."""
    return latest_per_subscription(_winner_rows(spark, state_dir))


def read_merged(spark: SparkSession, state_dir: str) -> DataFrame:
    """The maintained subscription table: extract overlaid with the latest winners."""
    base = spark.read.parquet(f"{state_dir}/base")
    return changes.merged_subscriptions(base, read_winners(spark, state_dir))


def read_quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(f"{state_dir}/quarantine")
