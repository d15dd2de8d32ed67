"""Running daily totals of billing changes by type, maintained from the stream.

Each micro-batch stores its valid rows as a layer partitioned by change day,
then recomputes the totals of exactly the days it touched from all layers of
those days (partition pruning keeps that to the touched days) and replaces
those days in the totals table with a dynamic partition overwrite.  Every few
batches the stored rows are folded into one layer with one row per change.  A late row
therefore updates its own past day, a redelivery is counted once, on the day its
first delivery names (the state store keeps that delivery), and a replayed batch
rewrites the same layer and the same days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revbridge.functions.dates import day_of_instant
from revbridge.sources.progress import commit, latest_commit
from revbridge.session import session_conf
from revbridge.streaming.change_stream import SHUFFLE_PARTITIONS, feed_stream, first_deliveries, use_rocksdb_state_store

TOTALS_COLUMNS = ["change_day", "change_type", "change_count", "subscriptions", "mrr_sum"]


def day_totals(rows: DataFrame) -> DataFrame:
    """Totals per (day, type) over rows that may repeat a change."""
    once = rows.groupBy("change_id").agg(
        F.max("change_day").alias("change_day"),
        F.max("change_type").alias("change_type"),
        F.max("subscription_id").alias("subscription_id"),
        F.max("mrr").alias("mrr"),
    )
    return once.groupBy("change_day", "change_type").agg(
        F.count_distinct("change_id").alias("change_count"),
        F.count_distinct("subscription_id").alias("subscriptions"),
        F.sum("mrr").cast("decimal(38,2)").alias("mrr_sum"),
    )


ROW_SCHEMA = "change_id bigint, subscription_id string, change_type string, mrr decimal(16,2), change_day date"


def _rows(spark: SparkSession, state_dir: str, days: list, before: int) -> DataFrame:
    """Stored rows of ``days`` from batches below ``before``: the latest usable
    compaction plus the layers after it (pruned to those days)."""
    rows_root = f"{state_dir}/activity_rows"
    done = latest_commit(spark, f"{state_dir}/activity_compacted", below=before)
    since = -1 if done is None else done[0]
    layers = (
        spark.read.option("basePath", rows_root)
        .parquet(rows_root)
        .withColumn("batch_id", F.col("batch_id").cast("long"))
        .withColumn("change_day", F.col("change_day").cast("date"))
        .where(F.col("change_day").isin(days) & (F.col("batch_id") > since) & (F.col("batch_id") < before))
        .select("change_id", "subscription_id", "change_type", "mrr", "change_day")
    )
    if done is None:
        return layers
    compacted = (
        spark.read.option("basePath", f"{state_dir}/activity_compacted/c={since}")
        .parquet(f"{state_dir}/activity_compacted/c={since}")
        .withColumn("change_day", F.col("change_day").cast("date"))
        .where(F.col("change_day").isin(days))
        .select("change_id", "subscription_id", "change_type", "mrr", "change_day")
    )
    return compacted.unionByName(layers)


def compact_rows(spark: SparkSession, state_dir: str, batch_id: int) -> None:
    """Fold stored rows up to ``batch_id`` into one layer, one row per change."""
    rows_root = f"{state_dir}/activity_rows"
    # Fold from a compaction strictly below this batch: a replay after a crash
    # may find this batch's own compaction, which must not be read and rewritten.
    done = latest_commit(spark, f"{state_dir}/activity_compacted", below=batch_id)
    since = -1 if done is None else done[0]
    layers = (
        spark.read.option("basePath", rows_root)
        .parquet(rows_root)
        .withColumn("batch_id", F.col("batch_id").cast("long"))
        .where((F.col("batch_id") > since) & (F.col("batch_id") <= batch_id))
        .withColumn("change_day", F.col("change_day").cast("date"))
        .select("change_id", "subscription_id", "change_type", "mrr", "change_day")
    )
    if done is not None:
        prior = spark.read.parquet(f"{state_dir}/activity_compacted/c={since}").withColumn(
            "change_day", F.col("change_day").cast("date")
        ).select("change_id", "subscription_id", "change_type", "mrr", "change_day")
        layers = prior.unionByName(layers)
    once = layers.groupBy("change_id").agg(
        F.max("subscription_id").alias("subscription_id"),
        F.max("change_type").alias("change_type"),
        F.max("mrr").alias("mrr"),
        F.max("change_day").alias("change_day"),
    )
    once.write.mode("overwrite").partitionBy("change_day").parquet(f"{state_dir}/activity_compacted/c={batch_id}")
    commit(spark, f"{state_dir}/activity_compacted", batch_id, {})


def start_activity(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    compact_every: int = 10,
    state_partitions: int | None = None,
) -> StreamingQuery:
    rows_root = f"{state_dir}/activity_rows"
    totals_path = f"{state_dir}/activity_totals"

    def store(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "change_id", "subscription_id", "change_type", "mrr", day_of_instant(F.col("changed_at")).alias("change_day")
        )
        rows.write.mode("overwrite").partitionBy("change_day").parquet(f"{rows_root}/batch_id={batch_id}")
        days = [r[0] for r in rows.select("change_day").distinct().collect()]
        if days:
            touched = _rows(spark, state_dir, days, before=batch_id + 1)
            (
                day_totals(touched)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("change_day")
                .parquet(totals_path)
            )
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            compact_rows(spark, state_dir, batch_id)

    writer = (
        first_deliveries(feed_stream(spark, landing_dir, max_files_per_trigger))
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{state_dir}/checkpoints/activity")
        .foreachBatch(store)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with session_conf(spark, SHUFFLE_PARTITIONS, None if state_partitions is None else str(state_partitions)):
        return writer.start()


def run_activity(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    max_files_per_trigger: int | None = None,
    compact_every: int = 10,
    state_partitions: int | None = None,
) -> None:
    """Process everything landed so far and stop (a scheduled, restartable run)."""
    use_rocksdb_state_store(spark)
    start_activity(
        spark, landing_dir, state_dir, True, max_files_per_trigger, compact_every, state_partitions
    ).awaitTermination()


def read_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    df = spark.read.parquet(f"{state_dir}/activity_totals")
    return df.withColumn("change_day", F.col("change_day").cast("date")).select(*TOTALS_COLUMNS)
