"""Spark session settings and the shared working folder.

Jobs that write tables or keep streaming state need a folder every executor can
reach.  That folder is the cluster's ``spark.checkpoint.dir``; only when it is
unset (a local session, as in tests) does the library make one of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings a production session should carry; tests use the same ones.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


MB = 1024 * 1024


def sizing_conf(input_bytes: int, partition_bytes: int = 128 * MB, max_partitions: int | None = None) -> dict[str, str]:
    """Partition settings for a run reading about ``input_bytes`` of Parquet.

    Scan splits and shuffle targets are ``partition_bytes``; the initial
    shuffle partition count covers the input at that size, up to ``max_partitions``
    if given, and adaptive execution coalesces what turns out smaller (most shuffles here carry pre-aggregated or projected rows).  Skewed
    partitions over twice the target are split in joins.
    """
    partitions = max(8, -(-input_bytes // partition_bytes))
    if max_partitions is not None:
        partitions = min(partitions, max_partitions)
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * partition_bytes),
    }


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName("revbridge")
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra)
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh folder is created and registered
    as the checkpoint directory, so ``DataFrame.checkpoint`` works as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="revbridge-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a directory; return the root."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run."""
    return f"{checkpoint_root(spark)}/revbridge/{purpose}/{uuid.uuid4().hex}"


@contextmanager
def session_conf(spark: SparkSession, key: str, value: str | None) -> Iterator[None]:
    """Set a session setting for the duration of the block (no-op for None).

    Streaming queries copy the session's settings when they start, so a value
    set around ``start()`` applies to that query only.
    """
    if value is None:
        yield
        return
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
