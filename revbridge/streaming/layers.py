"""Batch-numbered output layers in a shared folder.

A micro-batch writes its rows to ``<root>/batch_id=<n>`` with overwrite, which
makes a replay of batch ``n`` idempotent.  Readers take the union of the
layers; operators that merge layers are order-independent (a maximum per key),
so the layer count never changes a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_layer(df: DataFrame, root: str, batch_id: int) -> None:
    """Replace layer ``batch_id`` under ``root`` with ``df``."""
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the (possibly remote) file system."""
    return _fs_exists(spark, path)


def read_layers(spark: SparkSession, root: str, schema, before: int | None = None) -> DataFrame:
    """All layers under ``root`` (optionally only those below ``before``).

    Returns an empty frame of ``schema`` plus ``batch_id`` when there are none.
    """
    empty = spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("long"))
    if not _fs_exists(spark, root):
        return empty
    df = spark.read.schema(schema).option("basePath", root).parquet(root)
    if "batch_id" not in df.columns:
        return empty
    df = df.withColumn("batch_id", F.col("batch_id").cast("long"))
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df
