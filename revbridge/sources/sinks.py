"""Publishing results: temporary views and fully replaced Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from revbridge.session import MB, session_conf

#: Partitions one task writes side by side, and the rows each of them buffers.
OPEN_PARTITIONS, BUFFER_BYTES = 64, 8 * MB


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df


def publish_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Replace the table at ``path`` with ``df`` in full and return its row count.

    The write is a static overwrite: partitions that ``df`` no longer has (for
    example months that left the snapshot window) disappear, so a rerun or a
    restart after a failed run leaves exactly one copy of every row.  The count
    is read back from the Parquet footers, which costs no second pass.  Files are
    packed with Zstandard: ids and their hashes fill most of a mart, and Spark's
    default codec leaves such text almost as long as it was.

    Every task writes its rows of all partitions side by side, so a partitioned
    table is neither shuffled nor sorted on its way to storage.  A task that meets
    more than ``OPEN_PARTITIONS`` partitions sorts the rest.
    """
    spark = df.sparkSession
    writer = df.write.mode("overwrite").options(partitionOverwriteMode="static", compression="zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("parquet.block.size", str(BUFFER_BYTES))
    with session_conf(spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_PARTITIONS) if partition_by else None):
        writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).count()


def name_table(
    spark: SparkSession, name: str, path: str, schema: StructType, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Make the table stored at ``path`` readable as ``name``, even if it has no rows; return it.

    The catalog keeps the name and the place only, so replacing a name removes no data.
    """
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema.fields)
    partitioned = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {partitioned} LOCATION '{path}'")
    if partition_by:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)
