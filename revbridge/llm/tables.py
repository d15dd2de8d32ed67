"""Reading source tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revbridge.session import new_work_dir

#: Bytes of rows handed to Python at once.
BATCH_BYTES = 8 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later steps then start from files every executor can read: a lost executor
    repeats a read, not the work behind it, and values drawn while writing
    (row numbers, partition numbers) stay fixed.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_batches(
    df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str
) -> DataFrame:
    """``mapInArrow`` with batches of at most ``BATCH_BYTES``, or one row if that is longer.

    Spark holds a batch several times over on its way to Python, so the session's limit is
    lowered to that size; it stays so, as the frame may be evaluated at any later time.
    """
    spark = df.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df.mapInArrow(function, schema)


def text_or_empty(column: str | Column) -> Column:
    """The text itself, or the empty text for NULL."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether CRC-32 of the key as text, modulo ``folds``, equals ``fold``; NULL keys are in none."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))
