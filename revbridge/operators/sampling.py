"""Reproducible stratified sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stratified_sample(df: DataFrame, strata: Sequence[str], per_group: int, seed: int) -> DataFrame:
    """Up to ``per_group`` rows drawn without replacement from every stratum.

    Each row gets a pseudo-random key from a 64-bit hash of the seed and the
    row's content, and each stratum keeps its smallest keys.  The key depends
    only on the data and the seed, so the same seed and input give the same
    rows whatever the partitioning.  The per-stratum limit is applied on the
    map side first (a group-limit before the shuffle), so a huge stratum sends
    at most ``per_group`` rows per partition to the final ranking.  Equal rows are
    numbered, so each copy is drawn on its own.
    """
    columns = df.columns
    counted = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("__copies"))
    df = counted.select(*columns, F.explode(F.sequence(F.lit(1), F.col("__copies"))).alias("__copy"))
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    w = Window.partitionBy(*strata).orderBy(F.col("__key"), *[F.col(c) for c in df.columns])
    ranked = df.withColumn("__key", key).withColumn("__rn", F.row_number().over(w))
    return ranked.where(F.col("__rn") <= per_group).select(*columns)
