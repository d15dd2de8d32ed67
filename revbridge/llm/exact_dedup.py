"""Exact duplicates by a tree merge of sorted digest runs.

Each partition reduces its rows to a run that holds every digest once, sorted.
Runs are then merged in rounds: the run number loses its low bits, so that up to
``FAN_IN`` runs meet as in a binomial tree with that many branches.  Every round
keeps, for each digest, the text to keep so far and the number of rows seen.  One
digest therefore adds at most one row per run to a merge, however many rows a group
of copies has, and the digests of a round are spread over all tasks.

Spark's sort-based aggregate does the merging: it sorts and reduces a run before
the exchange and merges the sorted runs behind it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revbridge.llm.tables import read_table, stored, text_or_empty

FAN_IN = 16
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _digests(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """One narrow row per document; the squeezed length takes part in every comparison of digests."""
    rows = docs.select(
        F.col(id_column).alias("doc_id"),
        text_or_empty(text_column).alias("text"),
        F.regexp_replace(text_or_empty(text_column), WHITE_SPACE, "").alias("squeezed"),
    )
    return rows.select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.xxhash64("text").alias("text_key"),
        F.sha2("squeezed", 256).alias("text_sha256"),
        F.char_length("squeezed").cast("long").alias("squeezed_chars"),
        F.spark_partition_id().cast("long").alias("run"),
    )


def _merged_runs(digests: DataFrame) -> DataFrame:
    """The kept row and the size of every group of equal texts."""
    best = F.struct(
        (-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("nameless"), F.col("doc_id").alias("keep_id")
    )
    runs = digests.select("run", "text_sha256", "squeezed_chars", best.alias("best"), F.lit(1).cast("long").alias("size"))
    last = digests.agg(F.max("run")).first()[0] or 0
    while True:
        last //= FAN_IN
        runs = (
            runs.withColumn("run", F.floor(F.col("run") / FAN_IN))
            .groupBy("run", "text_sha256", "squeezed_chars")
            .agg(F.min("best").alias("best"), F.sum("size").alias("size"))
        )
        if not last:
            return runs.drop("run")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose texts are equal once ASCII white space is deleted.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the row with the longest
    original text, then the smallest id), ``group_size``, ``kept``, ``text_sha256`` of
    the squeezed text, and ``text_key``, a hash of the original text.  NULL counts as
    the empty text; a row without an id is kept only if no row of its group with as
    long a text has one.  Rows that repeat both id and text all carry the same verdict.
    """
    digests = stored(_digests(docs, id_column, text_column), "exact-dedup-digests")
    joined = digests.join(_merged_runs(digests), ["text_sha256", "squeezed_chars"])
    kept = F.col("doc_id").eqNullSafe(F.col("best.keep_id")) & (F.col("n_chars") == -F.col("best.shorter"))
    return joined.select(
        "doc_id",
        F.col("best.keep_id").alias("keep_id"),
        F.col("size").alias("group_size"),
        kept.alias("kept"),
        "text_sha256",
        "text_key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row left of every group of equal texts; columns as they are.

    Only the verdicts of dropped rows are joined back, a small side that Spark
    broadcasts when its measured size allows.  Rows repeating id and text, which
    share a verdict, are reduced to one apart from the others.
    """
    verdicts = stored(exact_duplicates(docs), "exact-dedup-verdicts")
    counted = verdicts.groupBy("doc_id", "text_key").agg(F.count(F.lit(1)).alias("rows"), F.first("kept").alias("kept"))
    repeated = counted.where("kept and rows > 1")
    apart = counted.where("not kept or rows > 1")

    def same_row(other: DataFrame) -> Column:
        return docs["doc_id"].eqNullSafe(other["doc_id"]) & (F.xxhash64(text_or_empty(docs["text"])) == other["text_key"])

    single = docs.join(apart, same_row(apart), "left_anti")
    again = docs.join(repeated, same_row(repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    return single.unionByName(again)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all ``documents``."""
    return exact_duplicates(read_table(spark, folder, "documents"))
