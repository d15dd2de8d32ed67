"""Near-duplicate documents by SimHash fingerprints, found by multi-index hashing.

Documents are linked when their 64-bit fingerprints differ in at most two bits, and each
connected group keeps its smallest id.

Two fingerprints that close either agree in their low half, or their high halves differ in
one bit at most.  So each half has a table from its values to fingerprints, and a
fingerprint looks up its own low half and the 33 high halves within one bit of its own.
Complete distances decide on the matches.

Texts made from one template can share a half by the thousand.  Such a crowded value isn't
expanded into pairs: the fingerprints that look it up are linked over the values at most one
bit away from them instead, which two fingerprints share exactly when they differ in two bits
or fewer.  At most 65 fingerprints can meet at one value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from revbridge.llm.tables import map_batches, read_table, stored
from revbridge.llm.words import slices
from revbridge.operators.entities import connected_components

SEED = 42
#: Shingles whose bits are counted at once.
BLOCK = 1 << 14
#: Fingerprints that may share one half before they are linked over their neighbours.
CROWDED = 64
HALF = (1 << 32) - 1


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text: the bits set in over half of its shingles' XXH64 hashes.

    A-Z are lower-cased; a shorter text is one shingle, and one without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    last = ends[min(shingle_words, len(words)) - 1 :].tolist()
    totals = np.zeros(64, np.int64)
    for at in range(0, len(last), BLOCK):
        places = zip(starts[at : at + BLOCK], last[at : at + BLOCK], strict=False)
        hashes = np.array([xxh64_intdigest(joined[start:end], SEED) for start, end in places], ">u8")
        totals += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(totals * 2 > len(last)).tobytes(), "big")


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part["text"].cast(pa.binary()).fill_null(b"")
                prints = np.array([fingerprint(text.as_py(), shingle_words) for text in texts], np.uint64)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(prints.view(np.int64))], names=["doc_id", "print"])

    return run


def _flipped(width: int) -> list[int]:
    """Masks that leave a value as it is or flip one of its lowest ``width`` bits."""
    return [0, *(1 << bit if bit < 63 else -(1 << 63) for bit in range(width))]


def _around(column: str, width: int):
    """One row for each value at most one bit away."""
    return F.explode(F.array(*[F.lit(mask).cast("long") for mask in _flipped(width)])).alias(column)


def close_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all distinct values of ``print`` at most two bits apart."""
    high = F.shiftrightunsigned("print", 32)
    low = F.col("print").bitwiseAND(F.lit(HALF)) + F.lit(1 << 32)  # its own range of keys
    entries = prints.select(F.explode(F.array(high, low)).alias("key"), F.col("print").alias("other"))
    sizes = entries.groupBy("key").agg(F.count(F.lit(1)).alias("size"))
    table = entries.join(sizes.where(F.col("size") <= CROWDED).hint("merge"), "key").select("key", "other")
    table = table.unionByName(sizes.where(F.col("size") > CROWDED).select("key", F.lit(None).cast("long").alias("other")))

    near_high = prints.select("print", _around("mask", 32)).select(high.bitwiseXOR(F.col("mask")).alias("key"), "print")
    lookups = near_high.unionByName(prints.select(low.alias("key"), "print"))
    close = (F.col("print") < F.col("other")) & (F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= 2)
    # Spark's size estimates leave out that lookups are many rows for each fingerprint; it would broadcast them.
    matches = lookups.join(table.hint("merge"), "key").where(F.col("other").isNull() | close)
    found = stored(matches.select("print", "other"), "simhash-matches")

    crowd = found.where("other is null").select("print").distinct()
    met = crowd.select("print", _around("mask", 64)).select(F.col("print").bitwiseXOR(F.col("mask")).alias("at"), "print")
    groups = met.groupBy("at").agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1)
    over = groups.select(F.array_min("prints").alias("a"), F.explode("prints").alias("b")).where("a != b")
    pairs = found.where("other is not null").select(F.col("print").alias("a"), F.col("other").alias("b"))
    return pairs.unionByName(over).distinct()


def similar_documents(
    docs: DataFrame, shingle_words: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints differ in at most two bits, directly or over others.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hexadecimal digits),
    ``component_id`` (the smallest id in the group) and ``kept`` (whether that is the row's own).
    NULL counts as the empty text, whose fingerprint is zero and linked like any other.  Rows
    without an id get their group's component, and are kept only if no row of it has an id.
    An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    signed = stored(map_batches(texts, _fingerprints(shingle_words), "doc_id long, print long"), "simhash-fingerprints")
    nodes = stored(signed.groupBy("print").agg(F.min("doc_id").alias("first")), "simhash-nodes")
    links = stored(close_fingerprints(nodes.select("print")), "simhash-links")
    labels = connected_components(links).withColumnRenamed("node", "print")
    labelled = nodes.join(labels, "print", "left").select("print", "first", F.coalesce("label", "print").alias("label"))
    smallest = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    groups = labelled.select("print", "label").join(smallest, "label").select("print", "component_id")
    return signed.join(groups, "print").select(
        "doc_id",
        F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all ``documents`` on three-word shingles, and their groups."""
    return similar_documents(read_table(spark, folder, "documents"))
