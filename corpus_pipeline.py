"""From raw documents to packed training sequences.

``STAGES`` runs in order; each stage gets what the one before it kept, as a stored table
with the columns of ``documents``, and the last one returns packed pieces.  ``run`` applies
them all::

    from revbridge.session import build_session
    import corpus_pipeline

    corpus_pipeline.run(build_session("local[*]"), "/data/corpus").show()
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revbridge.llm.exact_dedup import drop_exact_duplicates
from revbridge.llm.language import keep_identified
from revbridge.llm.near_dedup import drop_near_duplicates
from revbridge.llm.packing import pack_documents, read_vocabulary
from revbridge.llm.quality import keep_good_documents
from revbridge.llm.tables import read_table, stored


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return keep_identified(docs)


def judge_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or otherwise unlikely to be prose."""
    return keep_good_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of equal texts."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    return pack_documents(docs, read_vocabulary("word_bpe_49k.json"))


STAGES = [
    ("language identification", identify_language),
    ("quality rules", judge_quality),
    ("exact deduplication", drop_copies),
    ("near-duplicate removal", drop_near_copies),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage's result is stored before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
