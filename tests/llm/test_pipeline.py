"""The whole way from raw documents to packed sequences."""

from __future__ import annotations

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from revbridge.llm.packing import read_vocabulary
from revbridge.llm.tables import read_table


def test_documents_are_filtered_and_packed(spark, sf_small, tmp_path):
    docs = read_table(spark, sf_small, "documents")
    first, second = docs.where("lang = 'en' and length(text) between 1000 and 3000").orderBy("doc_id").take(2)
    prose = f"{first.text}\n{second.text}"
    # Made-up additions: a text like no other, the same in other white space, a near copy, digits only, one short line and a missing text.
    added = {
        900000: prose,
        900001: prose.replace(" ", "  "),
        900002: prose + " finis",
        900003: "12 34 56 " * 50,
        900004: "too short",
        900005: None,
    }
    rows = [{**first.asDict(), "doc_id": i, "text": text} for i, text in added.items()]
    path = str(tmp_path)
    docs.unionByName(spark.createDataFrame(rows, docs.schema)).write.parquet(f"{path}/documents.parquet")

    pieces = corpus_pipeline.run(spark, path).cache()
    kept = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert len(kept & {900000, 900001, 900002}) == 1
    assert not kept & {900003, 900004, 900005}
    texts = docs.where(F.col("doc_id").isin(list(kept))).select(F.regexp_replace("text", r"[\x20\x09-\x0D]", "").alias("t"))
    assert texts.distinct().count() == texts.count()

    # Sequences are filled without gaps, and each document's pieces are its whole text.
    for sequence in pieces.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("p")).collect():
        end = 0
        for piece in sequence.p:
            assert piece.offset == end
            end += piece.length
        assert end <= 2048
    lengths = {r.doc_id: r.n for r in pieces.groupBy("doc_id").agg(F.sum("length").alias("n")).collect()}
    tokenizer = Tokenizer.from_str(read_vocabulary("word_bpe_49k.json").decode())
    for r in docs.where(F.col("doc_id").isin(list(kept))).limit(20).collect():
        assert lengths[r.doc_id] == len(tokenizer.encode(r.text, add_special_tokens=False).ids) + 1
