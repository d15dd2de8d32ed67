"""Licence scans: ordered signature rules with priority and interval containment.

A text is reduced to lower-case words.  Only texts with a word that every signature
needs go on to the rules, and a rule is tried only where its own keyword occurs.  The
matches of all rules are sorted by position and swept once: a match inside another one
is suppressed, and of two that overlap in part the one of higher priority stays.

Everything is DataFrame expressions within a row, so no text is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revbridge.llm.license_rules import signature_rules
from revbridge.llm.tables import read_table, text_or_empty

#: Phrases reported by position, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Every signature contains one of these.
GATE = [
    "license", "licence", "public domain", "rights reserved", "cc by", "cc0", "gpl", "wtfpl", "bsd", "creative commons",
    " mit 0 ", " mit no attribution ", " released under ", " distributed under ", " available under ", " published under ",
    "hereby granted", "redistribution and use in source", "any express or implied warranty", "free and unencumbered",
]


def _word_count(spaced: Column) -> Column:
    """Words in text where each word has a space of its own on both sides."""
    return ((F.char_length(spaced) - F.char_length(F.replace(spaced, F.lit(" "), F.lit("")))) / 2).cast("long")


def _phrase(spaced: Column, n_words: Column, phrase: str) -> Column:
    """Places where the phrase's words stand consecutively: how many, the first and the last."""
    words = phrase.split()
    parts = F.split(spaced, " " + "  ".join(words) + " ", -1)
    return F.when(
        F.size(parts) > 1,
        F.struct(
            (F.size(parts) - 1).cast("long").alias("n"),
            _word_count(F.element_at(parts, 1)).alias("first"),
            (n_words - _word_count(F.element_at(parts, -1)) - len(words)).alias("last"),
        ),
    )


def _matches(words: Column) -> Column:
    """All matches of the rules whose keyword occurs, with their character intervals."""
    rules = F.array(
        *(
            F.struct(*(F.lit(value).alias(name) for name, value in rule._asdict().items()))
            for rule in signature_rules()
        )
    )

    def placed(rule: Column) -> Column:
        found = F.regexp_extract_all(words, rule["pattern"], F.lit(0))
        gaps = F.split(words, rule["pattern"], -1)
        pairs = F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("match"))
        starts = F.aggregate(
            pairs,
            F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,back:int>>)").alias("spans")),
            lambda acc, p: F.struct(
                (acc["at"] + F.char_length(p["gap"]) + F.char_length(p["match"])).alias("at"),
                F.concat(
                    acc["spans"],
                    F.array(
                        F.struct(
                            (acc["at"] + F.char_length(p["gap"])).alias("start"),
                            (-(acc["at"] + F.char_length(p["gap"]) + F.char_length(p["match"]))).alias("back"),
                        )
                    ),
                ).alias("spans"),
            ),
            lambda acc: acc["spans"],
        )
        return F.transform(
            starts,
            lambda s: F.struct(
                s["start"].alias("start"), s["back"].alias("back"), rule["priority"].alias("priority"),
                rule["label"].alias("label"), rule["confidence"].alias("confidence"),
            ),
        )

    tried = F.filter(rules, lambda rule: F.contains(words, rule["keyword"]) & F.contains(words, rule["statement"]))
    return F.array_sort(F.flatten(F.transform(tried, placed)))


def _surviving(matches: Column) -> Column:
    """Labels and the best confidence after suppression; one sweep over matches sorted by start, longest first."""
    kind = "struct<back:int,priority:int,label:string,confidence:double>"
    start = F.struct(
        F.lit(None).cast(kind).alias("open"),
        F.lit(0.0).alias("best"),
        F.expr("cast(array() as array<string>)").alias("labels"),
    )

    def closed(acc: Column) -> Column:
        return F.when(acc["open"].isNull(), acc["labels"]).otherwise(
            F.array_union(acc["labels"], F.array(acc["open"]["label"]))
        )

    def step(acc: Column, m: Column) -> Column:
        this = F.struct(*(m[c].alias(c) for c in ("back", "priority", "label", "confidence")))
        inside = acc["open"].isNotNull() & (m["back"] >= acc["open"]["back"])
        overlaps = acc["open"].isNotNull() & (m["start"] < -acc["open"]["back"])
        stays = inside | (overlaps & (acc["open"]["priority"] < m["priority"]))
        return F.struct(
            F.when(stays, acc["open"]).otherwise(this).alias("open"),
            F.when(stays, acc["best"]).otherwise(F.greatest(acc["best"], m["confidence"])).alias("best"),
            F.when(stays | overlaps, acc["labels"]).otherwise(closed(acc)).alias("labels"),
        )

    return F.aggregate(matches, start, step, lambda acc: F.struct(closed(acc).alias("labels"), acc["best"].alias("score")))


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence phrases and labels of every document.

    Words are runs of ASCII letters and digits and of any non-ASCII characters, after
    lower-casing.  Returns ``doc_id``, ``n_words``, ``n_base`` (places of the phrases),
    ``first_word`` and ``last_word`` (their smallest and largest start, NULL without any),
    ``base_labels`` and ``labels`` (comma-joined, sorted, distinct; empty without any) and
    ``score``, the confidence of the surest label.  NULL counts as the empty text;
    repeated rows give repeated results; an empty table gives no rows.
    """
    lowered = F.lower(text_or_empty(text_column))
    words = F.trim(F.regexp_replace(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    rows = docs.select(F.col(id_column).alias("doc_id"), F.concat(F.lit(" "), words, F.lit(" ")).alias("words"))
    n_words = F.when(F.col("words") == "  ", 0).otherwise(
        F.char_length("words") - F.char_length(F.replace(F.col("words"), F.lit(" "), F.lit(""))) - 1
    )
    rows = rows.withColumn("n_words", n_words.cast("long")).withColumn(
        "gated", reduce(Column.__or__, (F.contains("words", F.lit(word)) for word in GATE))
    )
    spaced = F.when(F.col("gated"), F.replace(F.col("words"), F.lit(" "), F.lit("  ")))
    rows = rows.withColumn("spaced", F.substring(spaced, F.lit(2), F.char_length(spaced) - 2))
    rows = rows.withColumn("found", F.when(F.col("gated"), _surviving(_matches(F.col("words")))))
    places = F.array(*(_phrase(F.col("spaced"), F.col("n_words"), phrase) for phrase in PHRASES))
    rows = rows.withColumn("places", places)
    base = F.array_compact(
        F.array(*(F.when(F.col("places")[i].isNotNull(), F.lit(label)) for i, label in enumerate(PHRASES.values())))
    )
    at = [F.col("places")[i] for i in range(len(PHRASES))]
    empty = F.expr("cast(array() as array<string>)")
    labels = F.array_union(base, F.coalesce(F.col("found.labels"), empty))
    return rows.select(
        "doc_id",
        "n_words",
        reduce(Column.__add__, (F.coalesce(p["n"], F.lit(0).cast("long")) for p in at)).alias("n_base"),
        F.least(*(p["first"] for p in at)).alias("first_word"),
        F.greatest(*(p["last"] for p in at)).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.greatest(F.coalesce(F.col("found.score"), F.lit(0.0)), F.when(F.size(base) > 0, 0.5).otherwise(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence scan of all ``documents``."""
    return scan_licenses(read_table(spark, folder, "documents"))
