"""Text quality by weak supervision.

Rules look at word, line and symbol statistics of a text and vote good or bad, or
abstain.  No rule decides alone: expectation-maximisation over the votes of the whole
corpus estimates how often each rule is right, and a document's posterior probability
of being good decides.  Everything runs as DataFrame expressions; the driver sees only
the number of documents per combination of votes, at most 3 to the number of rules.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revbridge.llm.tables import read_table, stored, text_or_empty

WINDOW = 8
GOOD, BAD, ABSTAIN = 1, -1, 0

#: Frequent function words of the languages expected in the corpus.
FUNCTION_WORDS = (
    "the of and to in that is for with this was are on be by from "
    "de la le les des et un une du en que est pour dans qui sur au pas avec "
    "der die und das ist von den mit zu ein eine nicht sich auf für im "
    "el los las del y una por con para su se no como más"
).split()


def _repeated_window_words(words: Column) -> Column:
    """Words covered by windows of ``WINDOW`` words that occur at least twice in the text."""
    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    return F.when(F.size(words) > WINDOW, hashes)


def _covered(hashes: Column) -> Column:
    ranked = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    pairs = F.arrays_zip(
        ranked.alias("own"),
        F.concat(F.array(F.lit(None).cast("struct<h:bigint,i:int>")), ranked).alias("before"),
        F.slice(ranked, 2, F.size(ranked)).alias("after"),
    )
    again = F.filter(pairs, lambda p: (p["own"]["h"] == p["before"]["h"]) | (p["own"]["h"] == p["after"]["h"]))
    starts = F.array_sort(F.transform(again, lambda p: p["own"]["i"]))
    first = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(
        starts,
        first,
        lambda acc, s: F.struct(
            (acc["words"] + s + WINDOW - F.greatest(s, acc["end"])).alias("words"), (s + WINDOW).alias("end")
        ),
        lambda acc: acc["words"].cast("long"),
    )


def with_text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add a struct ``quality`` with the statistics the rules read; other columns stay as they are."""
    text = text_or_empty(text_column)
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.withColumn("_words", words).withColumn("_lines", lines)
    hashed = split.withColumn("_windows", _repeated_window_words(F.col("_words")))
    windows, n_lines = F.col("_windows"), F.size("_lines")
    function_words = F.size(F.array_intersect(F.col("_words"), F.array(*map(F.lit, FUNCTION_WORDS))))
    statistics = F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        n_lines.cast("long").alias("n_lines"),
        (n_lines - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct(windows)) < F.size(windows), _covered(windows))
        .otherwise(F.lit(0).cast("long"))
        .alias("n_repeat_words"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]+")).cast("long").alias("n_symbol_runs"),
        F.regexp_count(text, F.lit(r"[A-Z]")).cast("long").alias("n_capitals"),
        F.size(F.array_distinct("_words")).cast("long").alias("n_distinct"),
        function_words.cast("long").alias("n_function_words"),
    )
    return hashed.withColumn("quality", statistics).drop("_words", "_lines", "_windows")


def _share(part: str, whole: str) -> Column:
    return F.col(f"quality.{part}") / F.greatest(F.col(f"quality.{whole}"), F.lit(1))


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, F.lit(BAD)).when(good, F.lit(GOOD)).otherwise(F.lit(ABSTAIN))


def rules() -> dict[str, Column]:
    """Every rule's vote on the struct ``quality``; a rule abstains where the lack of a fault proves nothing."""
    n_words, mean_length = F.col("quality.n_words"), _share("word_chars", "n_words")
    symbols, capitals = _share("n_symbols", "n_words"), _share("n_capitals", "word_chars")
    repeats, dup_lines = _share("n_repeat_words", "n_words"), _share("n_dup_lines", "n_lines")
    runs = _share("n_symbol_runs", "n_words")
    variety = F.col("quality.n_distinct") / F.sqrt(F.greatest(n_words, F.lit(1)))
    function_words = F.col("quality.n_function_words")
    nothing = F.lit(False)
    return {
        "length": _vote(n_words >= 50, n_words < 20),
        "word_length": _vote(mean_length.between(3, 7), ~mean_length.between(2, 12)),
        "symbols": _vote(symbols < 0.02, symbols > 0.3),
        "symbol_runs": _vote(nothing, runs > 0.2),
        "capitals": _vote(nothing, capitals > 0.3),
        "repeated_windows": _vote(nothing, repeats > 0.3),
        "repeated_lines": _vote(nothing, dup_lines > 0.3),
        "distinct_words": _vote(nothing, (n_words >= 20) & (variety < 2.5)),
        "function_words": _vote(function_words >= 4, (n_words >= 30) & (function_words < 2)),
    }


def _vote_code() -> Column:
    """All votes as one number in base 3."""
    code = F.lit(0)
    for vote in rules().values():
        code = code * 3 + vote + 1
    return code


def _votes(code: int, n_rules: int) -> list[int]:
    return [code // 3**i % 3 - 1 for i in reversed(range(n_rules))]


def fit_rules(vote_counts: dict[int, int], n_rules: int, rounds: int = 50) -> tuple[float, list[tuple[float, float]]]:
    """Expectation-maximisation over vote combinations.

    Returns the log-odds of a good document before any vote, and per rule what a good
    and a bad vote add.  Each rule starts as right in 8 of 10 votes, which fixes which
    of the two classes is the good one; pseudo-counts keep it there and keep rules
    without votes finite.
    """
    patterns = [(_votes(code, n_rules), n) for code, n in vote_counts.items()]
    prior, strength = 0.0, 10.0
    weights = [(math.log(4.0), -math.log(4.0))] * n_rules
    for _ in range(rounds):
        good_total = bad_total = 1.0
        seen = {(rule, vote): [strength * (0.8 if vote == GOOD else 0.2), strength * (0.2 if vote == GOOD else 0.8)]
                for rule in range(n_rules) for vote in (GOOD, BAD)}
        for votes, n in patterns:
            good = n * posterior(votes, prior, weights)
            good_total, bad_total = good_total + good, bad_total + n - good
            for rule, vote in enumerate(votes):
                if vote != ABSTAIN:
                    seen[rule, vote][0] += good
                    seen[rule, vote][1] += n - good
        prior = math.log(good_total / bad_total)
        weights = []
        for rule in range(n_rules):
            (good_good, bad_good), (good_bad, bad_bad) = seen[rule, GOOD], seen[rule, BAD]
            good_votes, bad_votes = good_good + good_bad, bad_good + bad_bad
            up = math.log((good_good / good_votes) / (bad_good / bad_votes))
            down = math.log((good_bad / good_votes) / (bad_bad / bad_votes))
            weights.append((max(up, 0.0), min(down, 0.0)))
    return prior, weights


def posterior(votes: list[int], prior: float, weights: list[tuple[float, float]]) -> float:
    """Probability that a document with these votes is good."""
    odds = prior + sum(w[0] if v == GOOD else w[1] for v, w in zip(votes, weights, strict=True) if v != ABSTAIN)
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))


def _posterior_column(prior: float, weights: list[tuple[float, float]]) -> Column:
    odds = F.lit(prior)
    for vote, (up, down) in zip(rules().values(), weights, strict=True):
        odds = odds + F.when(vote == GOOD, up).when(vote == BAD, down).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def _fitted(rated: DataFrame) -> Column:
    counts = rated.groupBy(_vote_code().alias("code")).count().collect()
    return _posterior_column(*fit_rules({r["code"]: r["count"] for r in counts}, len(rules())))


def _base_failed() -> Column:
    return (F.col("quality.n_words") < 20) | (F.col("quality.n_repeat_words") * 100 > F.col("quality.n_words") * 30)


def quality_verdicts(docs: DataFrame, threshold: float = 0.5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its statistics, ``base_failed``, ``score`` and ``kept``.

    A document is kept when it has at least 20 words, at most 30 % of them in repeated
    windows, and a posterior of at least ``threshold``.  NULL counts as a text without
    words and fails; repeated rows are judged alike; an empty table gives no rows.
    """
    narrow = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    rated = stored(with_text_statistics(narrow).select("doc_id", "quality"), "quality-statistics")
    score = _fitted(rated)
    return rated.select(
        "doc_id",
        *(f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        _base_failed().alias("base_failed"),
        (~_base_failed() & (score >= threshold)).alias("kept"),
        score.alias("score"),
    )


def keep_good_documents(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the documents that ``quality_verdicts`` rejects; columns as they are.

    The verdict is computed in each row, so no text is shuffled.  The row number keeps the
    optimizer from moving the filter below the statistics, which would compute each of
    them once for every rule that reads it.
    """
    rated = with_text_statistics(docs.select(F.struct("*").alias("document"), "text"))
    score = _fitted(rated)
    numbered = rated.withColumn("_row", F.monotonically_increasing_id())
    return numbered.where((F.col("_row") >= 0) & ~_base_failed() & (score >= threshold)).select("document.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdicts on all ``documents``."""
    return quality_verdicts(read_table(spark, folder, "documents"))
