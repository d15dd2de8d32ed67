"""Small documents made up for the tests, with odd rows among them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, kept string, quality int, label string"
PROSE = "the river runs past the old mill and in the evening people walk along it to the bridge of stone "


def documents(spark: SparkSession, texts: dict[int | None, str | None] | list[tuple[int | None, str | None]]) -> DataFrame:
    """Documents with columns whose names the operators use themselves."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, "en", "s", None, "x", None, 1, "y") for i, t in pairs], SCHEMA)


def story(seed: int, n_words: int) -> list[str]:
    """Words that differ between seeds."""
    return [f"w{(seed * 7919 + i * i * 31 + i) % 100003}" for i in range(n_words)]
