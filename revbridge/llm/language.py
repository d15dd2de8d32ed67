"""Language identification with unigram pieces, summed over all segmentations.

The pieces are those of a public vocabulary and stay fixed; each language has its own
probabilities for them.  A word's probability in a language is the sum over all ways to
cut it into pieces, found by a forward pass over the word's characters.  The same pass
backwards gives expected piece counts, from which the probabilities are fitted.

All work is done once per distinct word of a batch, on arrays of words of one length.
Very long words, such as texts without white space, are passed over letter by letter.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revbridge.llm.tables import in_fold, map_batches, read_table
from revbridge.llm.words import mixed, row_sums, slices, split_words

#: Documents of each language that the model is fitted on, about; all documents are scored.
DOCUMENTS_PER_LANGUAGE = 1000
ROUNDS = 3
#: Longest words that are handled together with others of their length; probabilities of longer ones could vanish.
WORD_CHARS = 24
#: Words fitted at once; they bound the memory for their pieces.
FITTED = 1 << 15
UNDETERMINED = "und"
#: Probability of a single character that is no piece.
UNSEEN = 1e-7
#: Probability of a letter that was never learned in a text of no language, as in an alphabet of usual size.
FOREIGN = 1 / 50
#: What a letter in no language's order costs (natural logarithm), so that names and codes within a text do no harm.
ALLOWANCE = 0.4


class Pieces(NamedTuple):
    """Sorted hashes of the pieces, and the length of the longest."""

    hashes: np.ndarray
    longest: int


class Model(NamedTuple):
    """``chances[i]`` are the piece's probabilities by language for the piece hash ``pieces.hashes[i]``; the last row is for no piece.

    ``letters[c]`` is the log-probability of the letter with code point ``c`` in a text of no language.
    """

    languages: list[str]
    pieces: Pieces
    chances: np.ndarray
    letters: np.ndarray


def piece_hashes(words: np.ndarray) -> np.ndarray:
    """Hash of every whole row of a matrix of code points."""
    out = np.zeros(len(words), np.uint64)
    for column in words.T:
        out = mixed(out + column + np.uint64(1))
    return out


def load_pieces(model_file: str) -> Pieces:
    """All letter-only pieces of the vocabulary, in lower case."""
    from sentencepiece import SentencePieceProcessor

    vocabulary = SentencePieceProcessor(model_file=model_file)
    texts = {vocabulary.id_to_piece(i).strip("▁").lower() for i in range(vocabulary.get_piece_size())}
    kept = [text for text in texts if text.isalpha()]
    return Pieces(np.sort(np.concatenate([piece_hashes(matrix) for _, matrix in by_length(kept)])), max(map(len, kept)))


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Groups of words with one length: their places in the list and their code points."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]):
        at = np.flatnonzero(lengths == length)
        yield at, points[starts[at][:, None] + np.arange(length)].astype(np.uint64)


def _piece_rows(pieces: Pieces, words: np.ndarray, starts: int | None = None) -> dict[tuple[int, int], np.ndarray]:
    """For every span of the words, the row of its piece; spans that are a piece in no word are left out.

    ``starts`` limits the spans to those that begin at one of the first so many letters.
    """
    rows, length, known_pieces = {}, words.shape[1], pieces.hashes
    for start in range(length if starts is None else starts):
        hashes = np.zeros(len(words), np.uint64)
        for end in range(start + 1, min(length, start + pieces.longest) + 1):
            hashes = mixed(hashes + words[:, end - 1] + np.uint64(1))
            found = np.minimum(np.searchsorted(known_pieces, hashes), len(known_pieces) - 1)
            known = known_pieces[found] == hashes
            if end == start + 1 or known.any():
                rows[start, end] = np.where(known, found, len(known_pieces) + (end > start + 1))
    return rows


def _forward(chances: np.ndarray, rows: dict[tuple[int, int], np.ndarray], length: int, longest: int) -> list[np.ndarray]:
    """Probability of each word's first characters, over all segmentations; one array per position."""
    sums = [np.ones((len(rows[0, 1]), chances.shape[1]))]
    for end in range(1, length + 1):
        total = 0
        for start in range(max(0, end - longest), end):
            if (start, end) in rows:
                total = total + sums[start] * chances[rows[start, end]]
        sums.append(total)
    return sums


def _ending_pieces(pieces: Pieces, word: np.ndarray) -> np.ndarray:
    """Rows of the pieces of 1, 2, ... letters that end at each letter of one word."""
    padded = np.concatenate((word, np.zeros(pieces.longest - 1, np.uint64)))
    found = _piece_rows(pieces, np.lib.stride_tricks.sliding_window_view(padded, pieces.longest), starts=1)
    out = np.full((len(word), pieces.longest), len(pieces.hashes) + 1, np.int32)
    for (_, size), rows in found.items():
        out[size - 1 :, size - 1] = rows[: max(0, len(word) - size + 1)]
    return out


def _growth(chances: np.ndarray, ending: np.ndarray) -> np.ndarray:
    """By what factor each letter of one word changes the probability of the letters so far; no length makes it vanish."""
    factors = np.empty((len(ending), chances.shape[1]))
    # Probabilities of the beginnings that lack 0, 1, ... letters, relative to the whole so far.
    shorter = np.zeros((ending.shape[1], chances.shape[1]))
    shorter[0] = 1
    for at, rows in enumerate(ending):
        factors[at] = (shorter * chances[rows]).sum(axis=0)
        shorter[1:] = shorter[:-1] / factors[at]
    return factors


def _add_expected(expected: np.ndarray, chances: np.ndarray, ending: np.ndarray, seen: np.ndarray) -> None:
    """Add the expected piece counts of one word that was ``seen`` so often in each language."""
    factors = _growth(chances, ending)
    cuts = np.zeros((len(ending) + 1, len(seen)))
    cuts[-1] = seen
    for end in range(len(ending), 0, -1):
        first = max(0, end - ending.shape[1])
        rows = ending[end - 1, : end - first]
        through = cuts[end] * chances[rows] / np.cumprod(factors[first:end][::-1], axis=0)
        cuts[first:end] += through[::-1]
        np.add.at(expected, rows, through)


def word_scores(model: Model, words: list[str]) -> np.ndarray:
    """Log-probability of each word in each language."""
    out = np.zeros((len(words), len(model.languages)))
    for at, matrix in by_length(words):
        length = matrix.shape[1]
        if length <= WORD_CHARS:
            rows = _piece_rows(model.pieces, matrix)
            out[at] = np.log(_forward(model.chances, rows, length, model.pieces.longest)[-1])
        else:
            for place, word in zip(at, matrix, strict=True):
                out[place] = np.log(_growth(model.chances, _ending_pieces(model.pieces, word))).sum(axis=0)
    return out


def letter_frequencies(words: list[str], counts: np.ndarray) -> np.ndarray:
    """Log-probability of every code point by its share of the words' letters, less ``ALLOWANCE``."""
    seen = np.zeros(sys.maxunicode + 1)
    for at, matrix in by_length(words):
        for column in matrix.T:
            np.add.at(seen, column.astype(np.int64), counts[at])
    return np.log(np.where(seen > 0, seen / max(1, seen.sum()), FOREIGN)).astype(np.float32) - np.float32(ALLOWANCE)


def background_scores(model: Model, words: list[str]) -> np.ndarray:
    """Log-probability of each word as letters drawn one by one."""
    out = np.zeros(len(words))
    for at, matrix in by_length(words):
        out[at] = model.letters[matrix.astype(np.int64)].sum(axis=1)
    return out


def _with_fallbacks(counts: np.ndarray) -> np.ndarray:
    """Smoothed probabilities with two more rows: an unseen character, and a span that is no piece."""
    smooth = counts + 0.01
    chances = smooth / smooth.sum(axis=0)
    extra = np.array([[UNSEEN], [0.0]]) * np.ones(chances.shape[1])
    return np.concatenate([chances, extra])


def fit(pieces: Pieces, languages: list[str], words: list[str], counts: np.ndarray) -> Model:
    """Expectation-maximisation from word counts by language (words x languages)."""
    chances = _with_fallbacks(np.ones((len(pieces.hashes), len(languages))))
    groups = [
        (counts[at[low : low + FITTED]], matrix[low : low + FITTED])
        for at, matrix in by_length(words)
        for low in range(0, len(at), FITTED)
    ]
    for _ in range(ROUNDS):
        expected = np.zeros_like(chances)
        for seen, matrix in groups:
            if matrix.shape[1] > WORD_CHARS:
                for times, word in zip(seen, matrix, strict=True):
                    _add_expected(expected, chances, _ending_pieces(pieces, word), times)
                continue
            length, rows = matrix.shape[1], _piece_rows(pieces, matrix)
            before = _forward(chances, rows, length, pieces.longest)
            after = [None] * length + [seen / before[-1]]
            for start in reversed(range(length)):
                total = 0
                for end in range(start + 1, min(length, start + pieces.longest) + 1):
                    if (start, end) in rows:
                        through = chances[rows[start, end]] * after[end]
                        for column in range(len(languages)):
                            expected[:, column] += np.bincount(
                                rows[start, end], before[start][:, column] * through[:, column], len(expected)
                            )
                        total = total + through
                after[start] = total
        chances = _with_fallbacks(expected[: len(pieces.hashes)])
    return Model(languages, pieces, chances, letter_frequencies(words, counts.sum(axis=1)))


def train_model(labelled: DataFrame, pieces: Pieces) -> Model:
    """Fit a model on ``doc_id, text, lang``; rows without text or language are passed over.

    At most about ``DOCUMENTS_PER_LANGUAGE`` documents of each language are used, drawn
    by a hash of their id, so the words that reach the driver are bounded.
    """
    usable = labelled.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([], pieces, np.zeros((len(pieces.hashes) + 2, 0)), np.zeros(0))
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, DOCUMENTS_PER_LANGUAGE / sizes[lang]))))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_003)) / 1_000_003 < share[F.col("lang")]
    words = F.explode(F.split(F.lower("text"), r"\P{L}+"))
    table = usable.where(drawn).select("lang", words.alias("word")).where("word != ''").groupBy("lang", "word").count().toArrow()
    encoded = table["word"].combine_chunks().dictionary_encode()
    counts = np.zeros((len(encoded.dictionary), len(languages)))
    column = pc.index_in(table["lang"], pa.array(languages)).to_numpy()
    np.add.at(counts, (encoded.indices.to_numpy(), column), table["count"].to_numpy())
    return fit(pieces, languages, encoded.dictionary.to_pylist(), counts)


def _predictions(model: Model, text_column: str, added: tuple[str, str], background: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_column):
                codes, starts, vocabulary = split_words(pc.utf8_lower(part[text_column].fill_null("")))
                letters = pc.replace_substring_regex(vocabulary, r"\PL+", "").dictionary_encode()
                words = letters.dictionary.to_pylist()
                scores = word_scores(model, words)[letters.indices.to_numpy()]
                lettered = (pc.binary_length(letters.dictionary).to_numpy() > 0)[letters.indices.to_numpy()]
                total = np.stack([row_sums(column[codes], starts) for column in scores.T], axis=1)
                known = row_sums(lettered[codes].astype(np.int64), starts) > 0
                odds = np.exp(total - total.max(axis=1, keepdims=True))
                best = odds.argmax(axis=1)
                names = np.where(known, np.array(model.languages, object)[best], UNDETERMINED)
                rivals = odds.sum(axis=1)
                if background:
                    noise = background_scores(model, words)[letters.indices.to_numpy()]
                    rivals += np.exp(np.minimum(row_sums(noise[codes], starts) - total.max(axis=1), 700))
                score = np.where(known, 1 / rivals, 0.0)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(names, pa.string()), pa.array(score)],
                    names=[*part.schema.names, *added],
                )

    return run


def with_language(
    docs: DataFrame,
    model: Model,
    text_column: str = "text",
    added: tuple[str, str] = ("lang_pred", "score"),
    background: bool = False,
) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language among the learned ones.

    ``added`` gives the two columns other names.  Only the text is looked at.  NULL and texts without a letter are ``und`` with score 0,
    as is every text when the model has learned no language.  With ``background``, letters in no
    language's order compete as well, so noise and languages that were not learned score near 0.
    """
    if not model.languages:
        return docs.select("*", F.lit(UNDETERMINED).alias(added[0]), F.lit(0.0).alias(added[1]))
    schema = StructType([*docs.schema.fields]).add(added[0], "string").add(added[1], "double")
    return docs.transform(map_batches, _predictions(model, text_column, added, background), schema)


def vocabulary_file(name: str = "piece_bpe_32k.model", folder: str | None = None) -> str:
    """Path of a vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def keep_identified(docs: DataFrame, min_score: float = 0.3) -> DataFrame:
    """``docs`` whose text is in one of the languages that ``lang`` names; columns as they are.

    Where no row names a language, none can be told from noise, and all texts with a letter stay.
    """
    labelled = docs.select("doc_id", "text", "lang")
    model = train_model(labelled, load_pieces(vocabulary_file()))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    language, score = (unused_name(docs, name) for name in ("language", "language_score"))
    rated = with_language(docs, model, added=(language, score), background=True)
    return rated.where((F.col(language) != UNDETERMINED) & (F.col(score) >= min_score)).select(*docs.columns)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, behind as many underscores as no column of ``df`` has."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all ``documents``, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold("doc_id", 4, 2)
    model = train_model(docs.where(~held_out).select("doc_id", "text", "lang"), load_pieces(vocabulary_file()))
    rated = with_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return rated.select("doc_id", "held_out", "lang_pred", "score")
