"""Alignment of the tokens of two tokenizers over the same texts.

Every text is tokenised in full by a byte-level BPE vocabulary (left) and a piece vocabulary
(right).  Where tokens of both end at the same byte, the text is cut; the tokens between two
cuts are a group, and every left token of a group is linked with every right one.

A single space between two other characters parts the tokens of both sides, whatever stands around
it.  So each word is tokenised and aligned once, many new ones at a time, and then looked up.

How often two tokens are linked is counted over all documents.  Counts come back to documents
in blocks: a block asks once for each pair of tokens in it, however many documents share it.
"""

from __future__ import annotations

import base64
import gc
import re
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revbridge.llm.packing import read_vocabulary
from revbridge.llm.tables import map_batches, read_table, stored
from revbridge.llm.words import slices

#: Splits a text before its parts are merged into tokens; it belongs to the rank file.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Spaces at which a text is cut into words: white space beside them would be joined with them into tokens.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
#: Characters of the words remembered by a task before it starts afresh, and new words aligned at once.
REMEMBERED = 1 << 21
AT_ONCE = 1 << 14
#: Links of a group that are listed one by one.
SHORT = 64
#: Bytes of text in a block of documents that look up their counts together (or one longer document).
BLOCK_BYTES = 4 << 20


class Words(NamedTuple):
    """Aligned words: groups as text, tokens on either side, linked pairs and how often each is linked, and pairs by word."""

    texts: list[str]
    n_left: np.ndarray
    n_right: np.ndarray
    n_pairs: np.ndarray
    pairs: np.ndarray
    links: np.ndarray


class Aligned(NamedTuple):
    """One text: its tokens, groups, and distinct linked pairs with their number of links."""

    n_left: int
    n_right: int
    n_groups: int
    groups: str
    pairs: np.ndarray
    links: np.ndarray


NOTHING = Aligned(0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int64))


class Aligner:
    """Aligns texts, and remembers their words; a pair of ids is written as ``left << 32 | right``."""

    def __init__(self, ranks: bytes, pieces: bytes) -> None:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.left = tiktoken.Encoding("left", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
        self.right = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.left_sizes = np.zeros(max(merges.values()) + 1, np.int64)
        self.left_sizes[list(merges.values())] = list(map(len, merges))
        names = [self.right.id_to_piece(i) for i in range(self.right.get_piece_size())]
        self.right_bytes = [
            bytes([int(name[1:-1], 16)]) if self.right.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)
        ]
        self.right_sizes = np.array(list(map(len, self.right_bytes)))
        self.by_word = not any("▁" in name.lstrip("▁") for name in names)  # else a piece may reach into the next word
        self.names = [f"{i}{mark}" for i in range(max(len(self.left_sizes), len(names))) for mark in ",|;"]
        self.name_sizes = np.array(list(map(len, self.names)))
        self._forget()

    def _forget(self) -> None:
        """Start afresh with word 0, which stands for all words that the right side can't spell out."""
        self.codes: dict[str, int] = {}
        self.characters = 0
        none = np.empty(0, np.int64)
        self.words = Words([""], *(np.zeros(1, np.int64) for _ in range(3)), none, none)
        self.first = np.zeros(1, np.int64)

    def align(self, text: str | None) -> Aligned:
        """Align a text with a space before it; one that either side can't spell out has no tokens."""
        return self.align_all([text])[0]

    def align_all(self, texts: list[str | None]) -> list[Aligned]:
        """Align each text as ``align`` does."""
        if self.characters > REMEMBERED:
            self._forget()
        cut = BETWEEN_WORDS.split if self.by_word else lambda text: [text]
        parts = [cut(text) if text else [] for text in texts]
        self._learn(set().union(*parts).difference(self.codes))
        return [self._looked_up(words) if words else NOTHING for words in parts]

    def _looked_up(self, parts: list[str]) -> Aligned:
        codes, words = np.fromiter(map(self.codes.__getitem__, parts), np.int64, len(parts)), self.words
        if not codes.all():
            return NOTHING
        groups = ";".join(map(words.texts.__getitem__, codes.tolist()))
        kinds, times = np.unique(codes, return_counts=True)
        sizes = words.n_pairs[kinds]
        at = _ranges(self.first[kinds], sizes)
        pairs, links = _merged(words.pairs[at], words.links[at] * np.repeat(times, sizes))
        return Aligned(int(words.n_left[codes].sum()), int(words.n_right[codes].sum()), groups.count("|"), groups, pairs, links)

    def _learn(self, new: set[str]) -> None:
        if not new:
            return
        joinable, learned = [], [self.words]
        for part in new:
            if not self.by_word or part[0].isspace() or part[-1].isspace():  # a text's ends; these would run together
                self._learn_joined([part], learned)
            else:
                joinable.append(part)
        for at in range(0, len(joinable), AT_ONCE):
            self._learn_joined(joinable[at : at + AT_ONCE], learned)
        self.words = Words(self.words.texts, *(np.concatenate(columns) for columns in list(zip(*learned, strict=True))[1:]))
        self.first = np.cumsum(self.words.n_pairs) - self.words.n_pairs
        self.characters += sum(map(len, new))

    def _learn_joined(self, parts: list[str], learned: list[Words]) -> None:
        text = " ".join(parts)
        right = self.right.encode(text)
        if (" " + text).encode() == b"".join(map(self.right_bytes.__getitem__, right)):  # the left side spells any bytes
            known = self.words.texts
            ends = np.cumsum([len(part.encode()) + 1 for part in parts])
            learned.append(self._align(np.array(self.left.encode_ordinary(" " + text)), np.array(right), ends))
            self.codes.update(zip(parts, range(len(known), len(known) + len(parts)), strict=True))
            known += learned[-1].texts
        elif len(parts) == 1:
            self.codes[parts[0]] = 0
        else:
            self._learn_joined(parts[: len(parts) // 2], learned)
            self._learn_joined(parts[len(parts) // 2 :], learned)

    def _align(self, left: np.ndarray, right: np.ndarray, word_ends: np.ndarray) -> Words:
        """Align the tokens of words that end at the given bytes."""
        left_ends, right_ends = np.cumsum(self.left_sizes[left]), np.cumsum(self.right_sizes[right])
        partner = np.searchsorted(right_ends, left_ends)
        left_last = right_ends[partner] == left_ends
        right_last = np.zeros(len(right), bool)
        right_last[partner[left_last]] = True
        left_stops, right_stops = np.flatnonzero(left_last) + 1, np.flatnonzero(right_last) + 1
        ours, theirs = np.diff(left_stops, prepend=0), np.diff(right_stops, prepend=0)
        last_groups = np.searchsorted(left_ends[left_last], word_ends)

        named = np.empty(len(left) + len(right), np.int64)
        named[np.arange(len(left)) + np.repeat(right_stops - theirs, ours)] = 3 * left + left_last
        named[np.arange(len(right)) + np.repeat(left_stops, theirs)] = 3 * right + 2 * right_last
        text = "".join(map(self.names.__getitem__, named.tolist()))
        stops = np.cumsum(self.name_sizes[named])[(left_stops + right_stops)[last_groups] - 1].tolist()
        texts = [text[start : stop - 1] for start, stop in zip([0, *stops], stops, strict=False)]

        sizes, long = ours * theirs, {}
        for group in np.flatnonzero(sizes > SHORT).tolist():  # long groups repeat few tokens many times
            a, n = np.unique(left[left_stops[group] - ours[group] : left_stops[group]], return_counts=True)
            b, m = np.unique(right[right_stops[group] - theirs[group] : right_stops[group]], return_counts=True)
            long[group] = np.add.outer(a << 32, b).ravel(), np.outer(n, m).ravel()
            sizes[group] = len(a) * len(b)
        ends = np.cumsum(sizes)
        inside, width = _ranges(np.zeros_like(sizes), sizes), np.repeat(theirs, sizes)
        pairs = left[np.repeat(left_stops - ours, sizes) + inside // width] << 32
        pairs |= right[np.repeat(right_stops - theirs, sizes) + inside % width]
        links = np.ones(len(pairs), np.int64)
        for group, (found, times) in long.items():
            pairs[ends[group] - len(found) : ends[group]], links[ends[group] - len(found) : ends[group]] = found, times
        by_word = (np.diff(stops[last_groups], prepend=0) for stops in (left_stops, right_stops, ends))
        return Words(texts, *by_word, pairs, links)


def _ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, as many as its size, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1]) + np.repeat(first - ends + sizes, sizes)


def _merged(pairs: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs in order, and the links of each."""
    order = np.argsort(pairs)
    pairs = pairs[order]
    first = np.flatnonzero(np.concatenate(([True], pairs[1:] != pairs[:-1])))
    return pairs[first], np.add.reduceat(links[order], first)


def _alignments(ranks: bytes, pieces: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, blocks = Aligner(ranks, pieces), count(TaskContext.get().partitionId() << 32)
        gc.disable()  # millions of small objects without cycles: searching them takes a tenth of the time
        try:
            for batch in batches:
                for part in slices(batch, "text", BLOCK_BYTES):
                    rows = aligner.align_all(part["text"].to_pylist())
                    ends = np.cumsum([0, *(len(row.pairs) for row in rows)]).astype(np.int32)
                    lists = [
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([getattr(row, name) for row in rows])))
                        for name in ("pairs", "links")
                    ]
                    numbers = [pa.array([getattr(row, name) for row in rows], pa.int64()) for name in ("n_left", "n_right", "n_groups")]
                    block = pa.array(np.full(len(rows), next(blocks)))
                    groups = pa.array([row.groups for row in rows], pa.string())
                    yield pa.RecordBatch.from_arrays(
                        [part["doc_id"], *numbers, groups, *lists, block],
                        names=["doc_id", "n_left", "n_right", "n_groups", "groups", "pairs", "links", "block"],
                    )
        finally:
            gc.enable()

    return run


def align_documents(
    docs: DataFrame, ranks: bytes, pieces: bytes, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Align the tokens of every whole text, with a space put before it.

    ``ranks`` is the content of a tiktoken rank file, ``pieces`` that of a sentencepiece model
    that puts a space before texts.  Returns per row ``doc_id``, ``n_left`` and ``n_right``
    (tokens), ``n_groups``, ``groups`` (ids in order, as ``1,2|7;3|8,9``), ``pairs`` (distinct
    linked pairs, ``left << 32 | right``), ``links`` (how often each is linked) and ``block``.
    Texts that are NULL or empty, or that either side can't spell out byte by byte, have no
    tokens.  Repeated rows give repeated results; an empty table gives none.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    schema = "doc_id long, n_left long, n_right long, n_groups long, groups string, pairs array<long>, links array<long>, block long"
    return map_batches(texts, _alignments(ranks, pieces), schema)


def _with_counts(rows: pa.Table, counts: pa.Table) -> pa.Table:
    """Links of each document that are its left token's commonest, and the counts summed over its links."""
    rows = rows.combine_chunks()
    order = np.argsort(counts["pair"].to_numpy())
    pairs, numbers, best = (counts[name].to_numpy()[order] for name in ("pair", "count", "best"))
    sizes = rows["pairs"].combine_chunks().value_lengths().to_numpy()
    own = rows["pairs"].combine_chunks().flatten().to_numpy()
    links = rows["links"].combine_chunks().flatten().to_numpy()
    at = np.searchsorted(pairs, own)
    ends = np.concatenate(([0], np.cumsum(sizes)))
    sums = [np.concatenate(([0], np.cumsum(x)))[ends] for x in (links, links * best[at], links * numbers[at])]
    found = [pa.array(np.diff(x)) for x in sums]
    kept = rows.drop_columns(["pairs", "links", "block"])
    for name, column in zip(("n_links", "n_best", "count_sum"), found, strict=True):
        kept = kept.append_column(name, column)
    return kept


def with_pair_counts(aligned: DataFrame) -> DataFrame:
    """Replace a stored alignment's pairs by their figures over all its documents.

    A pair's count is the number of rows that hold it linked.  Adds ``n_links``, ``n_best``
    (links whose pair has the highest count of its left token, ties included) and
    ``count_sum`` (counts summed over links).
    """
    asked = stored(
        aligned.select("block", F.explode("pairs").alias("pair")).groupBy("pair", "block").agg(F.count(F.lit(1)).alias("n")),
        "alignment-pairs",
    )
    token = F.shiftright("pair", 32).alias("token")
    totals = asked.groupBy("pair").agg(F.sum("n").alias("count"))
    highest = totals.groupBy(token).agg(F.max("count").alias("highest"))
    rated = totals.select("*", token).join(highest, "token").select("pair", "count", (F.col("count") == F.col("highest")).cast("long").alias("best"))
    answers = asked.select("pair", "block").join(rated, "pair")
    kept = [field for field in aligned.schema.fields if field.name not in ("pairs", "links", "block")]
    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in kept)
    return (
        aligned.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(_with_counts, f"{schema}, n_links long, n_best long, count_sum long")
    )


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of all ``documents`` between the byte-level and the piece vocabulary, groups as a digest."""
    ranks, pieces = read_vocabulary("byte_bpe_50k.tiktoken"), read_vocabulary("piece_bpe_32k.model")
    aligned = align_documents(read_table(spark, folder, "documents"), ranks, pieces)
    digest = F.when(F.col("n_left") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    short = stored(
        aligned.select("doc_id", F.col("n_left").alias("n_a"), F.col("n_right").alias("n_b"), "n_groups", digest, "pairs", "links", "block"),
        "alignments",
    )
    return with_pair_counts(short).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
