"""Packing of tokenised documents into training sequences by minimum bin slack.

Documents are tokenised and cut into pieces of at most one sequence length.  Only the
number of pieces of each length decides how sequences are filled, and there are at most
``capacity`` lengths.  For one sequence at a time, a subset-sum over the available
lengths, held as bits of one integer, finds the fullest combination.  It is taken as
often as the pieces last, so the plan has about as many steps as there are lengths,
whatever the number of documents.

Pieces get their places without a global sort: each task numbers its own pieces of each
length, the tasks' counts give every task its first number, and the plan says which
sequence and offset a number belongs to.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from itertools import batched
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revbridge.llm.tables import map_batches, read_table, stored
from revbridge.llm.words import slices, split_words, spread

CAPACITY = 2048
SEPARATOR = 0
#: Words whose ids a task keeps for its next batches, and words encoded at once; both bound a task's memory.
CACHED_WORDS, ENCODED_WORDS = 400_000, 10_000


class WordTokenizer:
    """Token ids of texts from a tokenizer that ignores case, splits at white space and sets marks apart from letters.

    Each distinct word is encoded once, without the comma or full stop behind it; ids
    are kept for later batches, and beyond a limit only those of the current one.
    """

    def __init__(self, vocabulary: bytes) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.marks = {mark: self._ids([mark])[0] for mark in ",."}
        self.known: dict[str, bytes] = {}

    def _ids(self, words: list[str]) -> list[bytes]:
        """Ids of each word as unsigned 32-bit integers, which take far less memory than lists."""
        encoded = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in encoded]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where each text's ids start."""
        codes, starts, vocabulary = split_words(pc.ascii_lower(texts))
        words = vocabulary.to_pylist()
        stems = [w[:-1] if w[-1] in self.marks and w[-2:-1].isalpha() else w for w in words]
        new = list({stem for stem in stems if stem not in self.known})
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known = {stem: self.known[stem] for stem in stems if stem in self.known}
        for part in batched(new, ENCODED_WORDS):
            self.known.update(zip(part, self._ids(list(part)), strict=True))
        ids = [
            self.known[stem] if len(stem) == len(word) else self.known[stem] + self.marks[word[-1]]
            for stem, word in zip(stems, words, strict=True)
        ]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.uint32)
        tokens, ends = spread(flat, np.cumsum(sizes) - sizes, sizes, codes)
        return tokens, ends[starts]


def _pieces(vocabulary: bytes, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer, task = WordTokenizer(vocabulary), TaskContext.get().partitionId()
        numbered = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                tokens, starts = tokenizer.encode(part["text"])
                rows, firsts, lengths, sums = [], [], [], []
                for row in range(len(part)):
                    ids = np.append(tokens[starts[row] : starts[row + 1]], np.uint32(SEPARATOR)).astype("<u4")
                    for start in range(0, len(ids), capacity):
                        piece = ids[start : start + capacity]
                        rows.append(row)
                        firsts.append(start)
                        lengths.append(len(piece))
                        sums.append(crc32(piece.tobytes()))
                length, first = np.array(lengths), np.array(firsts)
                order = np.argsort(length, kind="stable")
                ranked = length[order]
                place = np.empty(len(length), np.int64)
                place[order] = np.arange(len(length)) - np.searchsorted(ranked, ranked) + numbered[ranked]
                numbered += np.bincount(length, minlength=capacity + 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"].take(pa.array(rows)),
                        pa.array((first // capacity).astype(np.int32)),
                        pa.array(first),
                        pa.array(length),
                        pa.array(sums, pa.int64()),
                        pa.array(np.full(len(rows), task, np.int32)),
                        pa.array(place),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "place"],
                )

    return run


def fullest_combination(available: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each available length fill one sequence as far as possible.

    Bit ``n`` of ``reached[i]`` says that the first ``i`` lengths can add up to ``n``.
    Lengths are tried from the longest, and long ones are preferred in the result.
    """
    lengths = sorted(available)
    reached, full = [1], (1 << capacity + 1) - 1
    for length in lengths:
        bits, left, step = reached[-1], min(available[length], capacity // length), 1
        while left:  # binary splitting: sums of these steps give every count up to the limit
            step = min(step, left)
            bits |= bits << step * length & full
            left, step = left - step, step * 2
        reached.append(bits)
    rest, taken = reached[-1].bit_length() - 1, {}
    for i in range(len(lengths), 0, -1):
        length = lengths[i - 1]
        for count in range(min(available[length], rest // length), -1, -1):
            if reached[i - 1] >> rest - count * length & 1:
                break
        if count:
            taken[length] = count
            rest -= count * length
    return taken


def packing_plan(available: dict[int, int], capacity: int) -> np.ndarray:
    """Rows (length, first number, first sequence, pieces per sequence, offset of the first), by length and number.

    Pieces of a length that are numbered from ``first number`` on fill sequences from
    ``first sequence`` on, ``pieces per sequence`` in each.
    """
    available = {length: n for length, n in available.items() if n}
    used, sequence, plan = dict.fromkeys(available, 0), 0, []
    while available:
        taken = fullest_combination(available, capacity)
        repeats = min(available[length] // count for length, count in taken.items())
        offset = 0
        for length, count in taken.items():
            plan.append((length, used[length], sequence, count, offset))
            offset += length * count
            used[length] += count * repeats
            available[length] -= count * repeats
            if not available[length]:
                del available[length]
        sequence += repeats
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def _placed(plan: np.ndarray):
    keys = plan[:, 0] << 48 | plan[:, 1] if len(plan) else np.empty(0, np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch["length"].to_numpy(), batch["number"].to_numpy()
            _, first, sequence, count, offset = plan[np.searchsorted(keys, length << 48 | number, side="right") - 1].T
            since = number - first
            columns = [batch[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sequence + since // count), pa.array(offset + since % count * length)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    return run


def pack_documents(
    docs: DataFrame, vocabulary: bytes, capacity: int = CAPACITY, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as the method finds.

    ``vocabulary`` is the content of a tokenizers JSON file whose pre-tokenizer splits at
    white space.  Every document ends with the id 0; only longer ones are cut.  Returns per
    piece ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``.  NULL counts as the empty text, which is one separator; repeated rows are
    packed once each; an empty table gives no pieces.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    pieces = stored(
        texts.transform(
            map_batches,
            _pieces(vocabulary, capacity),
            "doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long",
        ),
        "packing-pieces",
    )
    counts = stored(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "packing-counts")
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = packing_plan(totals, capacity)
    numbered = pieces.join(firsts, ["length", "task"]).withColumn("number", F.col("first") + F.col("place"))
    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "number").transform(
        map_batches,
        _placed(plan), "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file of ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), read_vocabulary("word_bpe_49k.json"))
