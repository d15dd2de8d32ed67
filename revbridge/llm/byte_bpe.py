r"""Byte-level BPE encoding and decoding on whole batches of text.

The split pattern of the vocabulary is::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

No regular expression runs.  Every code point has a class, and every class is a
transition function of a small automaton.  Functions compose associatively, and there are
few different compositions, so a table of them turns the automaton into a scan: each step
doubles the stretch of text that a position accounts for, until what came earlier no
longer matters.  The states then tell where slices begin.

Slices are encoded once per distinct slice: pairs of tokens are merged in order of rank,
for all new slices at a time.  Offsets of slices and tokens are kept, so ids go back to
bytes by one gather.
"""

from __future__ import annotations

import heapq
import os
import sys
import unicodedata
from base64 import b64decode
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revbridge.llm.tables import map_batches, read_table
from revbridge.llm.words import slices, spread

LETTER, NUMBER, OTHER, SHORT, LONG, SPACE, BLANK, EDGE = range(8)
#: Characters with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

#: States after a character: a slice ended, a space that may lead the next slice, within a
#: run of letters, numbers or others, one or two letters of a contraction to come.
ENDED, LED, LETTERS, NUMBERS, OTHERS, ONE_MORE, TWO_MORE = range(7)
#: Next state by class and state.  An apostrophe in a run of others, or behind a space, is one of them.
TRANSITIONS = {
    LETTER: (LETTERS, LETTERS, LETTERS, LETTERS, LETTERS, ENDED, ONE_MORE),
    NUMBER: (NUMBERS,) * 7,
    OTHER: (OTHERS,) * 7,
    SHORT: (ONE_MORE, OTHERS, ONE_MORE, ONE_MORE, OTHERS, OTHERS, OTHERS),
    LONG: (TWO_MORE, OTHERS, TWO_MORE, TWO_MORE, OTHERS, OTHERS, OTHERS),
    SPACE: (LED,) * 7,
    BLANK: (ENDED,) * 7,
    EDGE: (ENDED,) * 7,
}
#: States in which a character of the class continues the slice.
CONTINUES = {
    LETTER: (LED, LETTERS, ONE_MORE, TWO_MORE),
    NUMBER: (LED, NUMBERS),
    OTHER: (LED, OTHERS),
    SHORT: (LED, OTHERS),
    LONG: (LED, OTHERS),
}
#: Slices of more bytes are merged one at a time, with a heap.
WIDE = 48
CACHED_SLICES = 500_000


def _compositions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table of compositions, the number of each class's function, and each function's value (255 unless constant)."""
    functions = list(dict.fromkeys(TRANSITIONS.values()))
    for f in functions:  # grows until no composition is new
        functions += dict.fromkeys(c for g in functions for c in (_then(f, g), _then(g, f)) if c not in functions)
    number = {f: i for i, f in enumerate(functions)}
    table = np.array([[number[_then(f, g)] for g in functions] for f in functions], np.uint8)
    constant = np.array([f[0] if len(set(f)) == 1 else 255 for f in functions], np.uint8)
    return table, np.array([number[TRANSITIONS[c]] for c in range(8)], np.uint8), constant


def _then(f: tuple[int, ...], g: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(g[state] for state in f)


def _character_classes() -> np.ndarray:
    """Class of every code point; letters newer than Python's Unicode tables count as others."""
    kinds = {"L": LETTER, "N": NUMBER}
    categories = (unicodedata.category(chr(i))[0] for i in range(sys.maxunicode + 1))
    classes = np.fromiter((kinds.get(c, OTHER) for c in categories), np.uint8, sys.maxunicode + 1)
    classes[WHITE_SPACE] = BLANK
    classes[0x20] = SPACE
    return classes


class SliceFinder:
    """Splits texts into the slices that are encoded one by one."""

    def __init__(self) -> None:
        self.classes = _character_classes()
        self.table, self.functions, self.constant = _compositions()
        self.continues = np.zeros((8, 256), bool)
        for kind, states in CONTINUES.items():
            self.continues[kind, list(states)] = True

    def _classify(self, points: np.ndarray, edges: np.ndarray) -> np.ndarray:
        kinds = self.classes[points]
        kinds[edges] = EDGE
        marks = np.flatnonzero(points == ord("'"))
        padded = np.append(points, [0, 0])
        after, second = padded[marks + 1], padded[marks + 2]
        kinds[marks[np.isin(after, [ord(c) for c in "stmd"])]] = SHORT
        pairs = [(after == ord(a)) & (second == ord(b)) for a, b in ("re", "ve", "ll")]
        kinds[marks[np.logical_or.reduce(pairs)]] = LONG
        return kinds

    def starts(self, points: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Whether a slice begins at each code point; ``edges`` are the marks between texts, the first one at 0."""
        kinds = self._classify(points, edges)
        reached, step = self.functions[kinds], 1
        while (self.constant[reached] == 255).any():
            reached[step:] = self.table[reached[:-step], reached[step:]]
            step *= 2
        before = np.concatenate(([ENDED], self.constant[reached][:-1]))
        begins = ~self.continues[kinds, before]
        blank = (kinds == SPACE) | (kinds == BLANK)
        follows = np.concatenate(([False], blank[:-1]))
        text_next = np.append(~blank[1:] & (kinds[1:] != EDGE), False)
        return np.where(blank, ~follows | text_next, begins)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All slices as binary values, and where each text's slices start (with the mark before them)."""
        joined = "\n" + "".join(text + "\n" for text in texts.to_pylist())
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        edges = np.concatenate(([0], np.cumsum(pc.utf8_length(texts).to_numpy() + 1, dtype=np.int64)))
        begins = np.flatnonzero(self.starts(points, edges))
        sizes = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
        offsets = np.concatenate(([0], np.cumsum(sizes)))[np.append(begins, len(points))].astype(np.int32)
        data = [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(joined.encode())]
        return pa.Array.from_buffers(pa.binary(), len(begins), data), np.searchsorted(begins, edges)


class ByteBpe:
    """Encodes and decodes texts by the ranks of a .tiktoken file."""

    def __init__(self, rank_file: bytes) -> None:
        pairs = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {b64decode(token): int(rank) for token, rank in pairs}
        self.finder, self.known = SliceFinder(), {}
        tokens = dict(sorted((rank, token) for token, rank in self.ranks.items()))
        sizes = np.zeros(max(tokens) + 1, np.int64)
        sizes[list(tokens)] = [len(token) for token in tokens.values()]
        self.sizes, self.first = sizes, np.cumsum(sizes) - sizes
        self.bytes = np.frombuffer(b"".join(tokens.values()), np.uint8)
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        halves = {
            (self.ranks[token[:cut]], self.ranks[token[cut:]]): rank
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in self.ranks and token[cut:] in self.ranks
        }
        keys = np.array([a << 32 | b for a, b in halves], np.int64)
        order = np.argsort(keys)
        self.halves, self.pair_keys = halves, keys[order]
        self.pair_ranks = np.array(list(halves.values()), np.int64)[order]

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        found = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        fits = (self.pair_keys[found] == keys) & (left >= 0) & (right >= 0)
        return np.where(fits, self.pair_ranks[found], NO_RANK)

    def merge_all(self, values: list[bytes]) -> list[list[int]]:
        """Ids of slices that are no token themselves; in every step each slice merges its best pair."""
        lengths = np.fromiter(map(len, values), np.int64, len(values))
        ids = np.full((len(values), int(lengths.max(initial=0)) + 1), -1, np.int64)
        ids[np.arange(ids.shape[1]) < lengths[:, None]] = self.single[np.frombuffer(b"".join(values), np.uint8)]
        ranks, active = self._pair_ranks(ids[:, :-1], ids[:, 1:]), np.arange(len(values))
        done: list[list[int]] = [[]] * len(values)
        columns = np.arange(ids.shape[1])
        while len(active):
            best = ranks.argmin(axis=1)
            rank = ranks[np.arange(len(active)), best]
            going = rank < NO_RANK
            for row in np.flatnonzero(~going):
                done[active[row]] = ids[row, : lengths[active[row]]].tolist()
            ids, ranks, active, best, rank = ids[going], ranks[going], active[going], best[going], rank[going]
            if not len(active):
                break
            rows = np.arange(len(active))
            ids = np.where(columns > best[:, None], np.pad(ids[:, 1:], ((0, 0), (0, 1)), constant_values=-1), ids)
            ranks = np.where(columns[:-1] > best[:, None], np.pad(ranks[:, 1:], ((0, 0), (0, 1)), constant_values=NO_RANK), ranks)
            ids[rows, best] = rank
            ranks[rows, best] = self._pair_ranks(rank, ids[rows, best + 1])
            left = np.maximum(best - 1, 0)
            ranks[rows, left] = np.where(best > 0, self._pair_ranks(ids[rows, left], rank), ranks[rows, left])
            lengths[active] -= 1
        return done

    def merge_long(self, value: bytes) -> list[int]:
        """The same for one long slice, in time that grows little faster than its length."""
        ids = self.single[np.frombuffer(value, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(self.halves[pair], i, *pair) for i, pair in enumerate(zip(ids, ids[1:], strict=False)) if pair in self.halves]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for at in (before[i], i):
                if at >= 0 and after[at] < len(ids) and (pair := (ids[at], ids[after[at]])) in self.halves:
                    heapq.heappush(heap, (self.halves[pair], at, *pair))
        return [i for i in ids if i >= 0]

    def _slice_ids(self, values: list[bytes]) -> list[list[int]]:
        new = [v for v in values if v not in self.known]
        if len(self.known) + len(new) > CACHED_SLICES:
            self.known.clear()
            new = values
        whole = {v: [self.ranks[v]] for v in new if v in self.ranks}
        rest = sorted((v for v in new if v not in whole and len(v) <= WIDE), key=len)
        self.known.update(whole)
        for start in range(0, len(rest), 1 << 14):  # slices of like length, so little is padded
            part = rest[start : start + (1 << 14)]
            self.known.update(zip(part, self.merge_all(part), strict=True))
        return [self.known[v] if v in self.known else self.merge_long(v) for v in values]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where each text's ids start."""
        found, marks = self.finder.split(texts)
        encoded = found.dictionary_encode()
        ids = self._slice_ids(encoded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum()))
        codes = np.delete(encoded.indices.to_numpy(), marks)
        tokens, ends = spread(flat, np.cumsum(sizes) - sizes, sizes, codes)
        return tokens, ends[marks - np.arange(len(marks))]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids, and where each id's bytes start."""
        return spread(self.bytes, self.first, self.sizes, ids)


NO_RANK = np.int64(1) << 40


def _round_trips(rank_file: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(rank_file)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, starts = bpe.encode(part["text"])
                data, places = bpe.decode(ids)
                raw, text = ids.astype("<u4").data.cast("B"), data.data
                spans = list(zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True))
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"],
                        pa.array(np.diff(starts)),
                        pa.array([sha256(raw[4 * a : 4 * b]).hexdigest() for a, b in spans]),
                        pa.array([sha256(text[places[a] : places[b]]).hexdigest() for a, b in spans]),
                    ],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return run


def encode_documents(docs: DataFrame, rank_file: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text and decode its ids again.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned
    32-bit integers) and ``decoded_sha256`` (of the decoded bytes).  NULL counts as the
    empty text, which has no tokens; repeated rows give repeated results.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return texts.transform(map_batches, _round_trips(rank_file), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Round trip of all ``documents`` through the multilingual byte-level vocabulary."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return encode_documents(read_table(spark, folder, "documents"), file.read())
