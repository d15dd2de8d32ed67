"""Byte-level BPE against its public implementation, and packing against its rules."""

from __future__ import annotations

import base64
import os
from collections import defaultdict

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from revbridge.llm.byte_bpe import ByteBpe, encode_documents
from revbridge.llm.packing import fullest_combination, pack_documents, packing_plan, read_vocabulary
from tests.llm.rows import documents, story

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _rank_file() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def both():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, _rank_file().splitlines())}
    return ByteBpe(_rank_file()), tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


PARTS = st.sampled_from(["'", "s", "re", "ll", "v", "e", " ", "\n", " ", "1", "é", "!", "日本", "🙂", "D", "́"])


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(PARTS, max_size=25).map("".join), min_size=1, max_size=20))
def test_ids_and_decoded_bytes(both, texts):
    ours, theirs = both
    ids, starts = ours.encode(pa.array(texts))
    for i, text in enumerate(texts):
        own = ids[starts[i] : starts[i + 1]]
        assert own.tolist() == theirs.encode_ordinary(text)
        assert ours.decode(own)[0].tobytes() == text.encode()


def test_long_runs(both):
    ours, theirs = both
    for text in ("a" * 3000, " " * 500, "ab" * 900 + "'s", "!?" * 700, "\n\n x" * 200):
        assert ours.encode(pa.array([text]))[0].tolist() == theirs.encode_ordinary(text)


def test_encoding_odd_rows(spark):
    got = encode_documents(documents(spark, [(1, None), (2, ""), (None, "a b"), (3, "a b"), (3, "a b")]), _rank_file()).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in got) == [(0, 2), (1, 0), (2, 0), (3, 2), (3, 2)]
    assert encode_documents(documents(spark, {1: "a"}).where("doc_id > 1"), _rank_file()).count() == 0


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 6), min_size=1, max_size=8))
def test_fullest_combination_is_feasible_and_fullest(available):
    taken = fullest_combination(available, 40)
    sums = {0}
    for length, n in available.items():
        sums = {s + length * k for s in sums for k in range(n + 1) if s + length * k <= 40}
    assert sum(length * n for length, n in taken.items()) == max(sums)
    assert all(n <= available[length] for length, n in taken.items())


def test_plan_uses_every_piece_once():
    plan = packing_plan({64: 1000, 40: 10, 24: 7, 3: 100, 1: 2}, 64)
    assert {int(row[0]) for row in plan} == {64, 40, 24, 3, 1}
    assert packing_plan({}, 64).shape == (0, 5)


def test_packed_pieces_fill_sequences_without_gaps(spark):
    texts = [(i, " ".join(story(i, i * 3))) for i in range(40)] + [(90, None), (91, ""), (91, ""), (None, "x")]
    vocabulary = read_vocabulary("word_bpe_49k.json")
    pieces = pack_documents(documents(spark, texts).repartition(3), vocabulary, capacity=128).collect()
    sequences, total = defaultdict(list), 0
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        total += p.length
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 128
    assert len(sequences) <= -(-total // 128) + 1
    assert sum(p.doc_id in (90, 91) and p.length == 1 for p in pieces) == 3
    assert pack_documents(documents(spark, {1: "a"}).where("doc_id > 1"), vocabulary).count() == 0
