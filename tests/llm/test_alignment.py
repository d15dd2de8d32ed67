"""Token alignment against brute force over byte offsets."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import pytest
import sentencepiece
from tokenizers import Tokenizer

from revbridge.llm import alignment
from revbridge.llm.packing import read_vocabulary
from revbridge.llm.tables import stored
from tests.llm.rows import documents, story

TEXTS = {
    1: "The river runs past the old mill, isn't it?",
    2: "the river  runs\n\tpast 12345 mills",
    3: None,
    4: "",
    5: " ",
    6: "naïve café 日本語のテキスト 🙂🙂 \x00 end",
    7: "a▁b",  # the piece vocabulary's mark for a space can't be told from a space
    8: "<|endoftext|> <s> </s> <unk> <0x41>",
    9: "The river runs past the old mill, isn't it?",
    10: "zy" * 500 + " " * 40 + "x",
    11: " ".join(story(4, 3000)),
}


@pytest.fixture(scope="module")
def vocabularies():
    return read_vocabulary("byte_bpe_50k.tiktoken"), read_vocabulary("piece_bpe_32k.model")


def _byte_characters() -> dict[str, int]:
    """The printable character by which byte-level vocabularies write each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    if not text:
        return []
    folder = os.environ["TOKENIZER_DIR"]
    left = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    characters = _byte_characters()
    a = left.encode(" " + text, add_special_tokens=False).ids
    b = right.encode(text)
    a_bytes = [bytes(characters[c] for c in left.id_to_token(i)) for i in a]
    pieces = [right.id_to_piece(i) for i in b]
    b_bytes = [bytes([int(p[3:5], 16)]) if right.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces, strict=True)]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return []
    a_ends, b_ends = list(accumulate(map(len, a_bytes))), list(accumulate(map(len, b_bytes)))
    groups, start = [], 0
    for end in sorted(set(a_ends) & set(b_ends)):
        groups.append(([i for i, e in zip(a, a_ends, strict=True) if start < e <= end], [i for i, e in zip(b, b_ends, strict=True) if start < e <= end]))
        start = end
    return groups


def test_groups_and_corpus_counts_equal_brute_force(spark, vocabularies):
    groups = {i: _groups(text) for i, text in TEXTS.items()}
    links = {i: Counter((a, b) for left, right in g for a in left for b in right) for i, g in groups.items()}
    counts = Counter(pair for found in links.values() for pair in found)
    best = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    aligned = stored(alignment.align_documents(documents(spark, TEXTS).repartition(3), *vocabularies), "test")
    assert {r.doc_id: r.groups for r in aligned.collect()} == {
        i: ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g) for i, g in groups.items()
    }
    for r in alignment.with_pair_counts(aligned).collect():
        found = links[r.doc_id]
        assert (r.n_left, r.n_right) == tuple(sum(len(g[side]) for g in groups[r.doc_id]) for side in (0, 1))
        assert (r.n_groups, r.n_links) == (len(groups[r.doc_id]), sum(found.values()))
        assert r.n_best == sum(n for pair, n in found.items() if counts[pair] == best[pair[0]])
        assert r.count_sum == sum(n * counts[pair] for pair, n in found.items())
    assert groups[6] and groups[8] and not groups[7] and not groups[3]


def test_windows_are_aligned_alike_when_memory_is_short(vocabularies, monkeypatch):
    usual = [alignment.Aligner(*vocabularies).align(text) for text in TEXTS.values()]
    monkeypatch.setattr(alignment, "REMEMBERED", 3)
    monkeypatch.setattr(alignment, "AT_ONCE", 2)
    aligner = alignment.Aligner(*vocabularies)
    for text, one in zip(TEXTS.values(), usual, strict=True):
        other = aligner.align(text)
        assert other[:4] == one[:4]
        assert other.pairs.tolist() == one.pairs.tolist() and other.links.tolist() == one.links.tolist()


def test_words_learned_together_are_aligned_as_in_their_texts(vocabularies):
    texts = ["  two  ends \n", "a   b \n c\n d", "\u00a0x \u3000y\tz  ", "it's 12 34's ...  (x) \n\n  y", "no ▁ here", "zy" * 99 + " zy"]
    for text, found in zip(texts, alignment.Aligner(*vocabularies).align_all(texts), strict=True):
        groups = _groups(text)
        assert found.groups == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert (found.n_left, found.n_right) == tuple(sum(len(g[side]) for g in groups) for side in (0, 1))
        assert found.links.sum() == sum(len(a) * len(b) for a, b in groups)


def test_a_known_word_is_not_tokenised_again(vocabularies):
    class Watched:
        def __init__(self, tokenizer):
            self.tokenizer, self.seen = tokenizer, []

        def encode(self, text):
            self.seen.append(text)
            return self.tokenizer.encode(text)

    aligner = alignment.Aligner(*vocabularies)
    aligner.right = Watched(aligner.right)
    aligner.align("the river runs past the mill")
    aligner.align("past the mill the old river runs")
    assert sorted(" ".join(aligner.right.seen).split()) == ["mill", "old", "past", "river", "runs", "the"]


def test_digests_of_a_whole_table(spark, sf_small):
    rows = {r.doc_id: r for r in alignment.document_alignments(spark, sf_small).collect()}
    texts = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()
    assert len(rows) == len(texts)
    for doc_id, text in texts[:25]:
        spelled = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in _groups(text))
        assert rows[doc_id].groups_sha256 == (sha256(spelled.encode()).hexdigest() if spelled else "")


def test_empty_and_repeated_rows(spark, vocabularies):
    docs = documents(spark, [(None, "one two"), (1, "one two"), (1, "one two"), (2, None)])
    aligned = stored(alignment.align_documents(docs, *vocabularies), "test")
    assert sorted(r.count_sum for r in alignment.with_pair_counts(aligned).collect()) == [0, 6, 6, 6]
    none = stored(alignment.align_documents(docs.where("doc_id > 5"), *vocabularies), "test")
    assert alignment.with_pair_counts(none).count() == 0
