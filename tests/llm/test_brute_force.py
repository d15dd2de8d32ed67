"""Counts and token ids against plain Python, on random small texts made up for the tests."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
from tokenizers import Tokenizer

from revbridge.llm.licenses import scan_licenses
from revbridge.llm.packing import pack_documents, read_vocabulary
from revbridge.llm.quality import quality_verdicts
from tests.llm.rows import documents

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def _texts(parts: list[str], joints: list[str], longest: int) -> dict[int, str | None]:
    rng = random.Random(4)
    texts = {i: "".join(rng.choice(parts) + rng.choice(joints) for _ in range(rng.randrange(longest))) for i in range(150)}
    return {**texts, 900: None, 901: "", 902: " \n\t"}


def test_license_places_equal_a_plain_search(spark):
    parts = ["GNU", "general", "Public", "LICENSE", "apache", "License", "cc", "BY", "mit", "é", "gnu general public license", "x"]
    texts = _texts(parts, [" ", "-", "\n", ", ", "_", ""], 40)
    got = {r.doc_id: r for r in scan_licenses(documents(spark, texts)).collect()}
    for i, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        places = [k for k, _ in found]
        expected = (len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in found})))
        assert (got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word, got[i].base_labels) == expected


def test_quality_counts_equal_plain_counts(spark):
    texts = _texts(["a", "b", "c#", "d$$", "é|", "<e>", "\U0001f600", "a b a b a b a b"], [" ", " ", "\n", "\t", "\r\n", " "], 60)
    got = {r.doc_id: r for r in quality_verdicts(documents(spark, texts)).collect()}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        repeated = {k + j for k, window in enumerate(windows) if windows.count(window) > 1 for j in range(8)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)]
        assert [got[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == expected
        assert got[i].base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_packed_pieces_hold_the_tokenizer_ids(spark):
    vocabulary = read_vocabulary("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(vocabulary.decode())
    # A special token's name inside a text is text like any other.
    tokenizer.encode_special_tokens = True
    texts = _texts(["river", "Über", "12.5", "l'eau", "\U0001f600", "don't", "naïveté", "<|endoftext|>"], [" ", "\n", "  ", ""], 80)
    pieces = pack_documents(documents(spark, texts), vocabulary, capacity=64).collect()
    got = {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in pieces}
    expected = {}
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for piece, start in enumerate(range(0, len(ids), 64)):
            part = ids[start : start + 64]
            expected[i, piece] = (start, len(part), zlib.crc32(part.tobytes()))
    assert got == expected
