"""SimHash fingerprints and their groups against brute force."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from revbridge.llm import simhash
from revbridge.llm.tables import stored
from revbridge.session import session_conf
from tests.llm.rows import documents, story


def _fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _groups(prints: dict[int, int]) -> dict[int, int]:
    group = {i: i for i in prints}
    for a, b in combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_fingerprints_and_groups_of_texts(spark):
    base = story(1, 400)
    texts: dict[int, str | None] = {90: None, 7: "", 8: " \n\x0b", 9: "Ünder", 10: "one TWO", 11: "a b c d e"}
    for i in range(12, 40):
        words = list(base)
        words[i * 9] = f"changed{i}"
        texts[i] = " ".join(words[: 400 - i % 3])
    texts[50] = " ".join(story(2, 40_000))
    got = {r.doc_id: r for r in simhash.similar_documents(documents(spark, texts)).collect()}
    prints = {i: _fingerprint(text) for i, text in texts.items()}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    groups = _groups(prints)
    assert {i: r.component_id for i, r in got.items()} == groups
    assert {i for i, r in got.items() if r.kept} == {i for i, g in groups.items() if i == g}
    assert got[90].component_id == 7 and len(set(groups.values())) < len(texts) - 5


@pytest.mark.parametrize("crowded", [0, 5, 1000])
def test_links_connect_the_same_groups_however_crowded_the_tables_are(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rnd = random.Random(5)
    centers = [rnd.getrandbits(64) for _ in range(12)]
    values = {0, (1 << 64) - 1, 1 << 63}
    for center in centers:
        for _ in range(25):
            values.add(center ^ sum({1 << rnd.randrange(64) for _ in range(rnd.randrange(6))}))
    signed = {v: v - (1 << 64) if v >> 63 else v for v in values}
    prints = spark.createDataFrame([(s,) for s in signed.values()], "print long")
    labels = {s: s for s in signed.values()}
    for a, b in simhash.close_fingerprints(prints).collect():
        assert ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 2
        low, high = sorted((labels[a], labels[b]))
        labels = {i: low if g == high else g for i, g in labels.items()}
    assert labels == _groups(dict(zip(signed.values(), signed, strict=True)))


def test_lookups_are_not_broadcast(spark):
    rows = spark.range(20_000).select(F.xxhash64("id").alias("print"))
    with session_conf(spark, "spark.sql.maxBroadcastTableSize", str(4 << 20)):
        links = simhash.close_fingerprints(stored(rows, "test"))
        assert links.count() == 0


def test_odd_tables(spark):
    docs = documents(spark, [(None, "lonely words here"), (3, "x y z"), (3, "x y z"), (None, "X y z"), (2, None)])
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in simhash.similar_documents(docs).collect()), key=str)
    assert got == [(2, 2, True), (3, 3, True), (3, 3, True), (None, 3, False), (None, None, True)]
    assert simhash.similar_documents(docs.where("doc_id > 9")).count() == 0
