"""Exact and near duplicates against brute force on small made-up documents."""

from __future__ import annotations

import hashlib
import re
from itertools import combinations

from revbridge.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from revbridge.llm.near_dedup import drop_near_duplicates, near_duplicates
from tests.llm.rows import documents, story


def test_exact_groups_keep_the_longest_text_then_the_smallest_id(spark):
    texts = {5: "a b", 3: "ab", 4: "a  b", 2: "a\tb\n", 9: None, 8: "", 7: " ", 1: "A b", 6: "a b"}
    got = {r.doc_id: r for r in exact_duplicates(documents(spark, texts).repartition(5)).collect()}
    assert {i: (r.keep_id, r.group_size, r.kept) for i, r in got.items()} == {
        5: (2, 4, False), 3: (2, 4, False), 4: (2, 4, False), 2: (2, 4, True),
        9: (7, 3, False), 8: (7, 3, False), 7: (7, 3, True), 1: (1, 1, True), 6: (6, 1, True),
    }
    assert got[5].text_sha256 == hashlib.sha256(b"ab").hexdigest()


def test_dropping_copies_leaves_one_row_of_each_text(spark):
    rows = [(1, "x y"), (1, "x y"), (2, "xy"), (None, "x y"), (3, None), (4, ""), (5, "z"), (5, "z"), (5, "other")]
    docs = documents(spark, rows)
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in left.collect() if r.text) == [(1, "x y"), (5, "other"), (5, "z")]
    assert left.count() == 4
    assert drop_exact_duplicates(documents(spark, {0: "a"}).where("doc_id > 0")).count() == 0


def _brute_force(texts: dict[int, str | None], size: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def test_near_duplicates_equal_brute_force(spark):
    base = story(1, 120)
    texts: dict[int, str | None] = {100: " ".join(base), 0: None, 1: "", 2: " \n", 3: "one", 4: "ONE", 5: "one two", 6: "Two one"}
    for i in range(40):  # copies of one text, further and further from it
        words = list(base)
        for k in range(i % 12):
            words[(i * 17 + k * 9) % 120] = f"changed{i}"
        texts[10 + i] = " ".join(words)
    for i in range(60, 70):
        texts[i] = " ".join(story(i // 2, 50))
    got = near_duplicates(documents(spark, texts), percent=80, shingle_words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _brute_force(texts, 2, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_dropping_near_duplicates_keeps_columns_and_odd_rows(spark):
    text = " ".join(story(3, 200))
    docs = documents(spark, [(1, text), (2, text + " end"), (2, text + " end"), (3, None), (None, "alone here"), (4, "")])
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 1, 3, 4]
    assert near_duplicates(docs.where("doc_id > 9")).count() == 0
