"""Language identification and text scoring."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np

from revbridge.llm import language
from revbridge.llm.language import fit, keep_identified, load_pieces, train_model, vocabulary_file, with_language, word_scores
from revbridge.llm.scoring import (
    CLASSES,
    OWN,
    Trainer,
    _vocabulary,
    class_log_probabilities,
    initial_parameters,
    score_documents,
    train_words,
    word_classes,
)
from revbridge.llm.tables import in_fold, read_table
from tests.llm.rows import documents


def test_word_scores_sum_over_all_segmentations():
    pieces = load_pieces(vocabulary_file())
    model = fit(pieces, ["a", "b"], ["anden", "under", "rend"], np.array([[5.0, 0], [1, 4], [0, 9]]))
    from revbridge.llm.language import UNSEEN, piece_hashes

    def chance(text: str) -> np.ndarray:
        key = piece_hashes(np.array([[ord(c) for c in text]], np.uint64))[0]
        at = np.searchsorted(pieces.hashes, key)
        known = at < len(pieces.hashes) and pieces.hashes[at] == key
        return model.chances[at] if known else np.full(2, UNSEEN if len(text) == 1 else 0.0)

    def total(word: str) -> np.ndarray:
        return sum((chance(word[:k]) * total(word[k:]) for k in range(1, len(word) + 1)), np.zeros(2)) if word else np.ones(2)

    assert np.allclose(word_scores(model, ["render", "q", ""]), np.log([total("render"), total("q"), [1, 1]]))


def test_every_letter_piece_is_used():
    from sentencepiece import SentencePieceProcessor

    vocabulary = SentencePieceProcessor(model_file=vocabulary_file())
    texts = {vocabulary.id_to_piece(i).strip("▁").lower() for i in range(vocabulary.get_piece_size())}
    letters = [text for text in texts if text.isalpha()]
    pieces = load_pieces(vocabulary_file())
    assert (len(pieces.hashes), pieces.longest) == (len(letters), max(map(len, letters)))


def test_long_words_are_summed_and_learned_like_short_ones(monkeypatch):
    pieces, counts = load_pieces(vocabulary_file()), np.array([[3.0, 1], [1, 4], [2, 2]])
    words = ["understanding", "q", "represent"]
    together = fit(pieces, ["a", "b"], words, counts)
    scores = word_scores(together, words)
    monkeypatch.setattr(language, "WORD_CHARS", 0)
    one_by_one = fit(pieces, ["a", "b"], words, counts)
    assert np.allclose(one_by_one.chances, together.chances)
    assert np.allclose(word_scores(one_by_one, words), scores)
    # No probability vanishes, however long the word.
    long = word_scores(together, ["q" * 5000, "q" * 10000])
    assert np.isfinite(long).all() and np.allclose(long[1], 2 * long[0], rtol=1e-3)


def test_columns_named_like_the_prediction_are_kept(spark):
    docs = documents(spark, {1: "some plain words", 2: "12345"}).selectExpr("*", "'y' as language", "'z' as _language")
    assert [(r.language, r._language) for r in keep_identified(docs).collect()] == [("y", "z")]


def test_languages_of_held_out_documents(spark, sf_small):
    docs = read_table(spark, sf_small, "documents")
    model = train_model(docs.where(~in_fold("doc_id", 4, 2)), load_pieces(vocabulary_file()))
    rated = with_language(docs.where(in_fold("doc_id", 4, 2)), model).collect()
    assert sum(r.lang == r.lang_pred for r in rated) >= 0.97 * len(rated)
    odd = with_language(documents(spark, {1: None, 2: "", 3: "12 %", 4: "the " * 30000}).select("doc_id", "text"), model).collect()
    assert [r.lang_pred for r in sorted(odd, key=lambda r: r.doc_id)] == ["und", "und", "und", "en"]


def test_unidentified_documents_are_dropped(spark):
    docs = documents(spark, {1: "some plain words", 2: "12345", 3: None, 4: "more words"})
    left = keep_identified(docs)
    assert left.columns == docs.columns
    assert {(r.doc_id, r.score) for r in left.collect()} == {(1, "x"), (4, "x")}
    assert keep_identified(docs.where("doc_id > 9")).count() == 0


def test_noise_and_unlearned_languages_are_dropped(spark, sf_small):
    # Made-up letter noise, and sentences in languages that no label names.
    rng = np.random.default_rng(3)
    noise = " ".join("".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 6)) for _ in range(60))
    foreign = ["Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan",
               "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw", "Все люди рождаются свободными и равными"]
    learned = read_table(spark, sf_small, "documents").where("text is not null and lang in ('en', 'fr')").select("doc_id", "text", "lang")
    added = spark.createDataFrame([(-i, text, None) for i, text in enumerate([noise, *foreign], 1)], learned.schema)
    left = keep_identified(learned.union(added))
    assert left.where("doc_id < 0").count() == 0
    assert left.count() >= 0.99 * learned.where(r"text rlike '\\p{L}'").count()


def test_documents_stay_when_no_language_is_named(spark):
    docs = documents(spark, {1: "some plain words", 2: "12345", 3: None}).selectExpr("* except (lang)", "cast(null as string) as lang")
    assert [r.doc_id for r in keep_identified(docs).collect()] == [1]


def test_scores_match_counts_and_beat_them_on_regular_text(spark):
    # Made-up text in which each word is followed by the next one of a cycle.
    cycle = [f"c{i}" for i in range(12)]
    rows = [(i, " ".join(cycle[(i + k) % 12] for k in range(150))) for i in range(120)] + [(500, None), (501, "New unseen"), (501, "New unseen")]
    docs = documents(spark, rows).selectExpr("*", "doc_id % 5 = 1 as held_out")
    got = score_documents(docs).collect()
    counts = Counter(w for i, t in rows if i % 5 != 1 for w in [*(t or "").lower().split(), None])
    n, v = sum(counts.values()), len(counts)
    for r in got:
        words = [*(dict(rows)[r.doc_id] or "").lower().split(), None]
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), n)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
    held = [r for r in got if r.held_out and r.doc_id < 500]
    assert len(got) == len(rows)
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert score_documents(docs.where("doc_id > 999")).count() == 0


def test_class_probabilities_are_normalised():
    p = initial_parameters(np.arange(CLASSES, dtype=float))
    assert np.allclose(np.exp(class_log_probabilities(p, np.array([[0, 1], [CLASSES, CLASSES]]))).sum(axis=1), 1)


def test_training_learns_what_follows_and_stays_finite_on_large_counts():
    # Made-up counts: class c is nearly always followed by c + 1, some of them a million times.
    before, follows = np.arange(100), np.arange(1, 101)
    contexts = np.concatenate([before * (CLASSES + 1) + before, before * (CLASSES + 1) + before])
    targets = np.concatenate([follows, np.full(100, 150)])
    counts = np.concatenate([np.where(before % 10, 50, 1_000_000), np.ones(100, int)])
    totals = np.bincount(targets, counts, CLASSES)
    trainer = Trainer(initial_parameters(totals), (totals + 1) / (totals + 1).sum(), 0.1)
    for _ in range(200):
        trainer.step(contexts, targets, counts)
    assert all(np.isfinite(x).all() for x in trainer.parameters)
    scores = class_log_probabilities(trainer.parameters, np.stack([before, before], axis=1))
    often = before % 10 == 0
    assert (scores.argmax(axis=1) == follows)[often].all()
    assert np.exp(scores[often, follows[often]]).min() > 0.8


def test_frequent_words_have_vectors_and_each_class_adds_up_to_one(spark):
    # Made-up counts: every second word of the shared classes follows class 3 alone, the others class 5.
    import pyarrow as pa

    words = pa.array([f"w{i:04}" for i in range(OWN + 600)])
    counts = np.full(len(words), 400)
    shared = word_classes(np.full(len(words), -1), words) - OWN
    table = pa.table({"word": words, "shared": shared, "n": counts})
    sizes = {int(c): (int(counts[shared == c].sum()), int((shared == c).sum())) for c in np.unique(shared)}
    vocabulary = _vocabulary(table, sizes, 10)
    places = np.arange(OWN, len(words))
    classes = word_classes(np.arange(len(words)), words)
    before = np.where(places % 2, 3, 5)
    rows = [(-1 - int(b), int(w), 400) for w, b in zip(places, before)] + [(int(b), int(classes[w]), 400) for w, b in zip(places, before)]
    vectors = train_words(spark.createDataFrame(rows, "context int, target int, n long"), vocabulary, initial_parameters(vocabulary.class_counts))
    assert (np.abs(vectors.words[OWN:]).sum(axis=1) > 0).all() and not vectors.words[:OWN].any()
    usual, other = vectors.fit_to(before, places), vectors.fit_to(8 - before, places)
    assert (usual > other).all()
    for b in (0, 3, 5, CLASSES):
        chances = np.log(400.5) + vectors.fit_to(np.full(len(places), b), places) - vectors.log_sizes[b, classes[places]]
        total = np.bincount(classes[places], np.exp(chances), CLASSES)
        unseen = 0.5 / np.exp(vectors.log_sizes[b])
        assert np.allclose((total + unseen)[np.unique(classes[places])], 1)
