"""Log-probabilities of texts under a log-bilinear language model.

Words fall into classes: each of the most frequent words has one of its own, all others
share a few by hash.  The model predicts the next word's class from the two classes
before it, bilinearly in learned vectors.  Within a shared class, every word above a count
threshold has a vector of its own as well, met by that of the class before it; rarer words
divide a fixed share of their class by their counts.  Both parts are normalised, so every
text gets a proper probability.

Counts cover every training document.  Texts are read once to count which classes follow
each pair of classes.  Noise-contrastive estimation then trains the vectors on these
counts: each task passes over its own counts from the same start, and the tasks' vectors
are averaged, weighted by the tokens they stand for.  With the classes' vectors fixed, each
word's vector depends on that word's counts alone, so words are fitted apart from each other.

Frequent words' counts go to every task, in a table of bounded size.  The other words of
a document meet their counts in a join; they are rare by construction, so no key is hot.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revbridge.llm.tables import in_fold, map_batches, read_table, stored
from revbridge.llm.words import hash_strings, row_sums, slices, split_words

#: Classes of single words and of hashed words; the class of a text's end, and of what precedes a text.
OWN, SHARED = 191, 64
END, CLASSES = OWN + SHARED, OWN + SHARED + 1
BEFORE = CLASSES
#: A word gets its own vector, and every task its count, from so many sightings and this share of all
#: tokens on.  The share bounds the number of such words at 400,000, whatever the corpus.
SIGHTINGS, SHARE = 10, 1 / 400_000
#: Steps in which a word's vector is fitted, the longest one, and how strongly vectors are held near zero.
STEPS, LONGEST, PRIOR = 8, 2.0, 1.0
#: Distinct pairs of context classes.
CONTEXTS = (CLASSES + 1) ** 2
DIMENSIONS, NOISE, RATE, PASSES = 32, 1000, 0.1, 3
#: Counts in one step of training, and pairs of context classes scored at once.
BATCH = 4096
#: Counts a task gathers before it merges and hands them on; they bound its memory.
HELD = 3_000_000
FOLLOWERS = pa.schema([("context", pa.int32()), ("target", pa.int32()), ("n", pa.int64())])


class Parameters(NamedTuple):
    """Vectors of the two classes of context, and vectors and offsets of the predicted class."""

    first: np.ndarray
    second: np.ndarray
    target: np.ndarray
    offset: np.ndarray


def initial_parameters(class_counts: np.ndarray) -> Parameters:
    """Small fixed vectors; offsets start at the classes' log-frequencies."""
    rng = np.random.default_rng(7)
    context, target = rng.normal(0, 0.1, (2, CLASSES + 1, DIMENSIONS)), rng.normal(0, 0.1, (CLASSES, DIMENSIONS))
    return Parameters(context[0], context[1], target, np.log((class_counts + 1) / (class_counts + 1).sum()))


def class_log_probabilities(p: Parameters, contexts: np.ndarray) -> np.ndarray:
    """Normalised log-probabilities of every class behind each pair of classes."""
    scores = (p.first[contexts[:, 0]] + p.second[contexts[:, 1]]) @ p.target.T + p.offset
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


class Trainer:
    """Noise-contrastive estimation on counts of classes behind pairs of classes.

    Every step of a value shrinks with the slopes it has seen (AdaGrad), so counts of any
    size keep the vectors finite.
    """

    def __init__(self, start: Parameters, noise: np.ndarray, rate: float) -> None:
        self.parameters = Parameters(*(x.copy() for x in start))
        self.seen = Parameters(*(np.full_like(x, 1e-9) for x in start))
        self.noise, self.rate, self.rng = noise, rate, np.random.default_rng(11)

    def step(self, contexts: np.ndarray, targets: np.ndarray, counts: np.ndarray) -> None:
        """Move towards the classes that followed, and away from ``NOISE`` draws for each of them.

        All contexts share the draws, so every product is one of whole matrices.
        """
        p = self.parameters
        pairs, rows = np.unique(contexts, return_inverse=True)
        followed = np.bincount(rows * CLASSES + targets, counts, len(pairs) * CLASSES).reshape(-1, CLASSES)
        drawn = followed.sum(axis=1, keepdims=True) * self.rng.multinomial(NOISE, self.noise)
        first, second = (part[:, None] == np.arange(CLASSES + 1) for part in np.divmod(pairs, CLASSES + 1))
        context = p.first[pairs // (CLASSES + 1)] + p.second[pairs % (CLASSES + 1)]
        true = 1 / (1 + np.exp(np.log(self.noise * NOISE) - p.offset - context @ p.target.T))
        slope = (followed * (1 - true) - drawn * true) / counts.sum()
        move = slope @ p.target
        slopes = Parameters(first.T @ move, second.T @ move, slope.T @ context, slope.sum(axis=0))
        for values, seen, by in zip(p, self.seen, slopes, strict=True):
            seen += by**2
            values += self.rate * by / np.sqrt(seen)


class WordVectors(NamedTuple):
    """Vectors of the frequent words (zero for those with a class of their own) and of the class before them.

    ``log_sizes[b, c]`` is the logarithm of what the words of class ``c`` weigh together behind class ``b``.
    """

    words: np.ndarray
    before: np.ndarray
    log_sizes: np.ndarray

    def fit_to(self, before: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How much likelier (natural logarithm) each word is behind a class than its count says."""
        out = np.empty(len(places))
        for low in range(0, len(places), BATCH * 8):
            span = slice(low, low + BATCH * 8)
            out[span] = np.einsum("ij,ij->i", self.before[before[span]], self.words[places[span]])
        return out


class Vocabulary(NamedTuple):
    """The frequent words, most frequent first, with their counts, and the size of every class."""

    words: pa.Array
    counts: np.ndarray
    class_counts: np.ndarray
    class_words: np.ndarray

    def places(self, words: pa.Array) -> np.ndarray:
        """Place of each word among the frequent ones, or -1."""
        return pc.index_in(words, self.words).fill_null(-1).to_numpy()


def word_classes(places: np.ndarray, words: pa.Array) -> np.ndarray:
    """Class of each word, given its place among the frequent ones."""
    shared = OWN + (hash_strings(words) % SHARED).astype(np.int64) if len(words) else np.empty(0, np.int64)
    return np.where((places >= 0) & (places < OWN), places, shared)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            codes, _, words = split_words(pc.ascii_lower(part["text"]))
            shared = (hash_strings(words) % SHARED).astype(np.int32) if len(words) else np.empty(0, np.int32)
            counts = np.bincount(codes, minlength=len(words)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([words, pa.array(shared), pa.array(counts)], names=["word", "shared", "n"])


def _contexts(classes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts' classes with an end behind each, and the two classes before every token."""
    targets = np.insert(classes, starts[1:], END)
    begins = starts[:-1] + np.arange(len(starts) - 1)
    second = np.concatenate(([BEFORE], targets[:-1]))
    second[begins] = BEFORE
    first = np.concatenate(([BEFORE], second[:-1]))
    first[begins] = BEFORE
    return np.stack([first, second], axis=1), targets


def _followers(vocabulary: Vocabulary):
    """Count the classes behind each pair of classes over many texts; pairs leave in random order.

    Frequent words of shared classes are counted behind single classes too: there ``context`` is
    -1 less the class, and ``target`` the word's place.
    """
    single = CONTEXTS * CLASSES
    shuffled = np.random.default_rng(5).permutation(CONTEXTS)
    pairs = np.argsort(shuffled)

    def merged(counted: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        keys, counts = (np.concatenate(x) for x in zip(*counted, strict=True))
        found, rows = np.unique(keys, return_inverse=True)
        cut = np.searchsorted(found, single)
        places, before = np.divmod(found[cut:] - single, CLASSES + 1)
        context = np.concatenate((pairs[found[:cut] // CLASSES], -1 - before))
        target = np.concatenate((found[:cut] % CLASSES, places))
        table = pa.table({"context": context, "target": target, "n": np.bincount(rows, counts)})
        return table.cast(FOLLOWERS).to_batches(max_chunksize=BATCH * 16)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for part in slices(batch, "text"):
                codes, starts, words = split_words(pc.ascii_lower(part["text"]))
                places = vocabulary.places(words)
                contexts, targets = _contexts(word_classes(places, words)[codes], starts)
                place = shuffled[contexts[:, 0] * (CLASSES + 1) + contexts[:, 1]]
                counted.append(np.unique(place * CLASSES + targets, return_counts=True))
                shared = places[codes] >= OWN
                before = contexts[targets != END, 1][shared]
                counted.append(np.unique(single + places[codes][shared] * (CLASSES + 1) + before, return_counts=True))
                if sum(len(keys) for keys, _ in counted) > HELD:
                    yield from merged(counted)
                    counted = []
        if counted:
            yield from merged(counted)

    return run


def _trained(vocabulary: Vocabulary, start: Parameters, rate: float):
    noise = (vocabulary.class_counts + 1) / (vocabulary.class_counts + 1).sum()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer, tokens = Trainer(start, noise, rate), 0
        for batch in batches:
            contexts, targets, counts = (batch[c].to_numpy() for c in ("context", "target", "n"))
            for at in range(0, len(counts), BATCH):
                span = slice(at, at + BATCH)
                trainer.step(contexts[span], targets[span], counts[span])
            tokens += int(counts.sum())
        if tokens:
            values = np.concatenate([x.ravel() for x in trainer.parameters]) * tokens
            columns = [pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values), pa.array(np.full(len(values), tokens))]
            yield pa.RecordBatch.from_arrays(columns, names=["i", "value", "tokens"])

    return run


def fit_words(seen: np.ndarray, expected: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Vectors of words by noise-contrastive estimation, given how often each was seen behind every class.

    ``expected`` is how often its share of its class would put it there; noise is drawn from that.
    The vectors before it are fixed, so each word has one best vector, found by Newton's steps.
    """
    vectors = np.zeros((len(seen), before.shape[1]))
    squares = (before[:, :, None] * before[:, None, :]).reshape(len(before), -1)
    for _ in range(STEPS):
        true = 1 / (1 + NOISE * np.exp(-np.clip(vectors @ before.T, -30, 30)))
        slope = (seen * (1 - true) - NOISE * expected * true) @ before - PRIOR * vectors
        bend = ((seen + NOISE * expected) * true * (1 - true)) @ squares
        bend = bend.reshape(len(seen), *2 * before.shape[1:]) + PRIOR * np.eye(before.shape[1])
        step = np.linalg.solve(bend, slope[:, :, None])[:, :, 0]
        vectors += step * np.minimum(1, LONGEST / np.maximum(np.linalg.norm(step, axis=1, keepdims=True), 1e-9))
    return vectors


def _fitted(before: np.ndarray, behind: np.ndarray):
    """Fit words that come with their class, their share of it and their counts behind single classes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, BATCH // 4):
                batch = whole.slice(low, BATCH // 4)
                places, counts = batch["target"].to_numpy(), batch["counts"]
                rows = pc.list_parent_indices(counts).to_numpy()
                pairs = counts.flatten()
                seen = np.zeros((len(places), CLASSES + 1))
                seen[rows, -1 - pairs.field("context").to_numpy()] = pairs.field("n").to_numpy()
                expected = behind[:, batch["class"].to_numpy()].T * batch["share"].to_numpy()[:, None]
                vectors = fit_words(seen, expected, before).astype(np.float32)
                values = pa.FixedSizeListArray.from_arrays(pa.array(vectors.ravel()), DIMENSIONS).cast(pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([batch["target"], values], names=["place", "vector"])

    return run


def train_words(followers: DataFrame, vocabulary: Vocabulary, p: Parameters) -> WordVectors:
    """Vectors of all frequent words in shared classes, fitted word by word."""
    spark, words = followers.sparkSession, len(vocabulary.words)
    classes = word_classes(np.arange(words), vocabulary.words)
    weights, sizes = vocabulary.counts + 0.5, vocabulary.class_counts + 0.5 * (vocabulary.class_words + 1)
    behind = np.zeros((CLASSES + 1, CLASSES))
    after = followers.where("context >= 0").groupBy((F.col("context") % (CLASSES + 1)).alias("before"), "target").agg(F.sum("n").alias("n"))
    table = after.toArrow()
    behind[table["before"].to_numpy(), table["target"].to_numpy()] = table["n"].to_numpy()

    vectors = np.zeros((words, DIMENSIONS), np.float32)
    if words > OWN:
        shares = pa.table({"target": np.arange(words, dtype=np.int32), "class": classes, "share": weights / sizes[classes]})
        # One exchange by word serves the sums, the lists (one entry per class at most) and the join.
        pairs = followers.where("context < 0").repartition("target").groupBy("target", "context").agg(F.sum("n").alias("n"))
        lists = pairs.groupBy("target").agg(F.collect_list(F.struct("context", "n")).alias("counts"))
        fitted = lists.join(spark.createDataFrame(shares), "target").transform(
            map_batches, _fitted(p.second, behind), "place int, vector array<float>"
        )
        learned = fitted.toArrow()
        vectors[learned["place"].to_numpy()] = learned["vector"].combine_chunks().flatten().to_numpy().reshape(-1, DIMENSIONS)

    # What a class weighs: its frequent words, tilted by the class before, and its rare and unseen ones by their counts.
    shared = np.arange(OWN, max(OWN, words))
    rest = sizes - np.bincount(classes[shared], weights[shared], CLASSES)
    totals = np.tile(rest, (CLASSES + 1, 1))
    for number, before in enumerate(p.second):
        totals[number] += np.bincount(classes[shared], weights[shared] * np.exp(vectors[shared] @ before), CLASSES)
    totals[:, :OWN] = totals[:, END] = 1.0
    return WordVectors(vectors, p.second, np.log(totals))


def train(texts: DataFrame, vocabulary: Vocabulary) -> tuple[Parameters, WordVectors]:
    """Learn the classes' vectors, then the words'."""
    followers = stored(texts.transform(map_batches, _followers(vocabulary), "context int, target int, n long"), "scoring-class-counts")
    p = train_classes(followers.where("context >= 0"), vocabulary)
    return p, train_words(followers, vocabulary, p)


def train_classes(followers: DataFrame, vocabulary: Vocabulary) -> Parameters:
    """Average the vectors that all tasks learn from their own counts, several times over in ever smaller steps."""
    p = initial_parameters(vocabulary.class_counts)
    for number in range(PASSES):
        learned = followers.transform(map_batches, _trained(vocabulary, p, RATE / 4**number), "i int, value double, tokens long")
        mean = learned.groupBy("i").agg((F.sum("value") / F.sum("tokens")).alias("value")).toArrow()
        if not len(mean):
            return p
        values = np.empty(len(mean))
        values[mean["i"].to_numpy()] = mean["value"].to_numpy()
        shapes = [x.shape for x in p]
        cuts = np.cumsum([math.prod(shape) for shape in shapes])[:-1]
        p = Parameters(*(x.reshape(shape) for x, shape in zip(np.split(values, cuts), shapes, strict=True)))
    return p


def _scored(vocabulary: Vocabulary, p: Parameters, vectors: WordVectors, tokens: int, distinct: int):
    base = np.log10((vocabulary.counts + 0.5) / (tokens + 0.5 * (distinct + 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                codes, starts, words = split_words(pc.ascii_lower(part["text"]))
                places = vocabulary.places(words)
                classes, frequent = word_classes(places, words), places >= 0
                contexts, targets = _contexts(classes[codes], starts)
                pairs, inverse = np.unique(contexts[:, 0] * (CLASSES + 1) + contexts[:, 1], return_inverse=True)
                chances = np.empty(len(targets))
                order = np.argsort(inverse, kind="stable")
                ranked = inverse[order]
                for low in range(0, len(pairs), BATCH):
                    high = min(low + BATCH, len(pairs))
                    span = order[np.searchsorted(ranked, low) : np.searchsorted(ranked, high)]
                    block = np.stack(np.divmod(pairs[low:high], CLASSES + 1), axis=1)
                    chances[span] = class_log_probabilities(p, block)[inverse[span] - low, targets[span]]
                ends = starts + np.arange(len(starts))
                count = np.where(frequent, vocabulary.counts[places], 1) if len(vocabulary.counts) else np.ones(len(words))
                weight = np.where(places >= OWN, np.log(count + 0.5), 0.0)
                before = contexts[targets != END, 1]
                within = weight[codes] - vectors.log_sizes[before, classes[codes]]
                fitted = np.flatnonzero(places[codes] >= OWN)
                within[fitted] += vectors.fit_to(before[fitted], places[codes[fitted]])
                known = row_sums(frequent[codes].astype(np.int64), starts)
                plain = row_sums(np.where(frequent, base[places] if len(base) else 0.0, 0.0)[codes], starts)
                rare = np.flatnonzero(~frequent[codes])
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(rare, starts).astype(np.int32)), words.take(pa.array(codes[rare]))
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"],
                        part["held_out"],
                        pa.array(np.diff(ends)),
                        pa.array(known),
                        pa.array(plain),
                        pa.array((row_sums(chances, ends) + row_sums(within, starts)) / math.log(10)),
                        lists,
                    ],
                    names=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare"],
                )

    return run


def score_documents(docs: DataFrame, held_out: str = "held_out", id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text with a model learned from the rows where ``held_out`` is false.

    Tokens are words split at ASCII white space, A-Z in lower case, and one end per text.
    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (smoothed unigram log10-probability) and ``score``
    (the model's log10-probability).  NULL counts as the empty text, which is its end
    alone; repeated rows are scored once each; without training rows nothing is known.
    """
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(F.col(held_out), F.lit(False)).alias("held_out"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    training = texts.where("not held_out")
    words = training.select("text").transform(map_batches, _word_counts, "word string, shared int, n long")
    counts = stored(words.groupBy("word", "shared").agg(F.sum("n").alias("n")), "scoring-word-counts")
    ends = training.count()
    sizes = counts.groupBy("shared").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()
    tokens, distinct = sum(r["n"] for r in sizes) + ends, sum(r["words"] for r in sizes) + bool(ends)
    frequent = counts.where(F.col("n") >= max(SIGHTINGS, tokens * SHARE)).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    vocabulary = _vocabulary(frequent, {r["shared"]: (r["n"], r["words"]) for r in sizes}, ends)
    parameters, vectors = train(training.select("text"), vocabulary)

    scored = texts.transform(
        map_batches,
        _scored(vocabulary, parameters, vectors, tokens, distinct),
        "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, rare array<string>",
    )
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scoring-frequent-words")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
    half = F.coalesce("n", F.lit(0)) + 0.5
    rest = rare.groupBy("row").agg(
        F.count("n").alias("known"),
        F.sum(F.log10(half / (tokens + 0.5 * (distinct + 1)))).alias("base"),
        F.sum(F.log10(half)).alias("within"),
    )
    end = math.log10((ends + 0.5) / (tokens + 0.5 * (distinct + 1)))
    return scored.join(rest, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("base", F.lit(0.0)) + end).alias("base_score"),
        (F.col("score") + F.coalesce("within", F.lit(0.0))).alias("score"),
    )


def _vocabulary(frequent: pa.Table, shared: dict[int, tuple[int, int]], ends: int) -> Vocabulary:
    words, counts = frequent["word"].combine_chunks(), frequent["n"].to_numpy()
    class_counts, class_words = np.zeros(CLASSES), np.zeros(CLASSES)
    for number, (n, distinct) in shared.items():
        class_counts[OWN + number], class_words[OWN + number] = n, distinct
    own = min(OWN, len(words))
    class_counts[:own], class_words[:own] = counts[:own], 1
    moved = OWN + frequent["shared"].to_numpy()[:own]
    np.subtract.at(class_counts, moved, counts[:own])
    np.subtract.at(class_words, moved, 1)
    class_counts[END], class_words[END] = ends, 1
    return Vocabulary(words, counts, class_counts, class_words)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all ``documents``, learned from four fifths of them."""
    docs = read_table(spark, folder, "documents")
    return score_documents(docs.select("doc_id", "text", in_fold("doc_id", 5, 1).alias("held_out")))
