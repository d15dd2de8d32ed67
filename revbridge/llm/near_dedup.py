"""Near-duplicate documents by b-bit MinHash.

Documents are linked when the Jaccard similarity of their word-shingle sets
reaches a threshold, and each connected group keeps its smallest id.

1. Every text becomes a set of shingle hashes.  Texts with equal sets are folded
   into one node, so a pile of exact copies costs one node however large it is.
2. A node's minima under ``BANDS * ROWS`` hash functions give its band keys, and
   the low ``BITS`` bits of each minimum, packed into longs, its signature.
3. Nodes sharing a band key are candidates.  Counting equal signature fields
   estimates their similarity, corrected for fields that agree by chance; pairs
   clearly below the threshold are dropped, the rest is confirmed on full sets.

A bucket is never expanded into all its pairs.  Its members are first compared
with its hub, the member that shares most buckets with others (copies lie around
the text they were made from), and described by what separates them from it.  Only
members still in different groups are then compared with each other: two such
differences give the exact overlap of the two sets, and the comparison is cut into
blocks that spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revbridge.llm.tables import map_batches, read_table, stored
from revbridge.llm.words import hash_strings, mixed, slices, split_words
from revbridge.operators.entities import connected_components

BANDS, ROWS, BITS = 32, 5, 2
FIELDS = BANDS * ROWS
LONGS = -(-FIELDS * BITS // 64)
#: Standard errors by which an estimate may fall short of the threshold before a pair is dropped.
MARGIN = 4.5
#: Members of a bucket in one block of the comparison between groups.
BLOCK = 1000


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, concatenated and sorted, and where each text's begin.

    A text with fewer than ``size`` words has its whole word sequence as its one
    shingle; a text without words has none.
    """
    codes, starts, vocabulary = split_words(pc.ascii_lower(texts.fill_null("")))
    words = mixed(hash_strings(vocabulary)) if len(vocabulary) else np.empty(0, np.uint64)
    lengths = np.diff(starts)
    shingles = words[codes] if len(codes) else np.empty(0, np.uint64)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(codes)) - starts[rows]
    hashes = shingles.copy()
    for step in range(1, size):
        follows = place + step < lengths[rows]
        at = np.flatnonzero(follows)
        hashes[at] = mixed(hashes[at] * np.uint64(0x9E3779B97F4A7C15) + shingles[at + step])
    whole = (place == 0) | (place + size <= lengths[rows])
    # One sort for all rows: the row number in the high bits, 48 bits of the hash below.
    keyed = np.sort((rows[whole].astype(np.uint64) << np.uint64(48)) | (hashes[whole] >> np.uint64(16)))
    if len(keyed):
        keyed = keyed[np.concatenate(([True], keyed[1:] != keyed[:-1]))]
    bounds = np.searchsorted(keyed, np.arange(len(lengths) + 1, dtype=np.uint64) << np.uint64(48))
    return keyed & np.uint64((1 << 48) - 1), bounds


def _multipliers() -> tuple[np.ndarray, np.ndarray]:
    seeds = mixed(np.arange(1, 2 * FIELDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return (seeds[:FIELDS] >> np.uint64(32)).astype(np.uint32) | np.uint32(1), (seeds[FIELDS:] >> np.uint64(32)).astype(np.uint32)


def signatures(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys (rows x BANDS) and packed low bits (rows x longs) of non-empty sets."""
    short = (hashes >> np.uint64(16)).astype(np.uint32)
    minima = np.empty((len(starts) - 1, FIELDS), np.uint32)
    for k, (a, b) in enumerate(zip(*_multipliers(), strict=True)):
        minima[:, k] = np.minimum.reduceat(short * a ^ b, starts[:-1])
    wide = mixed(minima.astype(np.uint64) + (np.arange(FIELDS, dtype=np.uint64) << np.uint64(32)))
    keys = np.zeros((len(minima), BANDS), np.uint64)
    for r in range(ROWS):
        keys = mixed(keys * np.uint64(31) + wide[:, r::ROWS])
    per_long = 64 // BITS
    low = wide & np.uint64((1 << BITS) - 1)
    low = np.pad(low, ((0, 0), (0, -FIELDS % per_long))).reshape(len(minima), -1, per_long)
    packed = (low << (np.arange(per_long, dtype=np.uint64) * np.uint64(BITS))).sum(axis=2, dtype=np.uint64)
    return keys.view(np.int64), packed.view(np.int64)


def _signature_batches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, starts = shingle_sets(part["text"], size)
                count = np.diff(starts)
                full = np.flatnonzero(count)
                if not len(full):
                    continue
                bounds = np.append(starts[full], starts[-1])
                keys = signatures(hashes, bounds)[0]
                sums = [np.add.reduceat(mixed(hashes + np.uint64(salt)), bounds[:-1]).view(np.int64) for salt in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"].take(pa.array(full)),
                        pa.array(count[full].astype(np.int64)),
                        *(pa.array(x) for x in sums),
                        _lists(keys),
                    ],
                    names=["doc_id", "n_shingles", "set_1", "set_2", "bands"],
                )

    return run


def _lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(matrix).ravel()))


def _set_batches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, starts = shingle_sets(part["text"], size)
                full = np.flatnonzero(np.diff(starts))
                if not len(full):
                    continue
                bounds = np.append(starts[full], starts[-1])
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(hashes.view(np.int64)))
                bits = _lists(signatures(hashes, bounds)[1])
                yield pa.RecordBatch.from_arrays([part["doc_id"].take(pa.array(full)), lists, bits], names=["node", "hashes", "bits"])

    return run


def _alike(left: str, right: str, percent: int) -> Column:
    """Whether two nodes' signatures and set sizes leave room for the wanted similarity."""
    chance = 0.5**BITS
    agree = chance + (1 - chance) * percent / 100
    low = agree - MARGIN * (agree * (1 - agree) / FIELDS) ** 0.5
    differing = None
    for i in range(LONGS):
        x = F.col(f"{left}.bits")[i].bitwiseXOR(F.col(f"{right}.bits")[i])
        for shift in range(1, BITS):
            x = x.bitwiseOR(F.shiftrightunsigned(x, shift))
        field_ends = sum(1 << at for at in range(0, 64, BITS))
        count = F.bit_count(x.bitwiseAND(F.lit(field_ends)))
        differing = count if differing is None else differing + count
    small, large = (f(f"{left}.n_shingles", f"{right}.n_shingles") for f in (F.least, F.greatest))
    return (differing <= F.lit(int(FIELDS * (1 - low)))) & (small * 100 >= large * percent)


def _reaches(n_left: str, n_right: str, apart: Column, percent: int) -> Column:
    """Whether two sets have the similarity, given their sizes and how many elements only one of them has."""
    return (F.col(n_left) + F.col(n_right) - apart) * 100 >= (F.col(n_left) + F.col(n_right) + apart) * percent


def _spokes(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Every member of a bucket with the bucket's hub and the elements that only one of both has."""
    weights = members.groupBy("node").agg(F.sum("size").alias("weight"))
    ranked = members.select("bucket", "node").join(weights, "node")
    hubs = ranked.groupBy("bucket").agg(F.max(F.struct("weight", "node"))["node"].alias("hub"))
    pairs = members.select("bucket", "node").join(hubs, "bucket").select("hub", "node").distinct()
    own = sets.select("node", "hashes", "bits")
    central = sets.select(F.col("node").alias("hub"), F.col("hashes").alias("center"), F.col("bits").alias("center_bits"))
    return pairs.join(own, "node").join(central, "hub").select(
        "hub",
        "node",
        "bits",
        "center_bits",
        F.size("hashes").alias("n_shingles"),
        F.size("center").alias("n_center"),
        F.concat(F.array_except("hashes", "center"), F.array_except("center", "hashes")).alias("apart"),
    )


def _hub_links(spokes: DataFrame, percent: int) -> DataFrame:
    x = spokes.where("node != hub").select(
        F.struct("node", "n_shingles", "bits", "apart").alias("x"),
        F.struct(F.col("hub").alias("node"), F.col("n_center").alias("n_shingles"), F.col("center_bits").alias("bits")).alias("y"),
    )
    near = _alike("x", "y", percent) & _reaches("x.n_shingles", "y.n_shingles", F.size("x.apart"), percent)
    return x.where(near).select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()


def _crossing_links(spokes: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Links between spokes of one hub that are in different groups so far.

    Spokes outside the hub's largest group meet all others; both sides are dealt
    into blocks, so a large hub becomes many small joins that return links only.
    """
    marked = spokes.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    groups = marked.groupBy("hub", "label").agg(F.count(F.lit(1)).alias("n"))
    split_hubs = (
        groups.groupBy("hub")
        .agg(F.max(F.struct("n", "label")).alias("top"), F.sum("n").alias("all"), F.count(F.lit(1)).alias("groups"))
        .where("groups > 1")
        .select(
            "hub",
            F.col("top.label").alias("main"),
            F.ceil((F.col("all") - F.col("top.n")) / BLOCK).cast("int").alias("rest_blocks"),
            F.ceil(F.col("all") / BLOCK).cast("int").alias("all_blocks"),
        )
    )
    dealt = marked.join(split_hubs, "hub").select(
        "hub", "main", "rest_blocks", "all_blocks", F.struct("node", "n_shingles", "bits", "apart", "label").alias("x")
    )

    def spread(own: str, other: str, place: str, meets: str) -> list[Column]:
        mine = F.pmod(F.xxhash64("x.node"), F.col(own)).cast("int")
        return [mine.alias(place), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(meets)]

    rest = dealt.where("x.label != main").select("hub", "main", "x", *spread("rest_blocks", "all_blocks", "i", "j"))
    every = dealt.select("hub", F.col("x").alias("y"), *spread("all_blocks", "rest_blocks", "j", "i"))
    once = (F.col("y.label") == F.col("main")) | (F.col("x.node") < F.col("y.node"))
    apart = F.size("x.apart") + F.size("y.apart") - 2 * F.size(F.array_intersect("x.apart", "y.apart"))
    near = _alike("x", "y", percent) & _reaches("x.n_shingles", "y.n_shingles", apart, percent)
    links = rest.join(every, ["hub", "i", "j"]).where((F.col("x.label") != F.col("y.label")) & once & near)
    return links.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame, percent: int = 80, shingle_words: int = 5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id reachable over links) and ``kept`` (whether that is the
    document itself).  A NULL text or one without words is linked with nothing.
    Rows that repeat an id count as one document in links and get one component.
    A row without an id takes the component of the texts equal to it; with none it
    is kept, with a NULL component.  An empty table gives an empty result.

    A pair at the threshold shares no band with probability 3e-6.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    signed = stored(
        texts.transform(
            map_batches,
            _signature_batches(shingle_words),
            "doc_id long, n_shingles long, set_1 long, set_2 long, bands array<long>",
        ),
        "near-dedup-signatures",
    )
    nodes = (
        signed.where("doc_id is not null")
        .groupBy("set_1", "set_2")
        .agg(F.min_by("bands", "doc_id").alias("bands"), F.min("doc_id").alias("node"))
    )
    bands = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = bands.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(bands.join(shared, "bucket"), "near-dedup-members")
    wanted = members.select(F.col("node").alias("doc_id")).distinct()
    sets = stored(
        texts.join(wanted, "doc_id", "left_semi").transform(
            map_batches,
            _set_batches(shingle_words), "node long, hashes array<long>, bits array<long>"
        ),
        "near-dedup-sets",
    )
    spokes = stored(_spokes(members, sets), "near-dedup-spokes")
    stars = stored(_hub_links(spokes, percent), "near-dedup-links")
    crossing = stored(_crossing_links(spokes, connected_components(stars), percent), "near-dedup-links")
    labels = connected_components(stars.unionByName(crossing))

    groups = signed.groupBy("set_1", "set_2").agg(F.min("doc_id").alias("node"))
    grouped = groups.join(labels, "node", "left").select("set_1", "set_2", F.coalesce("label", "node").alias("component"))
    return _with_components(texts, signed, grouped)


def _with_components(texts: DataFrame, signed: DataFrame, grouped: DataFrame) -> DataFrame:
    without = texts.where(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)))
    rows = signed.join(grouped, ["set_1", "set_2"]).select("doc_id", "n_shingles", "component")
    rows = rows.unionByName(without.select("doc_id", F.lit(0).cast("long").alias("n_shingles"), F.col("doc_id").alias("component")))
    return rows.select(
        "doc_id",
        "n_shingles",
        F.col("component").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.col("component"), F.col("component").isNull()).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document left of every group of near-duplicates; columns as they are.

    Rows that repeat an id stay or go together.  Only the ids of dropped documents are
    joined back, a small side that Spark broadcasts when its stored size allows.
    """
    groups = near_duplicates(docs)
    dropped = stored(groups.where("not kept").select("doc_id").distinct(), "near-dedup-dropped")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` on two-word shingles at a similarity of 0.8."""
    return near_duplicates(read_table(spark, folder, "documents"), percent=80, shingle_words=2)
