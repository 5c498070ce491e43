"""Near duplicates by DartMinHash signatures of word shingles.

A document is the weighted set of its five-word shingles, the weight being how often one
occurs. Each unit of weight throws a hashed sequence of darts at rising times; a dart has
a hashed coordinate, and every coordinate keeps its earliest dart. Two documents agree in
a coordinate with a probability equal to their weighted Jaccard similarity. The work is
the document's size plus a fixed number of darts, not their product as with one hash
function for each coordinate.

BANDS groups of ROWS coordinates are join keys. At the threshold of 0.8 a pair shares one
of them with a probability of 0.9993. Candidates are then compared exactly on their
shingles, so nothing below the threshold is linked.

Documents with equal shingles are one node throughout. Within a band's bucket, all nodes
are compared with one of them first. Only nodes that this leaves in different classes are
compared with each other, so a large group of copies costs one comparison for each member. Of
these pairs, only those go on whose similarity can reach the threshold: shingles that none of
the other nodes has can't be common, and how many a node has of them bounds it. So does a bitmap of
each node's shingles: they differ in at least as many shingles as their bitmaps differ in bits.
A pair is made once, however many buckets its nodes share.

Defined results: fewer than five words make one shingle; a text without words is in a
class of its own (its row has class_id = doc_id and class_size 1); a null doc_id takes
part like any other and is kept only where the class has no other; further columns are
ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.partitions import shuffle_partitions
from fleetlens.llm.components import components
from fleetlens.llm.hashing import mixed, shingle_hashes
from fleetlens.llm.text import join_small, saved
from fleetlens.plans.session import ship_package

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, ROWS = 24, 6
#: Words of 64 bits in a node's bitmap.
BITMAP_WORDS = 16
#: A tile of candidate pairs holds two stretches of about this many elements; a square has at least MIN_SIDE tiles a side.
TILE_ELEMENTS = 4_000_000
MIN_SIDE = 4


def weighted_elements(text: str, width: int = SHINGLE_WORDS) -> np.ndarray:
    """One hash for each unit of weight: the i-th occurrence of a shingle, sorted."""
    shingles = np.sort(shingle_hashes(text, width))
    if len(shingles) > 1:
        starts = np.flatnonzero(np.concatenate(([True], shingles[1:] != shingles[:-1])))
        if len(starts) < len(shingles):
            occurrence = np.arange(len(shingles)) - np.repeat(starts, np.diff(np.append(starts, len(shingles))))
            shingles = np.sort(mixed(shingles + occurrence.astype("u8") * np.uint64(0x9E3779B97F4A7C15)))
    return shingles


def dart_signatures(documents: list[np.ndarray], size: int = BANDS * ROWS, spare: float = 2.0) -> np.ndarray:
    """For each document (its elements, at least one) the earliest dart that hits each coordinate."""
    weights = np.array([len(x) for x in documents])
    # By this time a document has thrown enough darts to hit nearly always all coordinates.
    until = size * (np.log(size) + spare) / weights
    seeds, owner = np.concatenate(documents), np.repeat(np.arange(len(documents)), weights)
    times = np.zeros(len(seeds))
    hits = []
    while len(seeds):
        seeds = mixed(seeds + np.uint64(0x9E3779B97F4A7C15))
        # Darts of one unit of weight arrive at a mean rate of one.
        times = times - np.log(((seeds >> np.uint64(11)).astype("f8") + 1) * 2.0**-53)
        early = times < until[owner]
        times, seeds, owner = times[early], seeds[early], owner[early]
        darts = mixed(seeds ^ np.uint64(0xD1B54A32D192ED03))
        hits.append((times, darts, owner * size + (darts % np.uint64(size)).astype(int)))
    times, darts, where = (np.concatenate(x) for x in zip(*hits, strict=True))
    earliest = np.full(len(documents) * size, np.inf)
    np.minimum.at(earliest, where, times)
    signatures = np.zeros(len(earliest), "u8")
    first = times == earliest[where]
    signatures[where[first]] = darts[first]
    signatures = signatures.reshape(-1, size)
    missed = np.flatnonzero(np.isinf(earliest).reshape(-1, size).any(1))
    if len(missed):  # more time changes no coordinate that has been hit
        signatures[missed] = dart_signatures([documents[i] for i in missed], size, 2 * spare + 5)
    return signatures


def similarities(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Weighted Jaccard similarity of a document (not empty) with each of the others, all given by their sorted elements."""
    sizes = np.array([len(x) for x in others])
    theirs = np.concatenate(others)
    found = one[np.minimum(np.searchsorted(one, theirs), len(one) - 1)] == theirs
    common = np.bincount(np.repeat(np.arange(len(others)), sizes), found, len(others))
    return common / (len(one) + sizes - common)


_FACTORS = mixed(np.arange(1, ROWS + 1, dtype="u8")) | np.uint64(1)


def _content(elements: np.ndarray) -> bytes:
    """A fingerprint of all elements."""
    return b"".join(int(mixed(elements ^ np.uint64(seed)).sum()).to_bytes(8, "little") for seed in (1, 2))


def bitmap(elements: np.ndarray) -> np.ndarray:
    """Bits that tell whether an odd number of elements fell on each. Every element that only one of two documents has flips one."""
    bits = BITMAP_WORDS * 64
    return np.packbits(np.bincount((elements % np.uint64(bits)).astype(int), minlength=bits) % 2 == 1).view("i8")


def _sketch(batches):
    for whole in batches:
        for start in range(0, len(whole), 256):
            batch = whole.slice(start, 256)
            elements = [weighted_elements(t or "") for t in batch.column(1).to_pylist()]
            content, bands = [_content(e) if len(e) else None for e in elements], [None] * len(elements)
            if some := [i for i, e in enumerate(elements) if len(e)]:
                groups = dart_signatures([elements[i] for i in some]).reshape(-1, BANDS, ROWS)
                keys = mixed((groups * _FACTORS).sum(2) + np.arange(BANDS, dtype="u8")).view("i8")
                for i, k in zip(some, keys, strict=True):
                    bands[i] = k
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(content, pa.binary()), pa.array(bands, pa.list_(pa.int64())),
                                              pa.array([len(e) for e in elements], pa.int64()), pa.array([bitmap(e) for e in elements], pa.list_(pa.int64()))],
                                             ["doc_id", "text_hash", "content", "bands", "weight", "bitmap"])


def _similar(threshold: float):
    """Compares the pairs of each tile. Rows come by tile, its texts (without v) before its pairs, and those by u."""

    def compare(batches):
        tile, held = None, {}
        for whole in batches:
            for start in range(0, len(whole), 256):
                batch = whole.slice(start, 256)
                near, others = [], []
                rows = list(zip(*(c.to_pylist() for c in batch.columns), strict=True))
                for i, (at, u, v, text) in enumerate(rows):
                    if at != tile:
                        tile, held = at, {}
                    if v is None:
                        held[u] = weighted_elements(text)
                        near.append(False)
                        continue
                    others.append(held[v])
                    if i + 1 == len(rows) or rows[i + 1][:2] != (at, u) or rows[i + 1][2] is None:
                        near.extend((similarities(held[u], others) >= threshold).tolist())
                        others = []
                yield batch.select(["u", "v"]).filter(pa.array(near, pa.bool_()))

    return compare


def _linked(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """The pairs (u, v) whose texts reach the threshold.

    Both ends' hashes deal the pairs to the tiles of a square. A tile gets each text once,
    however many of its pairs have it, and the square grows with the texts, so that a
    tile's share of them fits into a task.
    """
    pairs = saved(pairs)
    needed = saved(pairs.select(F.explode(F.array("u", "v")).alias("content")).distinct().join(nodes.select("content", "doc_id", "no_id", "weight"), "content"))
    side = MIN_SIDE + (needed.agg(F.sum("weight")).first()[0] or 0) // TILE_ELEMENTS
    texts = _texts(needed, docs)
    tile = F.pmod(F.xxhash64("u"), F.lit(side)) * side + F.pmod(F.xxhash64("v"), F.lit(side))
    tiled = pairs.select(tile.alias("tile"), "u", "v")
    places = tiled.select("tile", F.explode(F.array("u", "v")).alias("content")).distinct()
    held = places.join(texts, "content").select("tile", F.col("content").alias("u"), F.lit(None).cast("binary").alias("v"), "text")
    rows = held.union(tiled.withColumn("text", F.lit(None).cast("string"))).repartition(shuffle_partitions(docs.sparkSession), "tile")
    rows = rows.sortWithinPartitions("tile", F.col("v").isNotNull(), "u")
    return saved(rows.mapInArrow(_similar(threshold), "u binary, v binary"))


def _texts(needed: DataFrame, docs: DataFrame) -> DataFrame:
    """One text for each of the needed (saved) nodes."""
    same = F.col("id").eqNullSafe(F.col("doc_id"))
    texts = join_small(docs.select(F.col("doc_id").alias("id"), "text"), needed, same).select("content", "text")
    # Rows that repeat a doc_id with another text are told apart by what they contain.
    return texts.mapInArrow(_own_text, "content binary, text string").dropDuplicates(["content"])


def _elements(batches):
    """Every element of every text."""
    for whole in batches:
        for start in range(0, len(whole), 64):
            batch = whole.slice(start, 64)
            elements = [weighted_elements(t) for t in batch.column(1).to_pylist()]
            owner = np.repeat(np.arange(len(elements)), [len(e) for e in elements])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), pa.array(np.concatenate(elements).view("i8"))], ["content", "element"])


def _own_elements(needed: DataFrame, docs: DataFrame) -> DataFrame:
    """How many elements of each of these nodes (saved, with their weights) no other one of them has."""
    elements = _texts(needed, docs).mapInArrow(_elements, "content binary, element long")
    single = elements.groupBy("element").agg(F.count("*").alias("n"), F.min("content").alias("content")).where("n = 1")
    own = single.groupBy("content").agg(F.count("*").alias("own"))
    return saved(needed.select("content", "weight").join(own, "content", "left").withColumn("own", F.coalesce("own", F.lit(0))))


def _own_text(batches):
    for batch in batches:
        own = [c == _content(weighted_elements(t or "")) for c, t in zip(*(x.to_pylist() for x in batch.columns), strict=True)]
        yield batch.filter(pa.array(own, pa.bool_()))


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per row: doc_id, class_id (the class's smallest doc_id), class_size, kept and text_hash."""
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    rows = saved(docs.mapInArrow(_sketch, "doc_id long, text_hash long, content binary, bands array<long>, weight long, bitmap array<long>"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id")).alias("first")
    nodes = rows.where("content is not null").groupBy("content").agg(first, *[F.first(c).alias(c) for c in ("bands", "weight", "bitmap")])
    nodes = saved(nodes.select("content", "first.*", "bands", "weight", "bitmap"))
    placed = nodes.select("content", F.explode("bands").alias("bucket"))
    leaders = placed.groupBy("bucket").agg(F.min("content").alias("leader"), F.count("*").alias("n")).where("n > 1")
    shared = saved(placed.join(leaders.select("bucket", "leader"), "bucket"))

    stars = shared.where("content != leader").select(F.col("leader").alias("u"), F.col("content").alias("v")).distinct()
    links = _linked(stars, nodes, docs, threshold)
    links = links.union(_linked(_across(shared, components(links), nodes, docs, threshold), nodes, docs, threshold))
    classes = components(links)

    label = F.coalesce("component", "content")
    labelled = rows.select("doc_id", "text_hash", "content").join(classes.withColumnRenamed("node", "content"), "content", "left").withColumn("label", label)
    alone = labelled.where("label is null").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(1).cast("long").alias("class_size"), "text_hash")
    labelled = labelled.where("label is not null").select("doc_id", "text_hash", "label")
    sizes = labelled.groupBy("label").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    out = labelled.join(sizes.withColumnRenamed("label", "of"), F.col("label") == F.col("of")).select("doc_id", "class_id", "class_size", "text_hash").union(alone)
    return out.select("doc_id", "class_id", "class_size", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"), "text_hash")


def _across(shared: DataFrame, classes: DataFrame, nodes: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """Pairs of nodes that share a bucket but no class and may be similar, less those compared with the bucket's leader."""
    rows = shared.join(classes.withColumnRenamed("node", "content"), "content", "left").withColumn("class", F.coalesce("component", "content"))
    rows = saved(rows.select("bucket", "content", "leader", "class").where("content != leader"))

    def several_classes(rows: DataFrame) -> DataFrame:
        mixed_buckets = rows.groupBy("bucket").agg(F.min("class").alias("a"), F.max("class").alias("b")).where("a != b").select("bucket")
        return rows.join(mixed_buckets, "bucket", "left_semi")

    needed = saved(several_classes(rows).select("content").distinct().join(nodes.select("content", "doc_id", "no_id", "weight"), "content"))
    likely = _own_elements(needed, docs).where(F.col("weight") - F.col("own") >= threshold * F.col("weight"))
    rows = saved(several_classes(rows.join(likely, "content")).join(nodes.select("content", "bands", "bitmap"), "content"))
    one, two = (rows.select("bucket", *[F.col(c).alias(f"{c}_{side}") for c in ("class", "content", "weight", "own", "bands", "bitmap")]) for side in "uv")
    # Common elements are at most those that aren't a node's own; all elements are at least one node's and the other's own.
    common = F.least(F.col("weight_u") - F.col("own_u"), F.col("weight_v") - F.col("own_v"))
    either = F.greatest(F.col("weight_u") + F.col("own_v"), F.col("weight_v") + F.col("own_u"))
    may = (F.col("class_u") != F.col("class_v")) & (F.col("content_u") < F.col("content_v")) & (common >= threshold * either)
    apart = reduce(Column.__add__, [F.bit_count(F.col("bitmap_u")[i].bitwiseXOR(F.col("bitmap_v")[i])) for i in range(BITMAP_WORDS)])
    both = F.col("weight_u") + F.col("weight_v")
    may &= (both - apart) / (both + apart) >= threshold
    # Of the buckets that both nodes are in, the first one makes the pair.
    may &= F.array_min(F.array_intersect("bands_u", "bands_v")) == F.col("of")
    pairs = one.withColumnRenamed("bucket", "of").join(two, (F.col("of") == F.col("bucket")) & may)
    return pairs.select(F.col("content_u").alias("u"), F.col("content_v").alias("v"))


def keep_one(docs: DataFrame) -> DataFrame:
    """One document of each class of near duplicates, with all columns.

    Rows are told apart by doc_id and text together: another text under the same id stays, and a near copy without an id goes.
    """
    dropped = near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("id"), "text_hash").distinct()
    marked = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("of"), F.xxhash64("text").alias("hash"))
    same = F.col("of").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("text_hash"))
    return marked.join(dropped, same, "left_anti").select("doc.*")
