"""Removes passages that stand in an earlier document, by sorting a cover of all suffixes.

Two texts share a passage of LENGTH bytes where two of their suffixes agree in so many
bytes. Sorting every suffix isn't needed to find these. As with a difference cover, a
sample of positions is chosen such that each passage holds one at the same place in every
copy, and the sampled suffixes are sorted and named first:

1. A position is in the cover if the hash of its first CORE bytes is the least of some
   run of LENGTH - CORE + 1 positions. The hash is its name. Names are sorted, and those
   that only one document has are dropped.
2. The remaining suffixes belong to the sampled position that their passage holds. Those
   of names that are left are sorted by name and document, and each is compared with the
   ones before it, on all its LENGTH bytes.

A cover by fixed offsets needs three times as many positions for passages this short.

Copies of a whole text are settled beforehand. In the second sort, rows come in order of
document, so only the distinct passages of one name are held at a time.

Defined results: a null text is empty; texts below LENGTH bytes lose nothing; a null doc_id
comes after all others; rows that share a doc_id are no earlier documents of each other;
further columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.partitions import shuffle_partitions
from fleetlens.llm.hashing import running_sums, stretch_hashes
from fleetlens.llm.text import join_small, saved, whole_text
from fleetlens.plans.session import ship_package

LENGTH = 50
CORE = 20
_RUN = LENGTH - CORE + 1
_LAST = (1 << 63) - 1
#: Names keep the lower 40 bits of their hash, which makes their shuffle smaller. Passages that share one by chance are told apart later.
_NAME = np.uint64((1 << 40) - 1)


def cover(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sampled positions of a text of at least LENGTH bytes: their names, and the first passage and number of passages of each."""
    sums, at = running_sums(data), np.arange(len(data) - CORE + 1)
    least = stretch_hashes(sums, at, at + CORE)
    names, where, reach = least, at, 1
    while reach < _RUN:  # the leftmost least hash of ever longer runs
        step = min(reach, _RUN - reach)
        later = least[step:] < least[:-step]
        least = np.where(later, least[step:], least[:-step])
        where = np.where(later, where[step:], where[:-step])
        reach += step
    first = np.flatnonzero(np.concatenate(([True], where[1:] != where[:-1])))
    return (names[where[first]] & _NAME).view("i8"), first, np.diff(np.append(first, len(where)))


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), "u1")


def _names(batches):
    """name, doc and text hash for each name of each document."""
    for batch in batches:
        out = [np.unique(cover(d)[0]) if len(d := _bytes(t)) >= LENGTH else np.zeros(0, "i8") for t in batch.column(2).to_pylist()]
        sizes = [len(x) for x in out]
        doc, copy = (np.repeat(batch.column(i).to_numpy(), sizes) for i in (0, 1))
        for i in range(0, sum(sizes), 1 << 18):
            part = slice(i, i + (1 << 18))
            yield pa.RecordBatch.from_arrays([pa.array(x[part]) for x in (np.concatenate(out), doc, copy)], ["name", "doc", "copy"])


def _repeated(batches):
    """The rows whose name stands in another row too. They come in order of name."""
    held, joined = None, False  # the last row so far, and whether the one before it has its name
    for batch in batches:
        if not len(batch):
            continue
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        name = batch.column(0).to_numpy()
        same = name[1:] == name[:-1]
        use = np.concatenate(([joined], same)) | np.concatenate((same, [False]))
        yield batch.slice(0, len(name) - 1).filter(pa.array(use[:-1]))
        held, joined = batch.slice(len(name) - 1), bool(same[-1] if len(same) else joined)
    if joined:
        yield held


def _passages(batches):
    """For every repeated name of a document the stretch of text that holds its passages."""
    shape = pa.schema([("name", pa.int64()), ("doc", pa.int64()), ("copy", pa.int64()), ("start", pa.int64()), ("stretch", pa.binary())])
    for batch in batches:
        for doc, copy, text, wanted in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            data = _bytes(text)
            name, first, n = cover(data)
            use = np.isin(name, np.array(wanted))
            raw = data.tobytes()
            stretches = [raw[a : a + k + LENGTH - 1] for a, k in zip(first[use].tolist(), n[use].tolist(), strict=True)]
            size = len(stretches)
            yield pa.RecordBatch.from_arrays([pa.array(name[use]), pa.array([doc] * size, pa.int64()), pa.array([copy] * size, pa.int64()),
                                              pa.array(first[use]), pa.array(stretches, pa.binary())], schema=shape)


def _earlier(batches):
    """The passages (as bits of each stretch) that an earlier document has. Rows come in order of name and doc."""
    last, seen, owners = None, np.zeros(0, "u8"), np.zeros(0, "i8")
    for batch in batches:
        if not len(batch):
            continue
        stretches = batch.column(4).to_pylist()
        sizes = np.array([len(s) for s in stretches])
        begins = np.cumsum(sizes) - sizes
        n = sizes - LENGTH + 1
        row = np.repeat(np.arange(len(n)), n)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        at = begins[row] + offset
        keys = stretch_hashes(running_sums(np.frombuffer(b"".join(stretches), "u1")), at, at + LENGTH)
        names, docs = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        if names[0] != last:
            seen, owners = seen[:0], owners[:0]
        all_keys, all_docs = np.concatenate((seen, keys)), np.concatenate((owners, docs[row]))
        unique, first, which = np.unique(all_keys, return_index=True, return_inverse=True)
        found = (all_docs[first][which] < all_docs)[len(seen) :]
        bits = np.zeros(len(n), "i8")
        np.bitwise_or.at(bits, row[found], 1 << offset[found])
        yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), batch.column(3), pa.array(bits)],
                                         ["doc", "copy", "start", "bits"]).filter(pa.array(bits != 0))
        # What the last name has so far may go on in the next batch.
        own = np.concatenate((np.full(len(seen), names[0] == names[-1]), names[row] == names[-1]))[first]
        last, seen, owners = names[-1], unique[own], all_docs[first][own]


def _removed(batches):
    shape = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())])
    for batch in batches:
        rows = []
        for doc_id, text, copied, found in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            data = _bytes(text)
            change = np.zeros(len(data) + 1, int)
            if copied and len(data) >= LENGTH:
                change[0], change[-1] = 1, -1
            elif found:
                bits = np.array([f["bits"] for f in found])
                starts = (np.array([f["start"] for f in found])[:, None] + np.arange(_RUN))[(bits[:, None] >> np.arange(_RUN)) & 1 == 1]
                np.add.at(change, starts, 1)
                np.add.at(change, starts + LENGTH, -1)
            gone = np.cumsum(change)[:-1] > 0
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((doc_id, len(data), int(gone.sum()), spans, hashlib.sha256(data[~gone].tobytes()).hexdigest()))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), shape, strict=True)], schema=shape)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and kept_sha256 of what remains."""
    spark = docs.sparkSession
    ship_package(spark)
    parts = shuffle_partitions(spark)
    digest = F.md5(whole_text()).alias("digest")
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc")
    ids = saved(docs.select(doc, digest))
    # Rows of one doc_id with different texts are told apart by a hash, all others have 0 there.
    twins = saved(ids.groupBy("doc").agg(F.min("digest").alias("a"), F.max("digest").alias("b")).where("a != b").select("doc", F.lit(True).alias("twin")))

    def marked(df: DataFrame) -> DataFrame:
        if twins.isEmpty():
            return df.withColumn("copy", F.lit(0).cast("long"))
        return join_small(df, twins, "doc", "left").withColumn("copy", F.when(F.col("twin"), F.xxhash64("digest")).otherwise(0)).drop("twin")

    first = ids.groupBy("digest").agg(F.min("doc").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    copies = saved(marked(ids.join(first, "digest").where("doc > first").select("doc", "digest")).select("doc", "copy").distinct())
    # Both joins with the texts have the same columns and keys, so Spark shuffles the texts once.
    rows = marked(docs.select(doc, whole_text().alias("text"), digest)).select("doc", "copy", "text")

    originals = join_small(rows, copies, ["doc", "copy"], "left_anti").select("doc", "copy", "text")
    names = originals.mapInArrow(_names, "name long, doc long, copy long").repartition(parts, "name").sortWithinPartitions("name")
    repeated = names.mapInArrow(_repeated, "name long, doc long, copy long").groupBy("doc", "copy").agg(F.collect_list("name").alias("names"))
    stretches = rows.join(repeated, ["doc", "copy"]).select("doc", "copy", "text", "names").mapInArrow(
        _passages, "name long, doc long, copy long, start long, stretch binary")
    found = stretches.repartition(parts, "name").sortWithinPartitions("name", "doc").mapInArrow(_earlier, "doc long, copy long, start long, bits long")
    found = found.groupBy("doc", "copy").agg(F.collect_list(F.struct("start", "bits")).alias("found"))
    marks = found.join(copies.withColumn("copied", F.lit(True)), ["doc", "copy"], "full_outer")
    out = rows.join(marks, ["doc", "copy"], "left").select(F.nullif("doc", F.lit(_LAST)).alias("doc_id"), "text", "copied", "found")
    return out.mapInArrow(_removed, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
