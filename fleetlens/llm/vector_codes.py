"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

Components become whole numbers (1024ths, rounded down), so distances are exact and results don't
depend on the machine or on the partitions. Matrix products run in floating point on pieces
of these numbers that are short enough for all sums to stay below 2^53; the pieces' products are put
together as 64-bit integers.

Dropped are vectors that are null or empty, that hold a null, a non-finite component or one
of ``LARGEST`` or more in size (its squares would not fit into 64 bits), and those whose length
differs from that of the first vector by id. A length that the number of parts doesn't divide is filled up with
zeros. Rows that repeat an id each get their code; equal distances go to the lower entry. An empty table has no codes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.text import join_small, saved
from fleetlens.plans.session import ship_package

#: Components are counted in units of 1 / SCALE.
SCALE = 1024

#: Components at or beyond this size are not encoded.
LARGEST = 2.0**17

#: Vectors that are compared with the codebooks in one step.
ROWS_AT_ONCE = 4096


@dataclass(frozen=True)
class Codebooks:
    """Whole-number entries by part, entry and position within the part; ``length`` is that of the vectors."""

    entries: np.ndarray
    length: int

    def digest(self) -> str:
        """SHA-256 of all numbers in order, written in decimal with commas between them."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot products of the rows of ``a`` and of ``b``, both int64, as int64."""
    bits = (52 - a.shape[1].bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    for i, x in enumerate(_limbs(a, bits)):
        for j, y in enumerate(_limbs(b, bits)):
            total += (x @ y.T).astype(np.int64) << bits * (i + j)
    return total


def _limbs(numbers: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """Pieces of so many bits, lowest first, as floating-point numbers. The last one carries the sign."""
    while numbers.size and np.abs(numbers).max() >= 1 << bits:
        yield (numbers & ((1 << bits) - 1)).astype(np.float64)
        numbers = numbers >> bits
    yield numbers.astype(np.float64)


def _nearest(part: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row and its squared distance."""
    rest = (entries * entries).sum(axis=1) - 2 * exact_products(part, entries)
    best = rest.argmin(axis=1)
    return best, rest[np.arange(len(part)), best] + (part * part).sum(axis=1)


def _whole_numbers(vectors: pa.Array, parts: int) -> np.ndarray:
    """Vectors of one length as whole numbers: by vector, part and position."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    flat = np.pad(np.floor(flat * SCALE).astype(np.int64), ((0, 0), (0, -flat.shape[1] % parts)))
    return flat.reshape(len(vectors), parts, -1)


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector can be encoded, as ``vec_id``, ``vector`` and ``label``."""
    vector = F.col(column)
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    rows = vectors.where(fits & (F.size(vector) > 0)).select("vec_id", vector.alias("vector"), "label")
    first = rows.agg(F.min_by(F.size("vector"), F.struct(F.col("vec_id").isNull(), "vec_id", "vector")).alias("n")).first()["n"]
    return rows.where(F.size("vector") == (first or 0))


def learn_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> Codebooks:
    """Codebooks from all usable vectors: from the first ones by id, in each round every entry becomes the mean of its parts.

    What reaches the driver are sums for each entry, whatever the number of vectors.
    """
    ship_package(vectors.sparkSession)
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    if not len(first):
        return Codebooks(np.zeros((parts, 0, 0), np.int64), 0)
    start = first["vector"].combine_chunks()
    books = _whole_numbers(start, parts).transpose(1, 0, 2)
    for _ in range(rounds):
        books = _means(vectors, books)
    return Codebooks(books, len(start[0]))


def _means(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    parts, _, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                numbers = _whole_numbers(batch.column(0).slice(at, ROWS_AT_ONCE), parts)
                for p in range(parts):
                    best, _ = _nearest(numbers[:, p], books[p])
                    order = np.argsort(best, kind="stable")
                    used, begins = np.unique(best[order], return_index=True)
                    total[p, used] += np.add.reduceat(numbers[order, p], begins)
                    count[p] += np.bincount(best, minlength=len(count[p]))
        p, entry = np.nonzero(count)
        place = np.tile(np.arange(width), len(p))
        p, entry = np.repeat(p, width), np.repeat(entry, width)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (p, entry, place, total[p, entry, place], count[p, entry])],
                                         ["part", "entry", "place", "total", "count"])

    shares = vectors.select("vector").mapInArrow(sums, "part long, entry long, place long, total long, count long")
    found = shares.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("count").alias("count")).toArrow()
    part, entry, place, total, count = (c.to_numpy() for c in found.columns)
    books = books.copy()
    books[part, entry, place] = total // count
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (an entry's number for each part) and ``error`` (the summed squared distances)."""
    ship_package(vectors.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                numbers = _whole_numbers(rows.column("vector"), len(books.entries))
                codes, errors = zip(*[_nearest(numbers[:, p], entries) for p, entries in enumerate(books.entries)])
                code = pa.FixedSizeListArray.from_arrays(pa.array(np.stack(codes, axis=1).ravel().astype(np.int32)), len(codes))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("vec_id"), rows.column("label"), code.cast(pa.list_(pa.int32())), pa.array(sum(errors))],
                    ["vec_id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    return vectors.mapInArrow(encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code array<int>, error long")


def with_label_errors(coded: DataFrame) -> DataFrame:
    """Adds ``label_error``, the error summed over all rows of the same label; rows without a label count together."""
    coded = saved(coded.withColumns({"unlabelled": F.col("label").isNull(), "group": F.coalesce(F.col("label").cast("string"), F.lit(""))}))
    totals = saved(coded.groupBy("unlabelled", "group").agg(F.sum("error").alias("label_error")))
    return join_small(coded, totals, ["unlabelled", "group"]).drop("unlabelled", "group")
