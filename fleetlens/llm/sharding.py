"""Shards of bounded size by extendible hashing.

A directory is indexed by the leading bits of a document's hash. A bucket whose documents
exceed the byte limit splits on one more bit, the others stay as they are, until every
bucket fits. Only sums by hash prefix are needed for this: each level of the directory
takes LEVEL_BITS further bits of the buckets that were still too large, so rows of
settled buckets are not read again.

A shard holds whole documents. A document above the limit, or rows that share one hash
(repeats of a row), can't be split further and make a shard of their own that exceeds it.

Defined results: a null text has 0 bytes; rows that repeat both doc_id and text stay
together; further columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.text import join_small, saved, whole_text

SHARD_BYTES = 64 << 20
LEVEL_BITS = 12
HASH_BITS = 60


def _row_hash() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.xxhash64(whole_text())), 64 - HASH_BITS)


def hashed_rows(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.octet_length(whole_text()).cast("long").alias("n_bytes"), _row_hash().alias("hash"))


def split_cells(cells: DataFrame, start: int, stop: int, limit: int) -> DataFrame:
    """Finds each cell's bucket: cells (prefix of `stop` bits, n_bytes) inside buckets of `start` bits that are too large.

    Returns cell, depth and bucket (the first `depth` bits), shard_bytes, and open: still too large at `stop` bits.
    """
    depths = F.explode(F.sequence(F.lit(start), F.lit(stop))).alias("depth")
    at = cells.select("cell", "n_bytes", depths).withColumn("bucket", F.expr(f"shiftright(cell, {stop} - depth)"))
    sums = at.groupBy("depth", "bucket").agg(F.sum("n_bytes").alias("shard_bytes"))
    fits = (F.col("shard_bytes") <= limit) | (F.col("depth") == stop)
    found = at.drop("n_bytes").join(sums.where(fits), ["depth", "bucket"]).groupBy("cell").agg(
        F.min(F.struct("depth", "bucket", "shard_bytes")).alias("x"))
    return found.select("cell", "x.*", (F.col("x.shard_bytes") > limit).alias("open"))


def assign_shards(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Per row: doc_id, n_bytes, shard (the hash prefix as a string of bits), its depth, shard_bytes and the hash that decides."""
    rows = saved(hashed_rows(docs))
    done, left = [], rows
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    if total <= shard_bytes:
        return _named(rows.withColumns({"depth": F.lit(0), "bucket": F.lit(0).cast("long"), "shard_bytes": F.lit(total)}))
    for start in range(0, HASH_BITS, LEVEL_BITS):
        stop = start + LEVEL_BITS
        keyed = left.withColumn("cell", F.shiftright("hash", HASH_BITS - stop))
        directory = saved(split_cells(keyed.groupBy("cell").agg(F.sum("n_bytes").alias("n_bytes")), start + 1, stop, shard_bytes))
        placed = join_small(keyed, directory, "cell").drop("cell")
        last = stop == HASH_BITS
        done.append(placed.where(F.lit(last) | ~F.col("open")).drop("open"))
        if last or directory.where("open").isEmpty():
            break
        left = placed.where("open").select(*rows.columns)
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return _named(out)


def _named(rows: DataFrame) -> DataFrame:
    shard = F.when(F.col("depth") == 0, F.lit("all")).otherwise(F.expr("lpad(bin(bucket), depth, '0')"))
    return rows.select("doc_id", "n_bytes", shard.alias("shard"), "depth", "shard_bytes", "hash")


def write_shards(docs: DataFrame, path: str, shard_bytes: int = SHARD_BYTES) -> None:
    """Writes the documents as Parquet, one folder ``shard=...`` each; every shard is one task's work."""
    shards = assign_shards(docs, shard_bytes).select("hash", "shard").distinct()
    rows = docs.select(F.struct("*").alias("doc"), _row_hash().alias("hash")).join(shards, "hash").select("doc.*", "shard")
    rows.repartition("shard").write.partitionBy("shard").parquet(path)
