"""Exact duplicates by a tree of merges over sorted digest runs.

Texts are equal when they agree after white space is deleted; equality is decided by
SHA-256 and length. Every input partition first makes a run: its digests in order, each
with the best row so far and a count. The partitions then exchange runs in binomial
rounds: in round r, partitions whose numbers agree above the lowest r * BITS bits merge
their runs, 2**BITS at a time. A merge sorts by digest and folds neighbours that are
equal, so a text with any number of copies is one entry per run from the first merge on,
and every level keeps the best row seen in its part of the input. Spark deals the digests
of a merge over many tasks; no run has to fit into one.

The row with most characters in the original text stays, then the smallest doc_id.

Defined results: null counts as an empty text; a null doc_id comes after all others; of
rows equal in doc_id too, one stays; further columns are ignored; an empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.text import SPACES, saved, whole_text, without

#: log2 of the runs that one merge takes.
BITS = 4


def text_digests(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, its place in the input, the digest and length of the bare text, and the original length."""
    df = docs.select("doc_id", whole_text().alias("text")).withColumn("bare", without(F.col("text"), SPACES))
    return df.select(
        "doc_id",
        F.monotonically_increasing_id().alias("row"),
        F.spark_partition_id().alias("run"),
        F.unhex(F.sha2("bare", 256)).alias("digest"),
        F.length("bare").alias("bare_chars"),
        F.length("text").alias("chars"),
    )


def merge_runs(digests: DataFrame, n_runs: int, bits: int = BITS) -> DataFrame:
    """One row per distinct text: digest, bare_chars, the best row and the number of rows."""
    # Smallest first: most characters, then doc_id (null last), then place in the input.
    order = F.struct((-F.col("chars")).alias("chars"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    runs = digests.select("run", "digest", "bare_chars", order.alias("best"), F.lit(1).cast("long").alias("n"))
    rounds = 1
    while n_runs > 1 << (rounds * bits):
        rounds += 1
    for _ in range(rounds):
        runs = (runs.withColumn("run", F.shiftright("run", bits)).groupBy("run", "digest", "bare_chars")
                .agg(F.min("best").alias("best"), F.sum("n").alias("n")))
    return runs.drop("run")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per row of the input: doc_id, keep_id, group_size, kept and text_sha256 of the bare text."""
    digests = text_digests(docs)
    n_runs = max(1, digests.rdd.getNumPartitions())
    digests = saved(digests)
    best = merge_runs(digests, n_runs).select(
        "digest", "bare_chars", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row"), F.col("n").alias("group_size"))
    return digests.join(best, ["digest", "bare_chars"]).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"), F.col("chars").alias("n_chars"))


def keep_first(docs: DataFrame) -> DataFrame:
    """The rows that stay, with all their columns."""
    kept = duplicate_groups(docs).where("kept").select(F.col("doc_id").alias("keep_id"), "text_sha256", "n_chars")
    marked = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), F.length(whole_text()).alias("chars"),
                         F.sha2(without(whole_text(), SPACES), 256).alias("sha"))
    same = F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("sha") == F.col("text_sha256")) & (F.col("chars") == F.col("n_chars"))
    # Rows that repeat a doc_id with its text are one document.
    return marked.join(kept, same, "left_semi").dropDuplicates(["id", "sha"]).select("doc.*")
