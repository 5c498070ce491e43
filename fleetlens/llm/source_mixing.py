"""Mixes sources to target weights by nested hash thresholds, without sorting documents.

Every source gets a share of the corpus by its weight, up to MAX_REPEATS times its own
size; what exceeds that is shared again among the rest. A source then takes whole passes
over its documents, and for the rest of its target the documents whose hash lies below a
threshold. Thresholds come from histograms: sizes are summed by source and hash bucket,
the bucket in which the running sum reaches the budget is refined into finer buckets, and
so on. Only the boundary bucket is read again, and a threshold is a number, so the final
selection is a plain filter. A larger budget always takes a superset of a smaller one.

Defined results: a null text has size 0; the null source is the last source; rows that
repeat a doc_id are taken together; a null doc_id hashes like any other value; further
columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.text import join_small, saved, whole_text, words

#: Weights of the sources in order of name, repeating.
WEIGHTS = (5, 2, 1)
#: The most times that a document is taken.
MAX_REPEATS = 3
#: Each histogram splits a bucket into 2**BUCKET_BITS finer ones, LEVELS times.
BUCKET_BITS = 10
LEVELS = 4
SEED = 20_011


def mix_hash(doc_id: Column) -> Column:
    """A document's fixed place in [0, 2**(BUCKET_BITS * LEVELS))."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(SEED)), 64 - BUCKET_BITS * LEVELS)


def document_sizes(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", F.size(words(whole_text())).cast("long").alias("size"), mix_hash(F.col("doc_id")).alias("place"))


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: source, source_size and target.

    With sources in order of size per weight, those that reach their limit come first, so
    running sums decide the sharing in one pass over the sources (never over documents).
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    number = (F.row_number().over(by_name) - 1) % len(weights)
    df = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), number + 1))
    df = df.withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    df = df.withColumn("level", left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    # The first source below its limit fixes the share per unit of weight for itself and all after it.
    free = F.when(F.col("limit") > F.col("level") * F.col("weight"), F.col("limit") / F.col("weight"))
    df = df.withColumn("level", F.min_by("level", free).over(everything))
    target = F.least(F.col("limit"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return df.select("source", "source_size", target.alias("target"))


def mixing_plan(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """One row per source: targets, the whole passes over it, and the hash threshold for one more copy."""
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    plan = saved(targets.withColumn("passes", passes.cast("int"))
                 .withColumn("budget", F.col("target") - F.col("passes") * F.col("source_size"))
                 .withColumn("bucket", F.lit(0).cast("long")).withColumn("id", F.xxhash64("source", F.col("source").isNull())))
    rows = sizes.select(F.xxhash64("source", F.col("source").isNull()).alias("id"), "place", "size")
    for level in range(1, LEVELS + 1):
        shift = BUCKET_BITS * (LEVELS - level)
        edge = plan.select("id", F.col("bucket").alias("parent"), "budget")
        inside = join_small(rows, edge, "id").where(F.shiftright("place", shift + BUCKET_BITS) == F.col("parent"))
        histogram = inside.groupBy("id", F.shiftright("place", shift).alias("bucket")).agg(
            F.sum("size").alias("size"), F.first("budget").alias("budget"))
        upto = Window.partitionBy("id").orderBy("bucket")
        histogram = histogram.withColumn("taken", F.sum("size").over(upto) - F.col("size"))
        # The last bucket that starts within the budget is the one that the next level refines.
        found = histogram.where(F.col("taken") <= F.col("budget")).groupBy("id").agg(
            F.max_by(F.struct("bucket", (F.col("budget") - F.col("taken")).alias("budget"), "size"), "bucket").alias("edge"))
        after = plan.drop("bucket", "budget", "edge_size").join(found, "id", "left")
        plan = saved(after.select(*[c for c in after.columns if c != "edge"], F.coalesce("edge.bucket", F.lit(0)).alias("bucket"),
                                  F.coalesce("edge.budget", F.lit(0.0)).alias("budget"), F.coalesce("edge.size", F.lit(0)).alias("edge_size")))
    # What is left in the finest bucket is one document, or rows of one hash: taken if that comes nearer to the budget.
    whole = (2 * F.col("budget") > F.col("edge_size")).cast("long")
    return saved(plan.select("source", "source_size", "target", "passes", (F.col("bucket") + whole).alias("threshold"), "id"))


def mix_sources(docs: DataFrame, weights: tuple = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per row: doc_id, source, size, source_size, target, copies (times that the mix takes it) and taken (its words)."""
    sizes = saved(document_sizes(docs))
    plan = mixing_plan(sizes, source_targets(sizes, weights, max_repeats))
    rows = sizes.withColumn("id", F.xxhash64("source", F.col("source").isNull()))
    df = join_small(rows, plan.drop("source"), "id").withColumn("copies", _copies(F.col("place")))
    return df.select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def _copies(place: Column) -> Column:
    return F.col("passes") + (place < F.col("threshold")).cast("int")


def take_mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with all its columns."""
    sizes = saved(document_sizes(docs))
    plan = mixing_plan(sizes, source_targets(sizes)).select("id", "passes", "threshold")
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("source", F.col("source").isNull()).alias("id"), mix_hash(F.col("doc_id")).alias("place"))
    copies = join_small(rows, plan, "id").select("doc", _copies(F.col("place")).alias("copies")).where("copies > 0")
    return copies.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
