"""Column expressions and table helpers that the corpus operations share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.plans.workspace import workspace_root

#: White space: the space and the control characters from tab to carriage return.
SPACES = " \t\n\x0b\x0c\r"

#: The most rows that a table may have to be sent whole to every executor.
BROADCAST_ROWS = 100_000


def whole_text(column: str = "text") -> Column:
    """The text, or an empty one for null."""
    return F.coalesce(F.col(column), F.lit(""))


def without(text: Column, characters: str) -> Column:
    """The text less all of the given characters. Replacing them one by one is a plain byte search each."""
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def words(text: Column) -> Column:
    """The runs of characters other than SPACES."""
    for c in SPACES[1:]:
        text = F.replace(text, F.lit(c), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def saved(df: DataFrame) -> DataFrame:
    """The table written to the shared checkpoint folder, so lost executors cost no recomputation."""
    workspace_root(df.sparkSession)
    return df.checkpoint()


def join_small(df: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join with a saved table: sent whole to the executors up to BROADCAST_ROWS rows, else shuffled."""
    fits = small.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return df.join(F.broadcast(small) if fits else small, on, how)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
