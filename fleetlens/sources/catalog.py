"""Catalog of the five text tables and their quality reports."""

from __future__ import annotations

from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.timeparse import parse_export_timestamp
from fleetlens.sources.text_tables import (
    TEXT_TABLES,
    read_text_table,
    table_path,
    try_load_typed,
)

TABLE_ORDER = ["routes", "route_stops", "traffic_segments", "weather_observations", "historical_delay_stats"]

CATALOG_SCHEMA = "table_name string, present boolean, rows bigint, columns int"


def load_tables(spark: SparkSession, data_dir: str, register: bool = True) -> dict[str, DataFrame | None]:
    """Typed tables by name (None when absent); present ones are registered as temp views."""
    tables = {name: try_load_typed(spark, data_dir, name) for name in TABLE_ORDER}
    if register:
        for name, df in tables.items():
            if df is not None:
                df.createOrReplaceTempView(name)
    return tables


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per table: whether it is present, its rows (repeats included) and columns.

    A missing stops table raises; other tables may be absent. Counting is one
    aggregate job per present table, unioned into a single plan.
    """
    tables = load_tables(spark, data_dir)
    parts = []
    for name in TABLE_ORDER:
        df = tables[name]
        if df is None:
            parts.append(
                spark.range(1).select(
                    F.lit(name).alias("table_name"), F.lit(False).alias("present"),
                    F.lit(0).cast("bigint").alias("rows"), F.lit(0).cast("int").alias("columns"),
                )
            )
        else:
            parts.append(
                df.agg(F.count(F.lit(1)).alias("rows")).select(
                    F.lit(name).alias("table_name"), F.lit(True).alias("present"),
                    F.col("rows").cast("bigint"), F.lit(len(df.columns)).cast("int").alias("columns"),
                )
            )
    return reduce(DataFrame.unionByName, parts)


def _type_family(dt: T.DataType) -> str:
    if isinstance(dt, (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType,
                       T.DecimalType)):
        return "numeric"
    if isinstance(dt, T.StringType):
        return "text"
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return "time"
    return "other"


KEY_FEATURES = [
    "time_of_day_category", "weather_severity_index", "distance_to_next_stop", "congestion_delay_factor",
    "weight_per_package",
]


def profile(df: DataFrame, name: str, key_features: bool = False) -> DataFrame:
    """Rows, columns, null cells and column counts per type family of one table."""
    fams = [_type_family(f.dataType) for f in df.schema.fields]
    nulls = [F.count_if(F.col(f"`{c}`").isNull()) for c in df.columns]
    null_total = reduce(lambda a, b: a + b, nulls) if nulls else F.lit(0)
    present = F.lit(all(c in df.columns for c in KEY_FEATURES)) if key_features else F.lit(None).cast("boolean")
    return df.agg(F.count(F.lit(1)).alias("rows"), null_total.cast("bigint").alias("null_cells")).select(
        F.lit(name).alias("table_name"),
        F.col("rows").cast("bigint"),
        F.lit(len(df.columns)).cast("int").alias("columns"),
        "null_cells",
        F.lit(fams.count("numeric")).cast("int").alias("numeric_columns"),
        F.lit(fams.count("text")).cast("int").alias("text_columns"),
        F.lit(fams.count("time")).cast("int").alias("time_columns"),
        present.alias("key_features_present"),
    )


def table_profile(tables: dict[str, DataFrame | None], features: DataFrame | None) -> DataFrame:
    parts = [profile(df, name) for name, df in tables.items() if df is not None]
    if features is not None:
        parts.append(profile(features, "features", key_features=True))
    return reduce(DataFrame.unionByName, parts)


def parse_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per timestamp column of the text tables: non-empty cells and those that failed to parse.

    One aggregate per table over its raw text; white space alone counts as empty.
    """
    parts = []
    for name in ["routes", "route_stops", "traffic_segments", "weather_observations"]:
        spec = TEXT_TABLES[name]
        try:
            raw = read_text_table(spark, table_path(data_dir, name))
            raw.schema
        except (PySparkException, Py4JJavaError, OSError):
            if spec.required:
                raise
            raw = None
        cols = [c for c in spec.timestamp_columns if raw is not None and c in raw.columns]
        absent = [(name, c, 0, 0) for c in spec.timestamp_columns if c not in cols]
        if absent:
            parts.append(spark.createDataFrame(absent, "table_name string, column_name string, nonempty bigint, failed bigint"))
        if not cols:
            continue
        aggs = []
        for c in cols:
            text = F.col(c)
            nonempty = text.isNotNull() & (F.trim(F.regexp_replace(text, r"\s", " ")) != "")
            aggs += [
                F.count_if(nonempty).alias(f"{c}__n"),
                F.count_if(nonempty & parse_export_timestamp(text).isNull()).alias(f"{c}__f"),
            ]
        counted = raw.agg(*aggs)
        stacked = counted.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("nonempty"),
                                 F.col(f"{c}__f").alias("failed"))
                        for c in cols
                    ]
                )
            ).alias("s")
        )
        parts.append(
            stacked.select(
                F.lit(name).alias("table_name"), "s.column_name",
                F.col("s.nonempty").cast("bigint").alias("nonempty"),
                F.col("s.failed").cast("bigint").alias("failed"),
            )
        )
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("share_failed", F.try_divide(F.col("failed").cast("double"), F.col("nonempty")))
