"""The fleet's five text exports: reading, tolerant typing, catalog and quality reports.

Every export carries all columns as text (CSV, or Parquet holding strings). Typing
is one ``select`` of tolerant casts: a bad cell becomes null, its row stays, and
repeated rows stay. Declared columns that are absent are skipped and undeclared
columns pass through unchanged, so a partial export still types.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.timeparse import parse_export_timestamp

# Column kinds of the typed tables.
ID, CAT, TS, INT, FLAG, NUM = "id", "category", "timestamp", "int", "flag", "number"


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, str], ...]
    required: bool = False

    @property
    def timestamp_columns(self) -> list[str]:
        return [c for c, k in self.columns if k == TS]


ROUTES = TableSpec(
    "routes",
    (
        ("route_id", ID), ("vehicle_id", ID), ("vehicle_type", CAT), ("driver_id", ID),
        ("num_stops", INT), ("departure_planned", TS), ("departure_actual", TS),
        ("total_distance_km", NUM), ("planned_duration_min", NUM), ("actual_duration_min", NUM),
        ("total_delay_min", NUM), ("on_time_delivery_rate", NUM), ("weather_condition", CAT),
        ("temperature_c", NUM), ("precipitation_mm", NUM), ("wind_speed_kmh", NUM),
        ("humidity_pct", NUM), ("visibility_km", NUM), ("traffic_level", CAT),
        ("road_incident", FLAG), ("incident_severity", NUM), ("overall_delay_factor", NUM),
    ),
)

ROUTE_STOPS = TableSpec(
    "route_stops",
    (
        ("route_id", ID), ("stop_sequence", INT), ("stop_id", ID), ("latitude", NUM),
        ("longitude", NUM), ("distance_from_prev_km", NUM), ("road_type", CAT),
        ("planned_arrival", TS), ("actual_arrival", TS), ("time_window_open", TS),
        ("time_window_close", TS), ("planned_service_min", NUM), ("actual_service_min", NUM),
        ("planned_travel_min", NUM), ("actual_travel_min", NUM), ("delay_at_stop_min", NUM),
        ("missed_time_window", FLAG), ("delay_probability", NUM), ("package_count", INT),
        ("package_weight_kg", NUM),
    ),
    required=True,
)

TRAFFIC_SEGMENTS = TableSpec(
    "traffic_segments",
    (
        ("reading_id", ID), ("segment_id", ID), ("center_lat", NUM), ("center_lon", NUM),
        ("road_type", CAT), ("hour_of_day", INT), ("day_of_week", INT), ("is_rush_hour", FLAG),
        ("is_weekend", FLAG), ("free_flow_speed_kmh", NUM), ("current_speed_kmh", NUM),
        ("congestion_ratio", NUM), ("traffic_level", CAT), ("incident_reported", FLAG),
        ("avg_vehicle_count_per_min", NUM), ("timestamp", TS),
    ),
)

WEATHER_OBSERVATIONS = TableSpec(
    "weather_observations",
    (
        ("obs_id", ID), ("timestamp", TS), ("latitude", NUM), ("longitude", NUM),
        ("weather_condition", CAT), ("temperature_c", NUM), ("feels_like_c", NUM),
        ("precipitation_mm", NUM), ("precipitation_type", CAT), ("wind_speed_kmh", NUM),
        ("wind_direction_deg", NUM), ("humidity_pct", NUM), ("pressure_hpa", NUM),
        ("visibility_km", NUM), ("cloud_cover_pct", NUM), ("uv_index", NUM),
        ("road_surface_condition", CAT), ("delay_risk_score", NUM),
    ),
)

HISTORICAL_DELAY_STATS = TableSpec(
    "historical_delay_stats",
    (
        ("road_type", CAT), ("traffic_level", CAT), ("weather_condition", CAT),
        ("time_bucket", CAT), ("sample_count", INT), ("mean_delay_min", NUM),
        ("median_delay_min", NUM), ("p90_delay_min", NUM), ("p95_delay_min", NUM),
        ("std_delay_min", NUM), ("on_time_rate", NUM), ("delay_probability", NUM),
    ),
)

TEXT_TABLES: dict[str, TableSpec] = {
    s.name: s for s in (ROUTES, ROUTE_STOPS, TRAFFIC_SEGMENTS, WEATHER_OBSERVATIONS, HISTORICAL_DELAY_STATS)
}

# Regular expressions take several times as long to strip these.
_WHITE_SPACE = " \t\n\x0b\f\r"

# A plain decimal number: optional sign, digits with an optional fraction.
_DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def parse_number(text: Column) -> Column:
    """Text that reads as a decimal number, else null ('NaN', 'n/a', '12,5', '' are null)."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_DECIMAL_PATTERN), trimmed.try_cast("double"))


def parse_integral(text: Column, spark_type: str) -> Column:
    """A number without a fractional part ('2.0' gives 2), else null ('0.5', 'yes')."""
    num = parse_number(text)
    return F.when(num == F.floor(num), num.try_cast("decimal(38,0)").try_cast(spark_type))


def normalize_category(text: Column) -> Column:
    """Strip leading and trailing white space (tabs included), then lower-case."""
    return F.lower(F.btrim(text, F.lit(_WHITE_SPACE)))


def typed_column(name: str, kind: str) -> Column:
    c = F.col(name)
    if kind == NUM:
        return parse_number(c).alias(name)
    if kind == INT:
        return parse_integral(c, "int").alias(name)
    if kind == FLAG:
        return parse_integral(c, "tinyint").alias(name)
    if kind == TS:
        return parse_export_timestamp(c).alias(name)
    if kind == CAT:
        return normalize_category(c).alias(name)
    return c.cast("string").alias(name)


def type_table(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply the declared casts of ``spec`` to a text table in one projection.

    Declared columns that are absent are skipped; undeclared ones pass through.
    """
    kinds = dict(spec.columns)
    return raw.select([typed_column(c, kinds[c]) if c in kinds else F.col(c) for c in raw.columns])


def read_text_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a text export: a headed CSV read as strings, or Parquet of strings.

    CSV is read without schema inference, so every cell reaches the tolerant
    casts as it was written.
    """
    if path.endswith(".csv") or (os.path.isdir(path) and not path.endswith(".parquet")
                                 and any(f.endswith(".csv") for f in os.listdir(path))):
        return spark.read.option("header", True).option("inferSchema", False).csv(path)
    return spark.read.parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Location of a table inside a data folder: ``<dir>/<name>.parquet`` or ``<dir>/<name>.csv``."""
    from fleetlens.plans.workspace import path_exists

    spark = SparkSession.active()
    parquet, csv = (f"{data_dir.rstrip('/')}/{name}{ext}" for ext in (".parquet", ".csv"))
    if not path_exists(spark, parquet) and path_exists(spark, csv):
        return csv
    return parquet


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread an input read as fewer splits than the session has cores across all of them.

    A small export arrives as one file and one split, which would leave the
    casts (regular expressions over every cell) to a single task. Large inputs
    already have many splits and pass through unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def typed_view(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the five text tables typed on the fly (a lazy projection over the raw export)."""
    raw = spread_small_input(read_text_table(spark, table_path(data_dir, name)))
    return type_table(raw, TEXT_TABLES[name])


def load_typed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the five text tables, typed once and stored as Parquet, then read from the store.

    Typing runs regular expressions over every cell; storing the typed table
    pays that once per input version instead of once per job and per use, and
    lets later scans push filters and prune columns on typed values. The store
    lives in the workspace, keyed by the input folder and a fingerprint of the
    export's files, so a changed export is typed again.
    """
    from fleetlens.plans import workspace

    source = table_path(data_dir, name)
    read_text_table(spark, source).schema  # fail here when the export is absent or unreadable
    fp = workspace.input_fingerprint(spark, data_dir, [name])
    store = workspace.dataset_area(spark, data_dir, f"typed-{fp}", name)
    return workspace.stored(spark, store, lambda: typed_view(spark, data_dir, name))


def try_load_typed(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """Typed table, or None when it is absent or unreadable (an error for required tables)."""
    spec = TEXT_TABLES[name]
    try:
        df = load_typed(spark, data_dir, name)
        df.schema  # resolve now so an unreadable file fails here
        return df
    except (PySparkException, Py4JJavaError, OSError):
        if spec.required:
            raise
        return None
