"""Jobs over a data folder: typing, catalog, enrichment and stop features.

Each job takes ``(spark, data_dir)``, reads the tables it needs from that folder
and returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import enrichment as E
from fleetlens.operators import features as FT
from fleetlens.plans import workspace
from fleetlens.sources import catalog
from fleetlens.sources.text_tables import load_typed, try_load_typed


def typed_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes export typed tolerantly: numbers, timestamps, clean categories, flags."""
    return load_typed(spark, data_dir, "routes")


def typed_route_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops export typed tolerantly; out-of-range values are kept."""
    return load_typed(spark, data_dir, "route_stops")


def typed_traffic_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic readings typed tolerantly; impossible hours and weekdays stay as numbers."""
    return load_typed(spark, data_dir, "traffic_segments")


def typed_weather_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather readings typed tolerantly."""
    return load_typed(spark, data_dir, "weather_observations")


def typed_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical delay statistics typed tolerantly."""
    return load_typed(spark, data_dir, "historical_delay_stats")


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence, rows and columns of the five text tables; registers each typed table as a view."""
    return catalog.load_catalog(spark, data_dir)


def parse_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timestamp cells that held text but did not parse, per column."""
    return catalog.parse_loss(spark, data_dir)


def _inputs(spark: SparkSession, data_dir: str):
    return (
        load_typed(spark, data_dir, "route_stops"),
        try_load_typed(spark, data_dir, "routes"),
        try_load_typed(spark, data_dir, "weather_observations"),
        try_load_typed(spark, data_dir, "traffic_segments"),
    )


def join_route_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stop with ten non-outcome attributes of its route."""
    return E.join_route_meta(load_typed(spark, data_dir, "route_stops"), load_typed(spark, data_dir, "routes"))


def join_nearest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stop with its nearest weather reading within 2 h and 50 km."""
    stops = load_typed(spark, data_dir, "route_stops")
    out = E.join_nearest_weather(stops, load_typed(spark, data_dir, "weather_observations"))
    return out.select("route_id", "stop_id", "obs_id", "distance_km", *[f"w_{c}" for c in E.WEATHER_COLUMNS])


def join_nearest_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stop with its nearest traffic reading of the same weekday and neighbouring hours."""
    stops = load_typed(spark, data_dir, "route_stops")
    out = E.join_nearest_traffic(stops, load_typed(spark, data_dir, "traffic_segments"))
    return out.select(
        "route_id", "stop_id", "reading_id", "distance_km", "used_fallback", *[f"t_{c}" for c in E.TRAFFIC_COLUMNS]
    )


def enrich_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops with route attributes and nearest weather and traffic readings."""
    return E.enrich_stops(*_inputs(spark, data_dir))


def match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of stops that found a weather reading and a traffic reading."""
    return E.match_rate(enrich_stops(spark, data_dir))


def _keyed(df: DataFrame, cols: dict) -> DataFrame:
    return df.select("route_id", "stop_id", *[c.alias(n) for n, c in cols.items()])


def stop_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, weekday, month, day, weekend, time-of-day class and rush hour of each stop."""
    stops = load_typed(spark, data_dir, "route_stops")
    return _keyed(stops, FT.calendar_columns(F.col("planned_arrival")))


def stop_weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather severity, adverse flag, effective visibility and precipitation class per enriched stop."""
    feats = FT.add_features(enrich_stops(spark, data_dir))
    return feats.select("route_id", "stop_id", *FT.WEATHER_FEATURES)


def stop_traffic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed ratio, effective congestion, congestion class and delay factor per enriched stop."""
    feats = FT.add_features(enrich_stops(spark, data_dir))
    return feats.select("route_id", "stop_id", *FT.TRAFFIC_FEATURES)


def stop_package_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight per package of each stop."""
    stops = load_typed(spark, data_dir, "route_stops")
    return _keyed(stops, FT.package_columns(stops))


def distance_to_next_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle distance from each stop to the next one of its route."""
    stops = load_typed(spark, data_dir, "route_stops")
    return stops.select("route_id", "stop_id", "stop_sequence", FT.distance_to_next_stop(stops).alias(
        "distance_to_next_stop"))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full feature table: enriched stop columns followed by every feature.

    It is computed once for the same inputs, written as Parquet and read back from then on. The distance to the next stop
    comes first: it needs the stops by route, as the route attributes do, and enriched rows are wide to shuffle once more.
    """
    def make() -> DataFrame:
        stops, *others = _inputs(spark, data_dir)
        return FT.add_features(E.enrich_stops(stops.withColumn("distance_to_next_stop", FT.distance_to_next_stop(stops)), *others))

    area = f"features-{workspace.input_fingerprint(spark, data_dir, catalog.TABLE_ORDER[:4])}"
    return workspace.stored(spark, workspace.dataset_area(spark, data_dir, area), make)


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training features of every stop (keys plus derived features), from the written table."""
    return feature_table(spark, data_dir).select("route_id", "stop_sequence", "stop_id", *FT.ALL_FEATURES)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, null cells and type families of each typed table and of the feature table."""
    tables = catalog.load_tables(spark, data_dir, register=False)
    return catalog.table_profile(tables, feature_table(spark, data_dir))


def worst_weather_routes(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The routes with the highest mean stop weather severity (top ``top``, ties by route_id)."""
    stops = load_typed(spark, data_dir, "route_stops")
    matched = E.join_nearest_weather(stops, load_typed(spark, data_dir, "weather_observations"))
    feats = matched.select("route_id", "obs_id", *[c.alias(n) for n, c in FT.weather_columns(matched).items()])
    per_route = feats.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("stops"),
        F.count("obs_id").alias("matched_stops"),
        F.count_if(F.col("is_adverse_weather") == 1).alias("adverse_stops"),
        F.avg("weather_severity_index").alias("mean_severity"),
    )
    ranked = per_route.orderBy(F.col("mean_severity").desc(), F.col("route_id")).limit(top)
    from pyspark.sql import Window

    w = Window.orderBy(F.col("mean_severity").desc(), F.col("route_id"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "route_id", "stops",
                         "matched_stops", "adverse_stops", "mean_severity")


def stop_risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather severity band and dashboard alert level of every stop."""
    from fleetlens.operators.weather import risk_band, alert_level

    sev = stop_weather_features(spark, data_dir)
    s = F.col("weather_severity_index")
    return sev.select("route_id", "stop_id", "weather_severity_index", risk_band(s).alias("risk_band"),
                      alert_level(s).alias("alert_level"))
