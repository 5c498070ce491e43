"""Historical delay statistics: rebuilt from delivered stops, and given to stops as a baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.enrichment import join_route_meta
from fleetlens.operators.routing import distinct_stops
from fleetlens.plans import workspace
from fleetlens.sources.text_tables import load_typed

GROUP = ["road_type", "traffic_level", "weather_condition", "time_bucket"]
STATISTICS = ["sample_count", "mean_delay_min", "median_delay_min", "p90_delay_min", "p95_delay_min", "std_delay_min",
              "on_time_rate", "delay_probability"]


def time_bucket(hour: Column) -> Column:
    """early_morning [0,6), morning_rush [6,9), midday [9,16), evening_rush [16,19), night [19,24); null for null."""
    return (F.when(hour < 6, "early_morning").when(hour < 9, "morning_rush").when(hour < 16, "midday")
            .when(hour < 19, "evening_rush").when(hour < 24, "night"))


def delay_history(stops: DataFrame, stats: DataFrame) -> DataFrame:
    """Stops (with the columns of GROUP) and the ``h_`` statistics of their group, null where it has none.

    Of several rows of one group, the one with most samples supplies all figures, then the
    one with the highest mean delay, and so on through STATISTICS; null is lowest.
    """
    best = stats.groupBy(*GROUP).agg(F.max(F.struct(*STATISTICS)).alias("_best"))
    return stops.join(best, GROUP, "left").select(
        "route_id", "stop_id", *GROUP, "delay_at_stop_min", *[F.col(f"_best.{c}").alias(f"h_{c}") for c in STATISTICS])


def delay_stats(stops: DataFrame) -> DataFrame:
    """Delay statistics per group over distinct stops with a known delay and group.

    Percentiles are exact. They are kept as counts of distinct delays, which the exports'
    fixed decimals bound, so a group of any size is aggregated before the shuffle.
    """
    delay = F.col("delay_at_stop_min")
    known = stops.dropna(subset=["delay_at_stop_min", *GROUP])
    figures = known.groupBy(*GROUP).agg(
        F.count("*").alias("sample_count"), F.avg(delay).alias("mean_delay_min"),
        F.percentile(delay, F.array(F.lit(0.5), F.lit(0.9), F.lit(0.95))).alias("_p"), F.stddev_samp(delay).alias("std_delay_min"),
        F.avg((F.col("missed_time_window") == 0).cast("double")).alias("on_time_rate"),
        F.avg((delay > 0).cast("double")).alias("delay_probability"))
    percentiles = {f"{name}_delay_min": F.col("_p")[i] for i, name in enumerate(["median", "p90", "p95"])}
    return figures.withColumns(percentiles).select(*GROUP, *STATISTICS)


def _stops(stops: DataFrame, routes: DataFrame) -> DataFrame:
    return join_route_meta(stops, routes).withColumn("time_bucket", time_bucket(F.hour("planned_arrival")))


def route_delay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stop with the historical statistics of its road type, traffic level, weather and time of day."""
    stops = _stops(load_typed(spark, data_dir, "route_stops"), load_typed(spark, data_dir, "routes"))
    return delay_history(stops, load_typed(spark, data_dir, "historical_delay_stats"))


def build_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics table rebuilt from the delivered stops; written once for each version of the exports."""
    version = workspace.input_fingerprint(spark, data_dir, ["route_stops", "routes"])

    def build() -> DataFrame:
        return delay_stats(_stops(distinct_stops(load_typed(spark, data_dir, "route_stops")), load_typed(spark, data_dir, "routes")))

    return workspace.stored(spark, workspace.dataset_area(spark, data_dir, f"delay-stats-{version}"), build)
