"""Enrichment, features and interval jobs: row counts, laws and cross-checks between jobs."""

import math

from pyspark.sql import functions as F

from fleetlens.operators import features as FT
from helpers import job


def test_enrichment_keeps_one_row_per_stop_row(spark, odd_dir):
    stops = job("typed_route_stops")(spark, odd_dir)
    enriched = job("enrich_stops")(spark, odd_dir)
    assert enriched.count() == stops.count()
    rate = job("match_rate")(spark, odd_dir).first()
    w = job("join_nearest_weather")(spark, odd_dir)
    t = job("join_nearest_traffic")(spark, odd_dir)
    assert rate["stops"] == stops.count()
    assert rate["weather_matched"] <= w.where(F.col("obs_id").isNotNull()).count()
    assert rate["traffic_matched"] <= t.where(F.col("reading_id").isNotNull()).count()
    assert 0 <= rate["weather_rate"] <= 1 and 0 <= rate["traffic_rate"] <= 1


def test_feature_table_columns_and_rows(spark, sf_small):
    feats = job("build_feature_table")(spark, sf_small)
    assert feats.count() == job("typed_route_stops")(spark, sf_small).count()
    prof = {r["table_name"]: r for r in job("table_profile")(spark, sf_small).collect()}
    assert prof["features"]["key_features_present"] is True
    assert prof["route_stops"]["key_features_present"] is None
    assert prof["route_stops"]["columns"] == 20 and prof["route_stops"]["time_columns"] == 4


def test_distance_to_next_stop_is_kept_where_known(spark):
    stops = spark.createDataFrame([("R", "a", 1, 47.0, 10.0, 4, 10.0, 5.5), ("R", "b", 2, 47.1, 10.0, 2, 3.0, None)],
                                  "route_id string, stop_id string, stop_sequence int, latitude double, longitude double, "
                                  "package_count int, package_weight_kg double, distance_to_next_stop double")
    features = FT.add_features(stops.withColumn("planned_arrival", F.lit("2025-03-04 10:15:00").cast("timestamp_ntz")))
    assert features.columns.count("distance_to_next_stop") == 1
    assert {r["stop_id"]: r["distance_to_next_stop"] for r in features.collect()} == {"a": 5.5, "b": None}


def test_weather_features_follow_matches(spark, sf_small):
    feats = job("stop_weather_features")(spark, sf_small)
    unmatched = feats.join(
        job("join_nearest_weather")(spark, sf_small).where(F.col("obs_id").isNull()).select("stop_id").distinct(),
        "stop_id")
    assert unmatched.where(F.col("weather_severity_index") != 0.075).count() == 0
    bands = job("stop_risk_bands")(spark, sf_small)
    bad = bands.where(((F.col("weather_severity_index") < 0.2) & (F.col("risk_band") != "low"))
                      | ((F.col("weather_severity_index") > 0.5) & (F.col("alert_level") != "high")))
    assert bad.count() == 0


def test_noise_interval_tolerances(spark, sf_small):
    rows = job("noise_interval")(spark, sf_small).collect()
    ratios = []
    for r in rows:
        d = r["predicted_delay_min"]
        s = 0.05 * abs(d) + 0.5
        assert abs(r["q05"] - max(0.0, d - 1.645 * s)) <= 0.4 * s
        assert abs(r["q95"] - max(0.0, d + 1.645 * s)) <= 0.4 * s
        if d >= 3 * s:
            assert abs(r["std_dev"] - s) <= 0.25 * s
            ratios.append((r["q95"] - d) / s)
        else:
            assert 0 <= r["std_dev"] <= 1.25 * s
    assert ratios and max(ratios) - min(ratios) < 1e-9


def test_worst_weather_routes_are_top_of_all_routes(spark, sf_small):
    top = job("worst_weather_routes")(spark, sf_small).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    sev = [r["mean_severity"] for r in top]
    assert sev == sorted(sev, reverse=True)
    assert all(not math.isnan(s) for s in sev)
