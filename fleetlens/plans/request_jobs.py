"""Service jobs over request and weather-response tables: validation, snapshots, scoring, re-sequencing.

The request tables are the batch form of the service feeds; the streaming jobs
(``fleetlens.streaming``) apply the same functions to each micro-batch.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.numeric import clip, nan_to_null, round_even
from fleetlens.functions.partitions import shuffle_partitions
from fleetlens.operators import features as FT
from fleetlens.operators import routing as R
from fleetlens.operators import weather as W
from fleetlens.plans import routing_jobs as RJ
from fleetlens.plans import workspace
from fleetlens.sources import requests as Q
from fleetlens.sources.text_tables import load_typed, table_path

DEFAULT_SNAPSHOT_REASON = "no_snapshot"


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


# ------------------------------------------------------------------ validation


def validate_delay_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring requests with defaults applied, valid or not; the rejects are written with their reasons too."""
    return workspace.write_validated(spark, data_dir, "validated_delay_requests", Q.validate_delay_requests(read_feed(spark, data_dir, "delay_requests")))


def validate_route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route re-sequencing requests with their reasons for rejection, if any; the rejects are written too."""
    return workspace.write_validated(spark, data_dir, "validated_route_requests", Q.validate_route_requests(read_feed(spark, data_dir, "route_requests")))


def route_request_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid route requests as one row per stop in sequence order, defaults applied, times parsed."""
    return Q.route_request_stops(read_feed(spark, data_dir, "route_requests"))


# ------------------------------------------------------------------ weather snapshots


def decode_weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored weather responses as typed snapshots; unusable ones replaced by the default snapshot."""
    return W.decode_payloads(read_feed(spark, data_dir, "weather_payloads")).drop("status_code")


def fill_default_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored responses that cannot be used, with the reason and the default that replaces each."""
    d = W.decode_payloads(read_feed(spark, data_dir, "weather_payloads"))
    return d.where(F.col("is_mock")).select("payload_id", "status_code", *W.SNAPSHOT_COLUMNS)


def latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored snapshot table; the responses are decoded only when they have changed since it was written."""
    version = workspace.input_fingerprint(spark, data_dir, ["weather_payloads"])
    return workspace.stored(
        spark, workspace.dataset_area(spark, data_dir, f"snapshots-{version}"),
        lambda: W.latest_snapshots(W.decode_payloads(read_feed(spark, data_dir, "weather_payloads")).drop("status_code")))


def latest_weather_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest snapshot per queried location: the lookup table of scoring and re-sequencing."""
    return latest_snapshots(spark, data_dir)


def attach_current_weather_frame(valid: DataFrame, snapshots: DataFrame) -> DataFrame:
    return W.attach_snapshot(valid, snapshots, missing_reason=DEFAULT_SNAPSHOT_REASON)


def attach_current_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid scoring request with the current snapshot of its location (or the default)."""
    valid = Q.validate_delay_requests(read_feed(spark, data_dir, "delay_requests")).where("valid")
    att = attach_current_weather_frame(valid, latest_snapshots(spark, data_dir))
    return att.select("request_id", "latitude", "longitude", "snapshot_payload_id", *W.SNAPSHOT_COLUMNS)


REQUEST_FEATURES = [
    "hour_of_day", "day_of_week", "month", "is_weekend", "is_rush_hour", "time_of_day_category", "road_type",
    "vehicle_type", "planned_travel_min", "planned_service_min", "distance_from_prev_km", "delay_probability",
    "package_count", "package_weight_kg", "weight_per_package", "w_temperature_c", "w_precipitation_mm",
    "w_wind_speed_kmh", "w_visibility_km", "w_humidity_pct", "w_delay_risk_score", "w_road_surface_condition",
    "w_weather_condition", "weather_severity_index", "effective_visibility",
]


def request_feature_frame(attached: DataFrame) -> DataFrame:
    """The 25 serving features from a validated request joined to its snapshot (no traffic inputs)."""
    cal = FT.calendar_columns(F.col("planned_arrival"), rush_hours=FT.SERVING_RUSH_HOURS)
    return attached.select(
        "*",
        *[cal[c].alias(c) for c in ["hour_of_day", "day_of_week", "month", "is_weekend", "is_rush_hour",
                                    "time_of_day_category"]],
        F.when(F.col("package_count") > 0, F.col("package_weight_kg") / F.col("package_count"))
        .otherwise(F.lit(0.0)).alias("weight_per_package"),
        *[F.col(c).alias(f"w_{c}") for c in ["temperature_c", "precipitation_mm", "wind_speed_kmh",
                                               "visibility_km", "humidity_pct", "delay_risk_score",
                                               "road_surface_condition", "weather_condition"]],
        F.col("visibility_km").alias("effective_visibility"),
    )


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 serving features of each valid scoring request."""
    valid = Q.validate_delay_requests(read_feed(spark, data_dir, "delay_requests")).where("valid")
    feats = request_feature_frame(attach_current_weather_frame(valid, latest_snapshots(spark, data_dir)))
    return feats.select("request_id", *REQUEST_FEATURES)


# ------------------------------------------------------------------ intervals


def interval_columns(d) -> dict:
    """Fixed-formula 90% interval around a predicted delay d: s = 0.18 d + 1.5, bounds d -/+ 1.645 s."""
    s = d * 0.18 + 1.5
    return {
        "std_dev": round_even(s, 2),
        "lower_90": round_even(clip(d - 1.645 * s, 0.0, None), 2),
        "upper_90": round_even(d + 1.645 * s, 2),
    }


def delay_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed-formula 90% interval of each stop's heuristic delay."""
    h = RJ.heuristic_delay(spark, data_dir).withColumnRenamed("heuristic_delay_min", "predicted_delay_min")
    iv = interval_columns(F.col("predicted_delay_min"))
    return h.select("route_id", "stop_id", "predicted_delay_min", *[c.alias(n) for n, c in iv.items()])


NOISE_DRAWS = 100


def standard_normal_draws(draws: int = NOISE_DRAWS) -> list[float]:
    """A fixed set of standard normal values: the normal scores at (i - 1/2) / draws.

    A stratified set rather than a pseudo-random one: its quantiles and spread
    match the standard normal closely at any size, so the simulated interval
    does not depend on the luck of a seed, and it is the same for every row.
    """
    nd = NormalDist()
    return [nd.inv_cdf((i + 0.5) / draws) for i in range(draws)]


def noise_interval_columns(d, draws: int = NOISE_DRAWS, coverage: float = 0.90) -> dict:
    """Quantiles and deviation of draws max(0, d + s z), s = 0.05 |d| + 0.5, z fixed standard normals.

    The same ``draws`` standard normal values serve every row. A draw rises with its z, so
    a quantile needs only the two draws around it. Draws cut to 0 are those with the least
    z; sums over all others are known beforehand for any number of them.
    """
    zs = np.sort(standard_normal_draws(draws))
    s = F.abs(d) * 0.05 + 0.5

    def quantile(q: float):
        low, part = divmod(q * (draws - 1), 1)
        a, b = (F.greatest(d + s * float(zs[min(int(low) + i, draws - 1)]), F.lit(0.0)) for i in (0, 1))
        return a + (b - a) * part

    sums = F.array(*[F.array(F.lit(float(draws - k)), F.lit(float(zs[k:].sum())), F.lit(float((zs[k:] ** 2).sum()))) for k in range(draws + 1)])
    n_cut = F.size(F.filter(F.array(*[F.lit(float(z)) for z in zs]), lambda z: d + s * z < 0))
    left = F.element_at(sums, n_cut + 1)
    mean = (left[0] * d + left[1] * s) / draws
    square = (left[0] * d * d + 2 * left[1] * d * s + left[2] * s * s) / draws
    alpha = (1 - coverage) / 2
    return {"q05": quantile(alpha), "q95": quantile(1 - alpha), "std_dev": F.sqrt(F.greatest(square - mean * mean, F.lit(0.0)))}


def noise_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """A simulated 90% interval and deviation for each stop's heuristic delay."""
    stops = load_typed(spark, data_dir, "route_stops")
    d = R.heuristic_delay_min(F.col("delay_probability"))
    base = stops.select("route_id", "stop_id", d.alias("predicted_delay_min"))
    cols = noise_interval_columns(F.col("predicted_delay_min"))
    return base.select("route_id", "stop_id", "predicted_delay_min", *[c.alias(n) for n, c in cols.items()])


# ------------------------------------------------------------------ scoring


SCORE_COLUMNS = [
    "request_id", "received_at", "predicted_delay_min", "std_dev", "lower_90", "upper_90", "time_of_day",
    "weather_risk", "is_rush_hour", "road_type", "status", *W.SNAPSHOT_COLUMNS,
]


def score_frame(feats: DataFrame, predict=None) -> DataFrame:
    """Prediction, interval and feature summary for request feature rows.

    ``predict`` maps a frame to the same frame plus ``prediction`` (the saved
    model); without it the heuristic 15 x probability is used. A null
    prediction is reported as status 'error' with null prediction and interval.
    """
    if predict is None:
        scored = feats.withColumn("prediction", F.col("delay_probability") * 15.0)
    else:
        scored = predict(feats)
    d = round_even(clip(nan_to_null(F.col("prediction")), 0.0, None), 2)
    scored = scored.withColumn("predicted_delay_min", d)
    iv = interval_columns(F.col("predicted_delay_min"))
    return scored.select(
        "request_id", "received_at", "predicted_delay_min", *[c.alias(n) for n, c in iv.items()],
        F.col("time_of_day_category").alias("time_of_day"),
        F.col("weather_severity_index").alias("weather_risk"),
        (F.col("is_rush_hour") == 1).alias("is_rush_hour"),
        "road_type",
        F.when(F.col("predicted_delay_min").isNull(), "error").otherwise("ok").alias("status"),
        *[c for c in W.SNAPSHOT_COLUMNS],
    )


def model_predictor(spark: SparkSession, data_dir: str):
    from fleetlens.operators import delay_model as M
    from fleetlens.plans.model_jobs import delay_model

    model = delay_model(spark, data_dir)
    return lambda df: M.raw_predictions(model, df)


def score_request_table(requests: DataFrame, snapshots: DataFrame, predict=None) -> tuple[DataFrame, DataFrame]:
    """(scores, rejects) for a table of scoring requests."""
    validated = Q.validate_delay_requests(requests)
    feats = request_feature_frame(attach_current_weather_frame(validated.where("valid"), snapshots))
    rejects = validated.where(~F.col("valid")).select("request_id", "received_at", "reasons")
    return score_frame(feats, predict).select(*SCORE_COLUMNS), rejects


def score_requests(spark: SparkSession, data_dir: str, heuristic: bool = False) -> DataFrame:
    """Validate, attach weather, build features and predict delay with an interval for every request."""
    predict = None if heuristic else model_predictor(spark, data_dir)
    outcome = score_request_table(read_feed(spark, data_dir, "delay_requests"), latest_snapshots(spark, data_dir), predict)
    return workspace.write_outcome(spark, data_dir, "request_scores", *outcome)


def score_requests_heuristic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request scoring with the model-free heuristic delay (fully determined by the inputs)."""
    return score_requests(spark, data_dir, heuristic=True)


# ------------------------------------------------------------------ route requests


ROUTE_RESULT_WEATHER = [c for c in W.SNAPSHOT_COLUMNS]


def optimize_request_table(requests: DataFrame, snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(results, rejects) for a table of route re-sequencing requests."""
    workspace.workspace_root(requests.sparkSession)
    validation = Q.validate_route_requests(requests)
    n = shuffle_partitions(requests.sparkSession)
    # Every later step reads the flattened stops; checkpoint them once, partitioned by request.
    stops = Q.route_request_stops(requests, validation).repartition(n, "request_id").checkpoint()
    key = "request_id"
    meta = requests.dropDuplicates([key]).join(validation.where("valid").select(key), key, "left_semi")
    departures = meta.select(
        key,
        F.coalesce(
            Q.parse_iso_timestamp(F.col("departure_time")), F.col("received_at").cast("timestamp_ntz")
        ).alias("departure"),
    )
    pins = meta.select(key, F.col("fixed_positions").alias("pins"))
    tort = R.route_tortuosity(stops, route_col=key, distinct=False)
    matrix = R.distance_matrix(stops, tort, route_col=key)
    original = R.route_cost(R.route_schedule(stops, matrix, departures, route_col=key), route_col=key)
    solved = RJ.solve(RJ.search_inputs(stops, matrix, departures, key=key, pins=pins)).checkpoint()
    report = RJ.optimization_report(original, solved, stops, tort, key=key)
    first = stops.where(F.col("position") == 1).select(key, "latitude", "longitude")
    weather = W.attach_snapshot(first, snapshots, missing_reason=DEFAULT_SNAPSHOT_REASON).select(
        key, *ROUTE_RESULT_WEATHER)
    route_ids = meta.select(key, "route_id")
    result = report.join(route_ids, key).join(weather, key, "left")
    rejects = RJ.rejected_routes(validation, solved, key).select(key, "route_id", "n_stops", "reasons")
    return result.select(key, "route_id", *RJ.REPORT_COLUMNS, *ROUTE_RESULT_WEATHER), rejects


def optimize_route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every valid route request: pinned stops held, request departure, first stop's weather."""
    outcome = optimize_request_table(read_feed(spark, data_dir, "route_requests"), latest_snapshots(spark, data_dir))
    return workspace.write_outcome(spark, data_dir, "optimized_requests", *outcome)
