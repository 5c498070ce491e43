"""Routing jobs over a data folder: validation, matrices, schedules, costs and re-sequencing."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.numeric import minutes_to_micros, round_even
from fleetlens.functions.timeparts import add_micros, diff_micros
from fleetlens.operators import routing as R
from fleetlens.operators import sequencing as S
from fleetlens.operators.delay_model import DelayModel, predicted_delay, raw_predictions
from fleetlens.operators.weather import alert_level, risk_band
from fleetlens.plans import workspace
from fleetlens.plans.session import ship_package
from fleetlens.sources.text_tables import load_typed, try_load_typed


@dataclass
class RoutingInputs:
    """The pieces every routing job shares, built lazily from the typed tables."""

    stops: DataFrame
    validation: DataFrame
    rstops: DataFrame
    tortuosity: DataFrame
    matrix: DataFrame
    departures: DataFrame


def routing_inputs(spark: SparkSession, data_dir: str) -> RoutingInputs:
    """Validation, routing stops, tortuosity, matrix and departures of a stops table.

    The distinct stops (partitioned by route) and the routing stops are each
    checkpointed once into the shared checkpoint folder: every later step
    (validation, matrix self-join, legs, schedule, search inputs) reads them
    instead of re-running the scan, de-duplication and window, and the
    lineage of a long job stays short if an executor is lost.
    """
    workspace.workspace_root(spark)
    stops = load_typed(spark, data_dir, "route_stops")
    routes = try_load_typed(spark, data_dir, "routes")
    dstops = R.distinct_stops(R.by_route(stops)).checkpoint()
    validation = R.validate_routes(dstops, distinct=False)
    rstops = R.routing_stops(dstops, validation, distinct=False).checkpoint()
    tort = R.route_tortuosity(dstops, distinct=False)
    matrix = R.distance_matrix(rstops, tort)
    deps = R.route_departures(dstops, routes)
    return RoutingInputs(stops, validation, rstops, tort, matrix, deps)


# ------------------------------------------------------------------ simple route views


def validate_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which routes can be re-sequenced; those that cannot are written with their reasons too."""
    return workspace.write_validated(spark, data_dir, "validated_routes", R.validate_routes(load_typed(spark, data_dir, "route_stops")))


def route_tortuosity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reported-over-straight distance ratio of each route's legs."""
    return R.route_tortuosity(load_typed(spark, data_dir, "route_stops"))


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatcher summary per route: stops, planned travel, packages, mean probability, centre."""
    return R.route_summary(load_typed(spark, data_dir, "route_stops"))


def route_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every route's stops in order with positions, HH:mm times and probability in percent."""
    return R.route_manifest(load_typed(spark, data_dir, "route_stops"))


def first_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first stop of each route."""
    return R.first_stop(load_typed(spark, data_dir, "route_stops"))


def route_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure per route: the planned departure, else the reference time."""
    return R.route_departures(load_typed(spark, data_dir, "route_stops"), try_load_typed(spark, data_dir, "routes"))


def heuristic_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-free delay estimate of each stop: 15 minutes x delay probability."""
    stops = load_typed(spark, data_dir, "route_stops")
    return stops.select(
        "route_id", "stop_id", "delay_probability",
        round_even(R.heuristic_delay_min(F.col("delay_probability")), 2).alias("heuristic_delay_min"),
    )


def distance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road km and minutes between every ordered pair of stops of each valid route."""
    return routing_inputs(spark, data_dir).matrix.select("route_id", "src_stop_id", "dst_stop_id", "km", "minutes")


def route_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travel minutes into each stop in current order and the running total."""
    ri = routing_inputs(spark, data_dir)
    return R.route_legs(ri.rstops, ri.matrix)


def _schedule(ri: RoutingInputs) -> DataFrame:
    return R.route_schedule(ri.rstops, ri.matrix, ri.departures)


def route_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival, finish, expected delay and missed window of each stop in current order."""
    sched = _schedule(routing_inputs(spark, data_dir))
    return sched.select("route_id", "position", "stop_id", "arrival_at", "finish_at", "delay_min", "missed")


def route_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travel, service, delay, missed windows, total and penalised cost of each route as it stands."""
    cost = R.route_cost(_schedule(routing_inputs(spark, data_dir)))
    return cost.select("route_id", "travel_min", "service_min", "delay_min", "missed_windows", "total_min", "cost")


def route_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather risk at each route's first stop: severity, band, alert and heuristic delay."""
    from fleetlens.operators import enrichment as E
    from fleetlens.operators import features as FT

    stops = load_typed(spark, data_dir, "route_stops")
    first = R.first_stop(stops).select("route_id", "stop_id", "latitude", "longitude", "planned_arrival",
                                        "delay_probability")
    matched = E.join_nearest_weather(first, load_typed(spark, data_dir, "weather_observations"))
    w = FT.weather_columns(matched)
    sev = w["weather_severity_index"]
    return matched.select(
        "route_id", "stop_id",
        sev.alias("weather_severity_index"),
        w["is_adverse_weather"].alias("is_adverse_weather"),
        risk_band(sev).alias("risk_band"),
        alert_level(sev).alias("alert_level"),
        round_even(R.heuristic_delay_min(F.col("delay_probability")), 2).alias("expected_delay_min"),
    )


def route_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid route as one re-sequencing request record with aligned lists and a JSON body."""
    stops = load_typed(spark, data_dir, "route_stops")
    valid = R.validate_routes(stops).where("valid").select("route_id")
    s = R.distinct_stops(stops).join(valid, on="route_id", how="left_semi")
    return R.route_payloads(s)


# ------------------------------------------------------------------ search


@dataclass
class OrderDelays:
    """Delays that depend on the order: ``delays`` (key, stop_position, position_step, travel_step, delay_min), and
    the steps of a 1-based position and of travel minutes.
    """

    delays: DataFrame
    travel_step: Callable[[Column], Column]
    position_step: Callable[[Column], Column]


def search_inputs(
    rstops: DataFrame,
    matrix: DataFrame,
    departures: DataFrame,
    key: str = "route_id",
    pins: DataFrame | None = None,
    step_delays: OrderDelays | None = None,
    delay_col: Column | None = None,
) -> DataFrame:
    """One row per route with the arrays the search needs (see ``sequencing.solve_batches``).

    ``step_delays`` replaces the per-stop heuristic delay when stop delays depend on the order.
    """
    delay = delay_col if delay_col is not None else R.heuristic_delay_min(F.col("delay_probability"))
    s = rstops.join(departures.select(key, "departure"), on=key, how="left").select(
        key, "position",
        minutes_to_micros(F.col("planned_service_min")).alias("svc"),
        minutes_to_micros(delay).alias("dly"),
        F.coalesce(
            diff_micros(F.col("time_window_close"), F.col("departure")),
            F.lit(S.NO_CLOSE),
        ).alias("cls"),
    )
    per_stop = s.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("position", "svc", "dly", "cls"))).alias("_s"))
    per_stop = per_stop.select(
        F.col(key).cast("string").alias("route_key"),
        F.transform("_s", lambda e: e["svc"]).alias("service_us"),
        F.transform("_s", lambda e: e["cls"]).alias("close_us"),
        F.transform("_s", lambda e: e["dly"]).alias("delay_us"),
    )
    travel_step = step_delays.travel_step if step_delays else lambda minutes: F.lit(0)
    edge = F.struct("src_position", "dst_position", minutes_to_micros(F.col("minutes")).alias("us"), travel_step(F.col("minutes")).alias("step"))
    edges = matrix.groupBy(key).agg(F.collect_list(edge).alias("_e")).select(
        F.col(key).cast("string").alias("route_key"),
        F.transform("_e", lambda e: e["src_position"]).alias("edge_src"),
        F.transform("_e", lambda e: e["dst_position"]).alias("edge_dst"),
        F.transform("_e", lambda e: e["us"]).alias("edge_us"),
        F.transform("_e", lambda e: e["step"]).alias("edge_step"),
    )
    rows = per_stop.join(edges, on="route_key", how="left")
    if step_delays:
        entry = F.struct("stop_position", "position_step", "travel_step", minutes_to_micros(F.col("delay_min")).alias("us"))
        steps = step_delays.delays.groupBy(key).agg(F.collect_list(entry).alias("_p")).select(
            F.col(key).cast("string").alias("route_key"),
            F.transform("_p", lambda e: e["stop_position"]).alias("step_stop"),
            F.transform("_p", lambda e: e["position_step"]).alias("step_position"),
            F.transform("_p", lambda e: e["travel_step"]).alias("step_travel"),
            F.transform("_p", lambda e: e["us"]).alias("step_us"),
        )
        places = F.sequence(F.lit(1), F.size("service_us"))
        rows = rows.join(steps, "route_key", "left").withColumns(
            {"position_step": F.transform(places, step_delays.position_step), "first_travel_step": step_delays.travel_step(F.lit(0.0))})
    else:
        rows = rows.withColumn("step_us", F.lit(None).cast("array<long>"))
    if pins is not None:
        rows = rows.join(pins.select(F.col(key).cast("string").alias("route_key"), F.col("pins")), on="route_key",
                         how="left")
    else:
        rows = rows.withColumn("pins", F.lit(None).cast("array<int>"))
    return rows


def solve(rows: DataFrame) -> DataFrame:
    """Run the per-route search over route rows; parallel across routes, sequential within one.

    The rows are spread over an explicit number of partitions: the work is CPU
    heavy on few bytes, and adaptive coalescing would otherwise pack it into a
    handful of tasks.
    """
    spark = rows.sparkSession
    ship_package(spark)
    parts = max(spark.sparkContext.defaultParallelism * 4, 8)
    return rows.repartition(parts, "route_key").mapInPandas(S.solve_batches, S.RESULT_SCHEMA)


def _solved_columns(solved: DataFrame, rstops: DataFrame, key: str = "route_id") -> DataFrame:
    """Order as stop ids and stop sequences, plus rounded figures, of the routes that the search solved."""
    solved = solved.where("error is null")
    pos = solved.select("route_key", F.posexplode("order").alias("_k", "_idx"))
    named = pos.join(
        rstops.select(F.col(key).cast("string").alias("route_key"), (F.col("position") - 1).alias("_idx"), "stop_id",
                      "stop_sequence"),
        on=["route_key", "_idx"], how="left",
    )
    lists = named.groupBy("route_key").agg(
        F.sort_array(F.collect_list(F.struct("_k", "stop_id", "stop_sequence"))).alias("_l")
    ).select(
        "route_key",
        F.transform("_l", lambda e: e["stop_id"]).alias("optimized_stop_ids"),
        F.transform("_l", lambda e: e["stop_sequence"]).alias("optimized_sequence"),
    )
    return R.with_cost_columns(solved).join(lists, on="route_key", how="left")


def rejected_routes(validation: DataFrame, solved: DataFrame, key: str = "route_id") -> DataFrame:
    """Validation rows of the routes without a result: invalid ones, and those whose search failed."""
    failed = solved.where("error is not null").select(F.col("route_key").alias(key), F.array(F.concat(F.lit("search failed: "), "error")).alias("_failure"))
    rows = validation.join(failed, key, "left").where(~F.col("valid") | F.col("_failure").isNotNull())
    return rows.withColumn("reasons", F.coalesce("_failure", "reasons")).drop("_failure", "valid")


def sequence_search(spark: SparkSession, data_dir: str, exact: bool) -> DataFrame:
    ri = routing_inputs(spark, data_dir)
    sizes = ri.rstops.groupBy("route_id").agg(F.count(F.lit(1)).alias("_n"))
    chosen = sizes.where((F.col("_n") <= S.EXACT_LIMIT) if exact else (F.col("_n") > S.EXACT_LIMIT))
    rstops = ri.rstops.join(chosen.select("route_id"), on="route_id", how="left_semi")
    rows = search_inputs(rstops, ri.matrix.join(chosen.select("route_id"), "route_id", "left_semi"), ri.departures)
    solved = _solved_columns(solve(rows), rstops).withColumnRenamed("route_key", "route_id")
    cols = ["route_id", "optimized_stop_ids", "cost", "missed_windows", "total_min"]
    return solved.select(*cols) if exact else solved.select(*cols, "sweeps")


def sequence_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-cost stop order of every valid route of at most ten stops."""
    return sequence_search(spark, data_dir, exact=True)


def sequence_two_opt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment-reversal local search for every valid route of more than ten stops."""
    return sequence_search(spark, data_dir, exact=False)


REPORT_COLUMNS = [
    "algorithm", "original_sequence", "optimized_sequence", "optimized_stop_ids", "original_total_min",
    "optimized_total_min", "time_saved_min", "improvement_pct", "original_missed_windows",
    "optimized_missed_windows", "missed_windows_reduced", "original_predicted_delay",
    "optimized_predicted_delay", "original_cost", "optimized_cost", "tortuosity_factor",
]


def optimization_report(original: DataFrame, solved: DataFrame, rstops: DataFrame, tortuosity: DataFrame,
                        key: str = "route_id") -> DataFrame:
    """Before-and-after report per route from the current-order cost and the search result."""
    orig_seq = rstops.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("position", "stop_sequence"))).alias("_o")
    ).select(F.col(key).cast("string").alias("route_key"),
             F.transform("_o", lambda e: e["stop_sequence"]).alias("original_sequence"))
    o = original.select(
        F.col(key).cast("string").alias("route_key"),
        F.col("total_min").alias("original_total_min"),
        F.col("missed_windows").alias("original_missed_windows"),
        F.col("delay_min").alias("original_predicted_delay"),
        F.col("cost").alias("original_cost"),
    )
    t = tortuosity.select(F.col(key).cast("string").alias("route_key"), round_even(F.col("tortuosity"), 4).alias("tortuosity_factor"))
    s = _solved_columns(solved, rstops, key).select(
        "route_key", "algorithm", "optimized_sequence", "optimized_stop_ids",
        F.col("total_min").alias("optimized_total_min"),
        F.col("missed_windows").alias("optimized_missed_windows"),
        F.col("delay_min").alias("optimized_predicted_delay"),
        F.col("cost").alias("optimized_cost"),
    )
    j = s.join(o, "route_key").join(orig_seq, "route_key").join(t, "route_key", "left")
    saved = round_even(F.col("original_total_min") - F.col("optimized_total_min"), 2)
    return j.withColumns(
        {
            "time_saved_min": saved,
            "improvement_pct": F.when(F.col("original_total_min") == 0, F.lit(0.0)).otherwise(
                round_even(saved / F.col("original_total_min") * 100.0, 2)),
            "missed_windows_reduced": F.greatest(
                F.col("original_missed_windows") - F.col("optimized_missed_windows"), F.lit(0)).cast("int"),
        }
    ).select(F.col("route_key").cast(rstops.schema[key].dataType).alias(key), *REPORT_COLUMNS)


def optimize_routes_frames(ri: RoutingInputs) -> tuple[DataFrame, DataFrame]:
    """(report, rejects): one row per solved route, and one per other route with the reasons."""
    original = R.route_cost(_schedule(ri))
    solved = solve(search_inputs(ri.rstops, ri.matrix, ri.departures)).checkpoint()
    report = optimization_report(original, solved, ri.rstops, ri.tortuosity)
    return report, rejected_routes(ri.validation, solved).select("route_id", "n_stops", "reasons")


def optimize_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-sequence every valid route and report before and after; writes the report and the rejected routes."""
    return workspace.write_outcome(spark, data_dir, "optimized_routes", *optimize_routes_frames(routing_inputs(spark, data_dir)))


def in_solved_order(rstops: DataFrame, matrix: DataFrame, solved: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Routing stops and the legs between neighbours, with positions in the order that the search found."""
    places = solved.where("error is null").select(F.col("route_key").alias("route_id"), F.posexplode("order").alias("new", "old"))
    places = places.select("route_id", (F.col("old") + 1).alias("position"), (F.col("new") + 1).alias("new"))
    stops = rstops.join(places, ["route_id", "position"]).withColumn("position", F.col("new")).drop("new")
    src = places.select("route_id", F.col("position").alias("src_position"), F.col("new").alias("src"))
    dst = places.select("route_id", F.col("position").alias("dst_position"), F.col("new").alias("dst"))
    legs = matrix.join(src, ["route_id", "src_position"]).join(dst, ["route_id", "dst_position"]).where("dst = src + 1")
    return stops, legs.select("route_id", F.col("src").alias("src_position"), F.col("dst").alias("dst_position"), "minutes")


def latest_departures(schedule: DataFrame, departures: DataFrame) -> DataFrame:
    """The latest departure that keeps every delivery window of a schedule, and the first stop that forbids a later one.

    Leaving later shifts all finish times alike, so the least time between a finish and its
    window's close decides. Without any window there is no latest departure.
    """
    spare = diff_micros(F.col("time_window_close"), F.col("finish_at"))
    least = schedule.withColumn("spare", spare).groupBy("route_id").agg(
        F.min(F.when(F.col("spare").isNotNull(), F.struct("spare", "position", "stop_id"))).alias("least"))
    df = departures.join(least, "route_id")
    slack = F.when(F.col("source") != "as_of", round_even(F.col("least.spare") / F.lit(60_000_000.0), 2))
    return df.select("route_id", "departure", add_micros(F.col("departure"), F.col("least.spare")).alias("latest_departure"),
                     slack.alias("slack_min"), F.col("least.stop_id").alias("deciding_stop_id"))


def departure_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each re-sequenced route must leave at the latest to keep all its delivery windows."""
    ri = routing_inputs(spark, data_dir)
    solved = solve(search_inputs(ri.rstops, ri.matrix, ri.departures)).checkpoint()
    return latest_departures(R.route_schedule(*in_solved_order(ri.rstops, ri.matrix, solved), ri.departures), ri.departures)


def compare_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop-by-stop new order next to the original one, flagging moved stops."""
    ri = routing_inputs(spark, data_dir)
    report, _ = optimize_routes_frames(ri)
    exploded = report.select("route_id", F.posexplode("optimized_stop_ids").alias("_p", "stop_id"))
    j = exploded.join(ri.rstops.select("route_id", "stop_id", "stop_sequence", "position", "latitude", "longitude"),
                      on=["route_id", "stop_id"], how="left")
    return j.select(
        "route_id", (F.col("_p") + 1).cast("int").alias("position"), "stop_id",
        F.col("stop_sequence").alias("original_sequence"), F.col("position").alias("original_position"),
        "latitude", "longitude", ((F.col("_p") + 1) != F.col("position")).alias("moved"),
    )


def original_from_solver(solved: DataFrame, key: str, key_type) -> DataFrame:
    """Current-order cost figures as the search evaluated them (used when delays depend on the order)."""
    o = solved.select(
        F.col("route_key").cast(key_type).alias(key),
        F.col("orig_travel_us").alias("travel_us"), F.col("orig_service_us").alias("service_us"),
        F.col("orig_delay_us").alias("delay_us"), F.col("orig_missed_windows").alias("missed_windows"),
    )
    return R.with_cost_columns(o)


def order_delay_rows(features: DataFrame, rstops: DataFrame, matrix: DataFrame, travel_step: Callable[[Column], Column],
                     position_step: Callable[[Column], Column]) -> DataFrame:
    """Feature rows of every stop for each step of its position and of the travel time to it.

    A stop's delay depends on the order only through its position (as
    ``stop_sequence``) and the travel minutes from its predecessor (as
    ``planned_travel_min``, 0 for the first stop). The model tells few steps of each apart, so one row for
    each pair of steps covers every order, and a stop has a bounded number of rows however long its route is.
    """
    features = features.drop("stop_sequence", "planned_travel_min", "position", "route_id")
    # Copies of a stop differ in the distance to the next one: it is 0 up to the last copy, which has the real one, or none.
    distance = F.col("distance_to_next_stop")
    order = [distance.isNull().alias("_last"), distance, *[F.col(c) for c in features.columns if c not in ("stop_id", "distance_to_next_stop")]]
    features = features.groupBy("stop_id").agg(F.max(F.struct(*order)).alias("_f")).select("stop_id", "_f.*").drop("_last")
    stops = rstops.select("route_id", "stop_id", F.col("position").alias("stop_position"))
    legs = stops.select("route_id", "stop_position", F.lit(0.0).alias("planned_travel_min")).unionByName(
        matrix.select("route_id", F.col("dst_position").alias("stop_position"), F.col("minutes").alias("planned_travel_min")))
    travels = legs.groupBy("route_id", "stop_position", travel_step(F.col("planned_travel_min")).alias("travel_step")).agg(
        F.min("planned_travel_min").alias("planned_travel_min"))
    places = rstops.groupBy("route_id", position_step(F.col("position")).alias("position_step")).agg(F.min("position").alias("stop_sequence"))
    return stops.join(features, "stop_id", "left").join(travels, ["route_id", "stop_position"]).join(places, "route_id")


def model_delays(model: DelayModel, features: DataFrame, rstops: DataFrame, matrix: DataFrame) -> OrderDelays:
    """The model's delay of every stop at any place in any order."""
    travel_step, position_step = partial(model.step_of, "planned_travel_min"), partial(model.step_of, "stop_sequence")
    scored = raw_predictions(model, order_delay_rows(features, rstops, matrix, travel_step, position_step))
    delays = scored.select("route_id", "stop_position", "position_step", "travel_step", predicted_delay(F.col("prediction")).alias("delay_min"))
    return OrderDelays(delays, travel_step, position_step)


def optimize_routes_model_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-sequence every valid route with stop delays from the trained delay model."""
    from fleetlens.plans.enrichment_jobs import feature_table
    from fleetlens.plans.model_jobs import delay_model

    ri = routing_inputs(spark, data_dir)
    delays = model_delays(delay_model(spark, data_dir), feature_table(spark, data_dir), ri.rstops, ri.matrix)
    solved = solve(search_inputs(ri.rstops, ri.matrix, ri.departures, step_delays=delays)).checkpoint()
    original = original_from_solver(solved, "route_id", "string")
    report = optimization_report(original, solved, ri.rstops, ri.tortuosity)
    rejects = rejected_routes(ri.validation, solved).select("route_id", "n_stops", "reasons")
    return workspace.write_outcome(spark, data_dir, "optimized_routes_model_delay", report, rejects)
