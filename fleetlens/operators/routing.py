"""Route-level operators: validation, routing stops, tortuosity, distance matrix, schedule and cost.

All minute quantities that feed a schedule or a cost are converted once to whole
microseconds (rounded) and summed as integers, so equal costs are exactly equal
in every engine and ties break the same way.

Every per-route step is a window or an aggregate keyed by ``route_id``; the
routing stops are hash-partitioned by ``route_id`` once, so the windows,
aggregates and self-join that follow reuse that partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.geo import haversine_km
from fleetlens.functions.numeric import minutes_to_micros, round_even
from fleetlens.functions.partitions import shuffle_partitions
from fleetlens.functions.timeparse import format_iso
from fleetlens.functions.timeparts import add_micros

DEFAULT_SERVICE_MIN = 10.0
DEFAULT_DELAY_PROBABILITY = 0.2
DEFAULT_PREV_DISTANCE_KM = 0.0
HEURISTIC_DELAY_PER_PROBABILITY_MIN = 15.0
MISSED_WINDOW_PENALTY_MIN = 30.0
ASSUMED_SPEED_KMH = 50.0
DEFAULT_TORTUOSITY = 1.3
TORTUOSITY_RANGE = (0.9, 4.0)
DEFAULT_AS_OF = dt.datetime(2025, 6, 1, 0, 0, 0)
MICROS_PER_MIN = 60_000_000


def _stop_order(route_col: str = "route_id") -> Window:
    return Window.partitionBy(route_col).orderBy(F.col("stop_sequence").asc_nulls_last(), F.col("stop_id"))


def by_route(stops: DataFrame) -> DataFrame:
    """Stops hash-partitioned by ``route_id`` into the session's shuffle partition count.

    Every per-route step downstream (de-duplication, validation, windows, the
    matrix self-join, aggregates) then reuses this one shuffle. The fixed count
    also keeps adaptive execution from packing CPU-heavy per-route work into a
    few tasks.
    """
    n = shuffle_partitions(stops.sparkSession)
    return stops.repartition(n, "route_id")


def distinct_stops(stops: DataFrame) -> DataFrame:
    """One row per stop_id (repeated stop_ids are exact copies of one stop of one route).

    De-duplicating on (route_id, stop_id) keeps the route partitioning intact.
    """
    return stops.dropDuplicates(["route_id", "stop_id"])


def validate_routes(stops: DataFrame, distinct: bool = True) -> DataFrame:
    """Per route: distinct stops, validity and the sorted reasons it cannot be re-sequenced.

    ``distinct=False`` takes stops already de-duplicated and partitioned by route.
    """
    s = distinct_stops(by_route(stops)) if distinct else stops
    bad_field = (
        F.col("stop_sequence").isNull() | F.col("latitude").isNull() | F.col("longitude").isNull()
        | ~F.col("latitude").between(-90.0, 90.0) | ~F.col("longitude").between(-180.0, 180.0)
    )
    agg = s.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("n_stops"),
        F.count("stop_sequence").alias("_n_seq"),
        F.count_distinct("stop_sequence").alias("_n_distinct_seq"),
        F.max(bad_field.cast("int")).alias("_missing"),
        F.max((F.col("stop_sequence") < 1).cast("int")).alias("_bad_seq"),
    )
    reasons = F.array_sort(
        F.array_compact(
            F.array(
                F.when(F.col("n_stops") < 2, F.lit("too_few_stops")),
                F.when(F.col("_n_seq") > F.col("_n_distinct_seq"), F.lit("duplicate_sequence")),
                F.when(F.col("_missing") == 1, F.lit("missing_field")),
                F.when(F.col("_bad_seq") == 1, F.lit("bad_sequence")),
            )
        )
    )
    return agg.select(
        "route_id", F.col("n_stops").cast("int"), (F.size(reasons) == 0).alias("valid"), reasons.alias("reasons")
    )


def routing_stops(stops: DataFrame, validation: DataFrame | None = None, distinct: bool = True) -> DataFrame:
    """Distinct stops of valid routes with defaults applied and their 1-based current position.

    Output stays hash-partitioned by ``route_id`` (see ``by_route``) for the
    per-route steps that follow.
    """
    validation = validation if validation is not None else validate_routes(stops, distinct)
    valid = validation.where("valid").select("route_id")
    base = distinct_stops(by_route(stops)) if distinct else stops
    s = base.join(valid, on="route_id", how="left_semi")
    w = Window.partitionBy("route_id").orderBy("stop_sequence")
    return s.withColumns(
        {
            "planned_service_min": F.coalesce(F.col("planned_service_min"), F.lit(DEFAULT_SERVICE_MIN)),
            "delay_probability": F.coalesce(F.col("delay_probability"), F.lit(DEFAULT_DELAY_PROBABILITY)),
            "distance_from_prev_km": F.coalesce(F.col("distance_from_prev_km"), F.lit(DEFAULT_PREV_DISTANCE_KM)),
            "position": F.row_number().over(w).cast("int"),
        }
    )


def route_tortuosity(stops: DataFrame, route_col: str = "route_id", distinct: bool = True) -> DataFrame:
    """Mean ratio of reported leg distance to straight-line distance per route.

    Legs join consecutive distinct stops (by stop_sequence, nulls last, then
    stop_id); a leg counts when its haversine distance exceeds 0.1 km and the
    reported distance is above 0. The mean is clipped to [0.9, 4.0]; 1.3 when no
    leg counts.
    """
    s = distinct_stops(by_route(stops)) if distinct else stops
    w = _stop_order(route_col)
    prev_lat, prev_lon = F.lag("latitude").over(w), F.lag("longitude").over(w)
    legs = s.select(
        route_col,
        haversine_km(prev_lat, prev_lon, F.col("latitude"), F.col("longitude")).alias("_hav"),
        F.col("distance_from_prev_km").alias("_reported"),
    )
    ok = (F.col("_hav") > 0.1) & (F.col("_reported") > 0)
    agg = legs.groupBy(route_col).agg(
        F.count_if(ok).cast("int").alias("legs_used"),
        F.avg(F.when(ok, F.col("_reported") / F.col("_hav"))).alias("_mean"),
    )
    lo, hi = TORTUOSITY_RANGE
    tort = F.when(F.col("_mean").isNull(), F.lit(DEFAULT_TORTUOSITY)).otherwise(
        F.least(F.greatest(F.col("_mean"), F.lit(lo)), F.lit(hi))
    )
    return agg.select(route_col, "legs_used", tort.alias("tortuosity"))


def leg_minutes(km: Column, speed_kmh: float = ASSUMED_SPEED_KMH) -> Column:
    speed = speed_kmh if speed_kmh > 0 else ASSUMED_SPEED_KMH
    return round_even(km / speed * 60.0, 2)


def distance_matrix(rstops: DataFrame, tortuosity: DataFrame, route_col: str = "route_id") -> DataFrame:
    """Road km and travel minutes for every ordered pair of different stops of a route.

    km = round4(haversine x tortuosity), minutes = round2(km / 50 x 60). A self-
    join on the route key: a route of n stops gives n(n-1) rows.
    """
    base = rstops.join(tortuosity.select(route_col, "tortuosity"), on=route_col, how="left")
    src = base.select(route_col, F.col("stop_id").alias("src_stop_id"), F.col("position").alias("src_position"),
                      F.col("latitude").alias("_lat1"), F.col("longitude").alias("_lon1"), "tortuosity")
    dst = rstops.select(route_col, F.col("stop_id").alias("dst_stop_id"), F.col("position").alias("dst_position"),
                        F.col("latitude").alias("_lat2"), F.col("longitude").alias("_lon2"))
    pairs = src.join(dst, on=route_col, how="inner").where(F.col("src_position") != F.col("dst_position"))
    km = round_even(haversine_km(F.col("_lat1"), F.col("_lon1"), F.col("_lat2"), F.col("_lon2"))
                    * F.col("tortuosity"), 4)
    return pairs.select(route_col, "src_stop_id", "dst_stop_id", "src_position", "dst_position",
                        km.alias("km")).withColumn("minutes", leg_minutes(F.col("km")))


def route_departures(stops: DataFrame, routes: DataFrame | None, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Departure per route of the stops table: the route's planned departure, else ``as_of``."""
    ids = stops.select("route_id").distinct()
    as_of_lit = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")  # zone-free literal
    if routes is None:
        return ids.select("route_id", as_of_lit.alias("departure"), F.lit("as_of").alias("source"))
    planned = (
        routes.where(F.col("departure_planned").isNotNull())
        .groupBy("route_id")
        .agg(F.min("departure_planned").alias("_dep"))
    )
    j = ids.join(planned, on="route_id", how="left")
    return j.select(
        "route_id",
        F.coalesce(F.col("_dep"), as_of_lit).alias("departure"),
        F.when(F.col("_dep").isNotNull(), "route").otherwise("as_of").alias("source"),
    )


def heuristic_delay_min(prob: Column) -> Column:
    """Expected delay without a model: 15 minutes x probability (null probability as 0.2)."""
    return F.coalesce(prob, F.lit(DEFAULT_DELAY_PROBABILITY)) * HEURISTIC_DELAY_PER_PROBABILITY_MIN


def route_legs(rstops: DataFrame, matrix: DataFrame, route_col: str = "route_id") -> DataFrame:
    """Travel minutes into each stop in current order (0 for the first) and the running total."""
    edges = matrix.select(route_col, F.col("dst_position").alias("position"),
                          (F.col("src_position") + 1).alias("_next"), F.col("minutes").alias("_leg"))
    edges = edges.where(F.col("_next") == F.col("position")).drop("_next")
    legs = rstops.select(route_col, "position", "stop_id").join(edges, on=[route_col, "position"], how="left")
    legs = legs.withColumn("travel_min", F.coalesce(F.col("_leg"), F.lit(0.0))).withColumn(
        "_us", minutes_to_micros(F.col("travel_min"))
    )
    w = Window.partitionBy(route_col).orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return legs.withColumn("cumulative_travel_min", F.sum("_us").over(w) / F.lit(float(MICROS_PER_MIN))).select(
        route_col, "position", "stop_id", "travel_min", "cumulative_travel_min"
    )


def route_schedule(
    rstops: DataFrame, matrix: DataFrame, departures: DataFrame, delay_col: Column | None = None,
    route_col: str = "route_id",
) -> DataFrame:
    """Arrival and finish time of every stop in current order, its delay and whether its window is missed.

    Clock = departure + running sum of (travel into the stop) + service + delay,
    in whole microseconds. A window is missed when the finish is strictly after
    ``time_window_close``; a null close is never missed.
    """
    legs = route_legs(rstops, matrix, route_col).select(route_col, "position", "travel_min")
    delay = delay_col if delay_col is not None else heuristic_delay_min(F.col("delay_probability"))
    s = (
        rstops.join(legs, on=[route_col, "position"], how="left")
        .join(departures.select(route_col, "departure"), on=route_col, how="left")
        .withColumn("delay_min", delay)
        .withColumns(
            {
                "_travel_us": minutes_to_micros(F.col("travel_min")),
                "_service_us": minutes_to_micros(F.col("planned_service_min")),
                "_delay_us": minutes_to_micros(F.col("delay_min")),
            }
        )
    )
    w = Window.partitionBy(route_col).orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    s = s.withColumn("_step_us", F.col("_travel_us") + F.col("_service_us") + F.col("_delay_us"))
    s = s.withColumn("_end_us", F.sum("_step_us").over(w))
    arrival = add_micros(F.col("departure"), F.col("_end_us") - F.col("_service_us") - F.col("_delay_us"))
    finish = add_micros(F.col("departure"), F.col("_end_us"))
    missed = F.coalesce(finish > F.col("time_window_close"), F.lit(False))
    return s.select(
        "*", arrival.alias("arrival_at"), finish.alias("finish_at"), missed.alias("missed")
    )


def route_cost(schedule: DataFrame, route_col: str = "route_id") -> DataFrame:
    """Travel, service, delay, missed windows, total (travel + service) and penalised cost per route."""
    agg = schedule.groupBy(route_col).agg(
        F.sum("_travel_us").alias("travel_us"),
        F.sum("_service_us").alias("service_us"),
        F.sum("_delay_us").alias("delay_us"),
        F.count_if("missed").cast("int").alias("missed_windows"),
    )
    return with_cost_columns(agg)


def with_cost_columns(df: DataFrame) -> DataFrame:
    """Rounded minute figures and the exact cost (micros) from summed microsecond columns."""
    pen = int(MISSED_WINDOW_PENALTY_MIN * MICROS_PER_MIN)
    m = float(MICROS_PER_MIN)
    cost_us = F.col("travel_us") + F.col("service_us") + F.col("delay_us") + F.col("missed_windows").cast("long") * F.lit(pen).cast("long")
    return df.withColumn("cost_us", cost_us).withColumns(
        {
            "travel_min": round_even(F.col("travel_us") / m, 2),
            "service_min": round_even(F.col("service_us") / m, 2),
            "delay_min": round_even(F.col("delay_us") / m, 2),
            "total_min": round_even((F.col("travel_us") + F.col("service_us")) / m, 2),
            "cost": round_even(F.col("cost_us") / m, 2),
        }
    )


def first_stop(stops: DataFrame) -> DataFrame:
    """The lowest-sequence stop per route (ties to the smallest stop_id); routes without sequences are absent."""
    cols = ["stop_id", "stop_sequence", "latitude", "longitude", "planned_arrival", "road_type",
            "planned_travel_min", "planned_service_min", "package_count", "package_weight_kg",
            "distance_from_prev_km", "delay_probability"]
    best = (
        stops.where(F.col("stop_sequence").isNotNull())
        .groupBy("route_id")
        .agg(F.min(F.struct("stop_sequence", "stop_id", *[c for c in cols if c not in ("stop_sequence", "stop_id")]))
             .alias("_f"))
    )
    return best.select("route_id", *[F.col(f"_f.{c}").alias(c) for c in cols])


def route_summary(stops: DataFrame) -> DataFrame:
    """Per route: stop rows, total planned travel and packages, mean delay probability, centroid."""
    return stops.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum("planned_travel_min").alias("total_planned_travel_min"),
        F.sum("package_count").cast("bigint").alias("total_packages"),
        F.avg("delay_probability").alias("mean_delay_probability"),
        F.avg("latitude").alias("centroid_lat"),
        F.avg("longitude").alias("centroid_lon"),
    )


def route_manifest(stops: DataFrame) -> DataFrame:
    """Every distinct stop in route order with position, HH:mm clock times and probability in percent."""
    s = distinct_stops(stops)
    return s.select(
        "route_id",
        F.row_number().over(_stop_order()).cast("int").alias("position"),
        "stop_id", "stop_sequence", "latitude", "longitude",
        F.date_format("planned_arrival", "HH:mm").alias("planned_arrival_hhmm"),
        F.date_format("time_window_open", "HH:mm").alias("window_open_hhmm"),
        F.date_format("time_window_close", "HH:mm").alias("window_close_hhmm"),
        "planned_travel_min", "planned_service_min",
        (F.col("delay_probability") * 100.0).alias("delay_probability_pct"),
        "road_type", "package_count",
    )


def route_payloads(rstops: DataFrame) -> DataFrame:
    """One re-sequencing request record per valid route: aligned per-field lists and a JSON body."""
    fields = ["stop_id", "stop_sequence", "latitude", "longitude", "planned_arrival", "time_window_open",
              "time_window_close", "planned_service_min", "planned_travel_min", "distance_from_prev_km",
              "delay_probability", "road_type", "package_count", "package_weight_kg"]
    times = {"planned_arrival", "time_window_open", "time_window_close"}
    src = rstops.select(
        "route_id", "stop_sequence",
        F.struct(*[(format_iso(F.col(c)) if c in times else F.col(c)).alias(c) for c in fields]).alias("s"),
    )
    grouped = src.groupBy("route_id").agg(
        F.sort_array(F.collect_list(F.struct("stop_sequence", "s"))).alias("_l")
    ).withColumn("_stops", F.transform("_l", lambda e: e["s"]))
    out = grouped.select(
        "route_id",
        F.col("_stops")[0]["planned_arrival"].alias("departure_time"),
        *[F.col("_stops").getField(c).alias(c) for c in fields],
        "_stops",
    )
    body = F.to_json(F.struct("route_id", "departure_time", F.col("_stops").alias("stops")), {"ignoreNullFields": "false"})
    return out.withColumn("body", body).drop("_stops")
