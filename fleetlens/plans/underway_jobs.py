"""Re-sequencing of routes that are under way: the order of the stops that are still open, from where the courier stands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.numeric import minutes_to_micros
from fleetlens.functions.timeparts import add_micros
from fleetlens.operators import routing as R
from fleetlens.plans import routing_jobs as RJ
from fleetlens.plans import workspace

#: Minutes after a route's departure at which its state is judged.
CHECK_AFTER_MIN = 60


def underway_stops(rstops: DataFrame, departures: DataFrame, check_after_min: float = CHECK_AFTER_MIN) -> DataFrame:
    """The courier's last stop (``position`` 1) and the open stops (from 2) of each route with a done and two open stops.

    A stop is done if its actual arrival is not after the check. The courier leaves the last one, of several at the
    same time the one of higher stop_sequence, when its service ends, but not before the check.
    """
    route = Window.partitionBy("route_id")
    stops = rstops.join(departures.select("route_id", add_micros(F.col("departure"), minutes_to_micros(F.lit(float(check_after_min)))).alias("check_time")), "route_id")
    stops = stops.withColumn("done", F.coalesce(F.col("actual_arrival") <= F.col("check_time"), F.lit(False)))
    ended = add_micros(F.col("actual_arrival"), minutes_to_micros(F.col("planned_service_min")))
    last = F.max(F.when(F.col("done"), F.struct("actual_arrival", "stop_sequence", ended.alias("ended"), "stop_id"))).over(route)
    stops = stops.withColumns({"last": last, "done_stops": F.count_if("done").over(route).cast("int"), "open_stops": F.count_if(~F.col("done")).over(route)})
    stops = stops.where((F.col("done_stops") >= 1) & (F.col("open_stops") >= 2) & (~F.col("done") | (F.col("stop_id") == F.col("last.stop_id"))))
    in_order = Window.partitionBy("route_id").orderBy(F.col("done").desc(), "stop_sequence")
    return stops.withColumns({
        "was": F.col("position"), "position": F.row_number().over(in_order).cast("int"),
        "last_stop_id": F.col("last.stop_id"), "leaves_at": F.greatest("check_time", "last.ended"),
    }).drop("last", "open_stops")


def reoptimize_underway_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new order for the open stops of every route under way; writes the results, and the routes whose search failed."""
    ri = RJ.routing_inputs(spark, data_dir)
    stops = workspace.saved(underway_stops(ri.rstops, ri.departures))
    src = stops.select("route_id", F.col("was").alias("src_position"), F.col("position").alias("src"))
    dst = stops.select("route_id", F.col("was").alias("dst_position"), F.col("position").alias("dst"))
    matrix = ri.matrix.join(src, ["route_id", "src_position"]).join(dst, ["route_id", "dst_position"]).select(
        "route_id", F.col("src").alias("src_position"), F.col("dst").alias("dst_position"), "minutes")

    # The last done stop stays first and costs nothing any more.
    def still(column: str, done: float | None) -> Column:
        return F.when(F.col("done"), done).otherwise(F.col(column)).alias(column)

    left = stops.select("route_id", "position", still("planned_service_min", 0.0), still("delay_probability", 0.0), still("time_window_close", None))
    routes = stops.where("done").select("route_id", "check_time", "done_stops", "last_stop_id", "leaves_at")
    starts = routes.select("route_id", F.col("leaves_at").alias("departure"), F.array(F.lit(0)).alias("pins"))
    solved = workspace.saved(RJ.solve(RJ.search_inputs(left, matrix, starts, pins=starts)))

    found = solved.where("error is null").withColumnRenamed("route_key", "route_id")
    order = found.select("route_id", F.posexplode("order").alias("place", "index")).where("place > 0").withColumn("position", F.col("index") + 1)
    order = order.join(stops.select("route_id", "position", "stop_id"), ["route_id", "position"]).groupBy("route_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "stop_id")))["stop_id"].alias("optimized_stop_ids"))
    before = RJ.original_from_solver(solved.where("error is null"), "route_id", "string").select(
        "route_id", F.col("missed_windows").alias("original_missed_windows"), F.col("cost").alias("original_cost"))
    after = R.with_cost_columns(found).select("route_id", F.col("missed_windows").alias("optimized_missed_windows"), F.col("cost").alias("optimized_cost"))
    results = routes.join(order, "route_id").join(before, "route_id").join(after, "route_id").select(
        *routes.columns, "optimized_stop_ids", "original_missed_windows", "optimized_missed_windows", "original_cost", "optimized_cost")
    failed = solved.where("error is not null").select(F.col("route_key").alias("route_id"), "error")
    return workspace.write_outcome(spark, data_dir, "underway_routes", results, failed)
