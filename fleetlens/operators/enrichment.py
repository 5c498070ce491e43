"""Stop enrichment: route attributes, nearest weather reading, nearest traffic reading.

The two nearest-reading joins are range joins in space (and time). A direct range join is a
nested loop, so both give the join equality keys instead. Readings lie in the cells of a grid, and a stop looks into
the cells, at most two along each axis, that its search radius can reach:

* weather: points are unit vectors on the sphere, cut into cubes, and times lie in buckets of
  twice the time tolerance. Working on the sphere needs no special case at the poles or at longitude +/-180.
* traffic: a flat grid of (lat, lon) in radians, with weekday and hour as further keys; readings at one
  position and slot are first reduced to the one with the smallest id (a busy segment reports
  thousands of times at one position), so the join carries positions, not raw readings.

Where readings are dense, cells are halved until they hold few, and stops there search a radius halved as often. A
stop that finds nothing goes on to cells twice as wide. So the pairs to compare grow with the
number of stops, not with the density of readings.

Both joins search once per distinct stop key (position and time), carry only ids through the
candidate join, take the minimum ``(distance, id)`` per key and join the winner's columns back.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.geo import haversine_km, planar_km, unit_vector, valid_position, EARTH_RADIUS_KM
from fleetlens.functions.partitions import shuffle_partitions
from fleetlens.functions.timeparts import add_micros, epoch_micros, weekday_monday0
from fleetlens.plans.workspace import saved

# Route attributes a stop may use as inputs; outcome columns (durations, delays,
# rates, factors) stay out so the delay label cannot leak.
ROUTE_META_COLUMNS = [
    "vehicle_type", "weather_condition", "traffic_level", "road_incident", "incident_severity",
    "temperature_c", "precipitation_mm", "wind_speed_kmh", "humidity_pct", "visibility_km",
]

# Reading columns copied onto a matched stop, prefixed w_ and t_.
WEATHER_COLUMNS = [
    "weather_condition", "temperature_c", "feels_like_c", "precipitation_mm", "precipitation_type",
    "wind_speed_kmh", "wind_direction_deg", "humidity_pct", "pressure_hpa", "visibility_km",
    "cloud_cover_pct", "uv_index", "road_surface_condition", "delay_risk_score",
]
TRAFFIC_COLUMNS = [
    "free_flow_speed_kmh", "current_speed_kmh", "congestion_ratio", "traffic_level",
    "incident_reported", "avg_vehicle_count_per_min",
]

WEATHER_RADIUS_KM = 50.0
WEATHER_WINDOW_HOURS = 2
TRAFFIC_RADIUS_KM = 30.0
_WEATHER_KEY = ["latitude", "longitude", "planned_arrival"]
_TRAFFIC_KEY = ["latitude", "longitude", "_weekday", "_hour"]


def join_route_meta(stops: DataFrame, routes: DataFrame) -> DataFrame:
    """Left-join the ten route attributes onto every stop row (exact route_id match).

    Repeated route rows are copies, so one per route_id is kept. Attribute names
    that clash with stop columns get the suffix ``_route``.
    """
    meta = routes.select("route_id", *ROUTE_META_COLUMNS).dropDuplicates(["route_id"])
    renamed = [
        F.col(c).alias(f"{c}_route" if c in stops.columns else c) for c in ROUTE_META_COLUMNS
    ]
    return stops.join(meta.select("route_id", *renamed), on="route_id", how="left")


# ---------------------------------------------------------------- nearest readings


#: Search keys per task above which a grid cell is split across several tasks.
HOT_CELL_KEYS = 200_000

#: The most hot cells that are sent to every task.
BROADCAST_CELLS = 10_000

#: A cell with more readings is halved along every axis, at most HALVINGS times.
DENSE_CELL_READINGS = 32
HALVINGS = 8


@dataclass(frozen=True)
class Search:
    """How to look for the nearest reading of a key within ``radius_km``.

    ``key`` and ``reading`` give a point's place on each axis, in units in which no two points within a distance of
    ``unit_km`` lie more than 1 apart. ``equal`` names columns that must agree; for those in ``near``, a
    key looks at several values. Only pairs that satisfy ``fits`` count.
    """

    key_columns: list[str]
    reading_id: str
    key: list[Column]
    reading: list[Column]
    unit_km: float
    radius_km: float
    distance_km: Column
    equal: list[str]
    near: dict[str, Column] = field(default_factory=dict)
    fits: Column | None = None

    @property
    def cells(self) -> list[str]:
        return [f"_c{i}" for i in range(len(self.key))]

    def cells_of(self, points: list[Column], shift: int = 0) -> dict[str, Column]:
        """The cell of each point, or of one as far away as a search reaches; cells are twice that long, and halved ``_halved`` times."""
        places = [x * F.pow(F.lit(2.0), "_halved") / (2 * 1.001 * self.radius_km / self.unit_km) + shift / 2 for x in points]
        return {name: F.floor(x) for name, x in zip(self.cells, places)}


def _dense_cells(readings: DataFrame, search: Search) -> DataFrame:
    """Cells to halve, with the number of halvings (``_halved``) that made them."""
    finest = readings.withColumn("_halved", F.lit(HALVINGS - 1)).withColumns(search.cells_of(search.reading))
    finest = finest.groupBy(*search.equal, *search.cells).count()
    levels = finest.withColumn("_halved", F.explode(F.sequence(F.lit(0), F.lit(HALVINGS - 1))))
    wider = {c: F.expr(f"shiftright({c}, {HALVINGS - 1} - _halved)") for c in search.cells}
    counts = levels.withColumns(wider).groupBy("_halved", *search.equal, *search.cells).agg(F.sum("count").alias("_n"))
    return counts.where(F.col("_n") > DENSE_CELL_READINGS).drop("_n")


def nearest_readings(keys: DataFrame, readings: DataFrame, search: Search) -> DataFrame:
    """Id and ``distance_km`` of the nearest reading of each key that has one; of equally near ones, the smallest id.

    A key starts in the smallest cell around it whose parent is dense. All readings within the cell's reach are seen
    there, so the nearest of them is the nearest of all; a key without any goes on to wider cells.
    """
    dense = saved(_dense_cells(readings, search))
    deepest = dense.agg(F.max("_halved")).first()[0]
    if deepest is None:
        waiting = keys.withColumn("_halved", F.lit(0))
        return _search_cells(waiting, waiting.count(), readings.withColumn("_halved", F.lit(0)), search)
    around = keys.withColumn("_halved", F.explode(F.sequence(F.lit(0), F.lit(deepest)))).withColumns(search.cells_of(search.key))
    starts = around.join(dense, ["_halved", *search.equal, *search.cells]).groupBy(*search.key_columns).agg((F.max("_halved") + 1).alias("_halved"))
    waiting = keys.join(starts, search.key_columns, "left").withColumn("_halved", F.coalesce("_halved", F.lit(0)))
    waiting = saved(waiting.repartition(shuffle_partitions(keys.sparkSession), *search.key_columns))
    readings = readings.withColumn("_halved", F.explode(F.sequence(F.lit(0), F.lit(deepest + 1))))
    found, wider = [], 1
    while (count := waiting.count()) or not found:
        found.append(saved(_search_cells(waiting, count, readings, search)))
        left = waiting.where("_halved > 0").join(found[-1], search.key_columns, "left_anti")
        waiting = saved(left.withColumn("_halved", F.greatest(F.col("_halved") - wider, F.lit(0))))
        wider *= 2
    return reduce(DataFrame.unionByName, found)


def _search_cells(keys: DataFrame, count: int, readings: DataFrame, search: Search) -> DataFrame:
    """The nearest reading within the reach of each key's cells. There are ``count`` keys."""
    places = keys
    for name, values in search.near.items():
        places = places.withColumn(name, F.explode(F.array_distinct(values)))
    low, high = search.cells_of(search.key, -1), search.cells_of(search.key, 1)
    for name in search.cells:
        places = places.withColumn(name, F.explode(F.array_distinct(F.array(low[name], high[name]))))
    pairs = _candidate_join(places, readings.withColumns(search.cells_of(search.reading)), ["_halved", *search.equal, *search.cells], count)
    pairs = pairs if search.fits is None else pairs.where(search.fits)
    near = pairs.select(*search.key_columns, "_halved", search.reading_id, search.distance_km.alias("distance_km"))
    best = near.where(F.col("distance_km") <= search.radius_km * F.pow(F.lit(0.5), "_halved")).groupBy(*search.key_columns).agg(
        F.min(F.struct("distance_km", search.reading_id)).alias("_best"))
    return best.select(*search.key_columns, f"_best.{search.reading_id}", "_best.distance_km")


def _candidate_join(keys: DataFrame, readings: DataFrame, cells: list[str], most: int) -> DataFrame:
    """Inner equi-join of search keys and readings on grid cells, with hot cells salted.

    A dense area can put a large share of all stops into one cell. The keys of a cell that holds more than
    ``HOT_CELL_KEYS`` are spread over several salts and the cell's readings are repeated for each
    one, so no task gets more than about ``HOT_CELL_KEYS`` keys of one cell. ``most`` bounds the keys in any cell.

    Keys are then hash-partitioned by cell and salt into the session's shuffle
    partition count: the join is light in bytes but heavy in CPU (a distance
    per candidate pair), and a fixed count keeps adaptive execution from
    packing it into one or two tasks because the inputs look small.
    """
    hot = keys.groupBy(*cells).count().where(F.col("count") > HOT_CELL_KEYS)
    hot = hot.select(*cells, F.ceil(F.col("count") / HOT_CELL_KEYS).cast("int").alias("_salts"))
    number = hot.limit(BROADCAST_CELLS + 1).count() if most > HOT_CELL_KEYS else 0
    if number:
        hot = F.broadcast(hot) if number <= BROADCAST_CELLS else hot
        salt = F.pmod(F.xxhash64(*keys.columns), F.coalesce("_salts", F.lit(1))).cast("int")
        keys = keys.join(hot, cells, "left").withColumn("_salt", salt).drop("_salts")
        salts = F.explode(F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) - 1))
        readings = readings.join(hot, cells, "left").withColumn("_salt", salts).drop("_salts")
        cells = [*cells, "_salt"]
    return keys.repartition(shuffle_partitions(keys.sparkSession), *cells).join(readings, cells)


def _latitude_in_reach(reading_latitude: str, radius_km: float) -> Column:
    """False where the latitudes alone put a reading out of a key's reach: a cheap test that spares most pairs the distance."""
    furthest = math.degrees(radius_km / EARTH_RADIUS_KM) * 1.000001
    return F.abs(F.col("latitude") - F.col(reading_latitude)) * F.expr("shiftleft(1, _halved)") <= furthest


# ---------------------------------------------------------------- weather


def weather_matches(stops: DataFrame, weather: DataFrame, radius_km: float = WEATHER_RADIUS_KM,
                    window_hours: int = WEATHER_WINDOW_HOURS) -> DataFrame:
    """Nearest reading per distinct (latitude, longitude, planned_arrival) of the stops.

    Candidates have a timestamp within +/- ``window_hours`` (inclusive) and a
    haversine distance of at most ``radius_km``; the nearest wins, ties go to the
    smallest ``obs_id``. Closeness in time does not rank. Returns the key,
    ``obs_id``, ``distance_km`` and the 14 ``w_`` columns.
    """
    window = window_hours * 3600 * 1_000_000
    at, read_at = epoch_micros(F.col("planned_arrival")), epoch_micros(F.col("timestamp"))
    search = Search(
        key_columns=_WEATHER_KEY, reading_id="obs_id", equal=["_bucket"],
        key=list(unit_vector(F.col("latitude"), F.col("longitude"))), reading=list(unit_vector(F.col("_lat"), F.col("_lon"))),
        unit_km=EARTH_RADIUS_KM, radius_km=radius_km,
        distance_km=haversine_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon")),
        near={"_bucket": F.array(*[F.floor((at + shift) / (2 * window)) for shift in (-window, window)])},
        # A latitude beyond a pole names a place on its other side.
        fits=F.col("planned_arrival").between(F.col("_from"), F.col("_to"))
        & ((F.abs(F.col("_lat")) > 90.0) | _latitude_in_reach("_lat", radius_km)),
    )
    keys = (
        stops.select(*_WEATHER_KEY)
        .where(F.col("planned_arrival").isNotNull() & valid_position(F.col("latitude"), F.col("longitude")))
        .distinct().withColumn("_bucket", F.floor(at / (2 * window)))
    )
    readings = weather.where("timestamp is not null and latitude is not null and longitude is not null").select(
        "obs_id", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), F.floor(read_at / (2 * window)).alias("_bucket"),
        add_micros(F.col("timestamp"), F.lit(-window)).alias("_from"), add_micros(F.col("timestamp"), F.lit(window)).alias("_to"),
    ).distinct()
    values = weather.select("obs_id", *[F.col(c).alias(f"w_{c}") for c in WEATHER_COLUMNS]).dropDuplicates(["obs_id"])
    return nearest_readings(keys, readings, search).join(values, on="obs_id", how="left")


def join_nearest_weather(stops: DataFrame, weather: DataFrame, **kw) -> DataFrame:
    """One row per stop row: the matched ``obs_id``, ``distance_km`` and ``w_`` columns."""
    matches = weather_matches(stops, weather, **kw)
    return stops.join(matches, on=_WEATHER_KEY, how="left")


# ---------------------------------------------------------------- traffic


def _stop_slot(stops: DataFrame) -> DataFrame:
    return stops.withColumns(
        {"_weekday": weekday_monday0(F.col("planned_arrival")), "_hour": F.hour(F.col("planned_arrival"))}
    )


def traffic_matches(
    stops: DataFrame,
    traffic: DataFrame,
    radius_km: float = TRAFFIC_RADIUS_KM,
) -> DataFrame:
    """Nearest traffic reading per distinct (latitude, longitude, weekday, hour) of the stops.

    Slot readings share the stop's weekday and have an hour within one of the
    stop's, not wrapping midnight; dates are ignored. When no reading at all is
    in the stop's slot, every reading is a candidate and ``used_fallback`` is
    true. Distance is 6371 x Euclidean distance of (lat, lon) in radians; the
    nearest within ``radius_km`` wins, ties to the smallest ``reading_id``.

    Readings at one position are reduced to the smallest id per slot before the
    join (equal distance, so only that one can win).
    """
    keys = (
        _stop_slot(stops)
        .where(F.col("planned_arrival").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select(*_TRAFFIC_KEY)
        .distinct()
    )
    readings = traffic.where(F.col("center_lat").isNotNull() & F.col("center_lon").isNotNull())
    # Each reading serves the stop hours h with |h - hour| <= 1 inside 0..23.
    slot_readings = (
        readings.where(F.col("day_of_week").between(0, 6) & F.col("hour_of_day").between(0, 23))
        .select(
            "reading_id", "center_lat", "center_lon",
            F.col("day_of_week").alias("_weekday"),
            F.explode(F.sequence(F.col("hour_of_day") - 1, F.col("hour_of_day") + 1)).alias("_hour"),
        )
        .where(F.col("_hour").between(0, 23))
    )
    # Slots holding any reading: at most 7 x 24 rows, so broadcasting is bounded.
    covered = slot_readings.select("_weekday", "_hour").distinct().withColumn("_covered", F.lit(True))
    keys = keys.join(F.broadcast(covered), on=["_weekday", "_hour"], how="left").withColumn(
        "used_fallback", F.col("_covered").isNull()
    ).drop("_covered")

    slot_positions = slot_readings.groupBy("_weekday", "_hour", "center_lat", "center_lon").agg(
        F.min("reading_id").alias("reading_id"))
    all_positions = readings.groupBy("center_lat", "center_lon").agg(F.min("reading_id").alias("reading_id"))

    def nearest(keys: DataFrame, positions: DataFrame, equal: list[str]) -> DataFrame:
        search = Search(
            key_columns=_TRAFFIC_KEY, reading_id="reading_id", equal=equal,
            key=[F.radians("latitude"), F.radians("longitude")], reading=[F.radians("center_lat"), F.radians("center_lon")],
            unit_km=EARTH_RADIUS_KM, radius_km=radius_km,
            distance_km=planar_km(F.col("latitude"), F.col("longitude"), F.col("center_lat"), F.col("center_lon")),
            fits=_latitude_in_reach("center_lat", radius_km),
        )
        return nearest_readings(keys.select(*_TRAFFIC_KEY), positions, search)

    in_slot = nearest(keys.where(~F.col("used_fallback")), slot_positions, ["_weekday", "_hour"])
    without_slot = keys.where("used_fallback")
    fallback = in_slot.limit(0) if without_slot.isEmpty() else nearest(without_slot, all_positions, [])
    best = in_slot.unionByName(fallback)
    values = traffic.select("reading_id", *[F.col(c).alias(f"t_{c}") for c in TRAFFIC_COLUMNS]).dropDuplicates(
        ["reading_id"]
    )
    matched = best.join(values, on="reading_id", how="left")
    return keys.select(*_TRAFFIC_KEY, "used_fallback").join(matched, on=_TRAFFIC_KEY, how="left")


def join_nearest_traffic(stops: DataFrame, traffic: DataFrame, **kw) -> DataFrame:
    """One row per stop row: matched ``reading_id``, ``distance_km``, ``used_fallback`` and ``t_`` columns."""
    matches = traffic_matches(stops, traffic, **kw)
    return _stop_slot(stops).join(matches, on=_TRAFFIC_KEY, how="left").drop("_weekday", "_hour")


# ---------------------------------------------------------------- all together


def enrich_stops(
    stops: DataFrame,
    routes: DataFrame | None,
    weather: DataFrame | None,
    traffic: DataFrame | None,
) -> DataFrame:
    """Stops with route attributes, then ``w_`` and ``t_`` columns; one row per stop row.

    A side table that is absent or has no rows contributes no columns. An empty
    stops table is an error. Both kinds of readings are searched at the same time.
    """
    if stops.isEmpty():
        raise ValueError("route_stops has no rows; nothing to enrich")
    stop_cols = stops.columns
    out = stops
    cols = list(stop_cols)
    if routes is not None and not routes.isEmpty():
        out = join_route_meta(out, routes)
        cols += [f"{c}_route" if c in stop_cols else c for c in ROUTE_META_COLUMNS]
    has_weather, has_traffic = (table is not None and not table.isEmpty() for table in (weather, traffic))
    with ThreadPoolExecutor(2) as pool:  # each search runs many short jobs, which leave room for those of the other
        by_weather = pool.submit(weather_matches, stops, weather) if has_weather else None
        by_traffic = pool.submit(traffic_matches, stops, traffic) if has_traffic else None
    if by_weather:
        out = out.join(by_weather.result().drop("obs_id", "distance_km"), on=_WEATHER_KEY, how="left")
        cols += [f"w_{c}" for c in WEATHER_COLUMNS]
    if by_traffic:
        out = _stop_slot(out).join(by_traffic.result().drop("reading_id", "distance_km", "used_fallback"), on=_TRAFFIC_KEY, how="left")
        cols += [f"t_{c}" for c in TRAFFIC_COLUMNS]
    return out.select(*cols)


def match_rate(enriched: DataFrame) -> DataFrame:
    """Share of stops with any ``w_`` value and with any ``t_`` value."""
    w = [c for c in enriched.columns if c.startswith("w_")]
    t = [c for c in enriched.columns if c.startswith("t_")]

    def any_set(cols: list[str]) -> Column:
        if not cols:
            return F.lit(False)
        return F.greatest(*[F.col(c).isNotNull() for c in cols]) if len(cols) > 1 else F.col(cols[0]).isNotNull()

    return enriched.agg(
        F.count(F.lit(1)).alias("stops"),
        F.count_if(any_set(w)).alias("weather_matched"),
        F.count_if(any_set(t)).alias("traffic_matched"),
    ).select(
        "stops", "weather_matched", "traffic_matched",
        (F.col("weather_matched") / F.col("stops")).alias("weather_rate"),
        (F.col("traffic_matched") / F.col("stops")).alias("traffic_rate"),
    )
