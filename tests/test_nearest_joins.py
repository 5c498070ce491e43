"""Boundary cases of the nearest-reading joins, checked against hand-computed answers."""

import datetime as dt
import random
import threading

from fleetlens.operators import enrichment as E

T0 = dt.datetime(2025, 4, 7, 12, 0, 0)  # a Monday

STOP_SCHEMA = "route_id string, stop_id string, stop_sequence int, latitude double, longitude double, planned_arrival timestamp_ntz"
WEATHER_SCHEMA = (
    "obs_id string, timestamp timestamp_ntz, latitude double, longitude double, weather_condition string, "
    "temperature_c double, feels_like_c double, precipitation_mm double, precipitation_type string, "
    "wind_speed_kmh double, wind_direction_deg double, humidity_pct double, pressure_hpa double, "
    "visibility_km double, cloud_cover_pct double, uv_index double, road_surface_condition string, "
    "delay_risk_score double"
)
TRAFFIC_SCHEMA = (
    "reading_id string, segment_id string, center_lat double, center_lon double, road_type string, "
    "hour_of_day int, day_of_week int, is_rush_hour tinyint, is_weekend tinyint, free_flow_speed_kmh double, "
    "current_speed_kmh double, congestion_ratio double, traffic_level string, incident_reported tinyint, "
    "avg_vehicle_count_per_min double, timestamp timestamp_ntz"
)


def _wx(obs_id, ts, lat, lon):
    return (obs_id, ts, lat, lon, "clear", 10.0, 9.0, 0.0, "none", 5.0, 90.0, 50.0, 1010.0, 20.0, 10.0, 1.0,
            "dry", 0.1)


def _matches(spark, stops, readings):
    s = spark.createDataFrame(stops, STOP_SCHEMA)
    w = spark.createDataFrame(readings, WEATHER_SCHEMA)
    return {r["stop_id"]: (r["obs_id"], r["distance_km"]) for r in E.join_nearest_weather(s, w).collect()}


def test_weather_time_window_is_inclusive(spark):
    two_h = dt.timedelta(hours=2)
    one_s = dt.timedelta(seconds=1)
    stops = [("R", "a", 1, 47.0, 10.0, T0), ("R", "b", 2, 47.0, 10.0, T0 + two_h + one_s)]
    got = _matches(spark, stops, [_wx("W1", T0 + two_h, 47.0, 10.0)])
    assert got["a"][0] == "W1"
    assert got["b"][0] == "W1"  # exactly 2 h after the reading
    got = _matches(spark, [("R", "c", 1, 47.0, 10.0, T0 - two_h - one_s)], [_wx("W1", T0, 47.0, 10.0)])
    assert got["c"] == (None, None)


def test_weather_radius_and_nearest_in_space_not_time(spark):
    # 0.44 degrees of latitude is about 48.9 km, 0.46 about 51.1 km.
    stops = [("R", "a", 1, 47.0, 10.0, T0)]
    readings = [_wx("FAR", T0, 47.46, 10.0), _wx("NEAR_LATE", T0 + dt.timedelta(hours=1), 47.44, 10.0)]
    got = _matches(spark, stops, readings)
    assert got["a"][0] == "NEAR_LATE"
    assert abs(got["a"][1] - 48.926) < 0.01
    got = _matches(spark, stops, [_wx("FAR", T0, 47.46, 10.0)])
    assert got["a"] == (None, None)


def test_weather_tie_goes_to_smallest_id_and_across_dateline(spark):
    stops = [("R", "a", 1, 64.7, 179.99, T0), ("R", "b", 2, 64.7, -179.99, T0)]
    readings = [_wx("W2", T0, 64.7, -179.995), _wx("W1", T0, 64.7, 179.995)]
    got = _matches(spark, stops, readings)
    assert got["a"][0] == "W1"
    assert got["b"][0] == "W2"
    # Equal distances on either side of a stop: the smaller id wins.
    got = _matches(spark, [("R", "c", 1, 47.0, 10.0, T0)], [_wx("W9", T0, 47.1, 10.0), _wx("W3", T0, 46.9, 10.0)])
    assert got["c"][0] == "W3"


def test_weather_null_or_out_of_range_stop_gets_nothing(spark):
    stops = [("R", "a", 1, None, 10.0, T0), ("R", "b", 2, 47.0, 10.0, None), ("R", "c", 3, 91.2, 10.0, T0)]
    got = _matches(spark, stops, [_wx("W1", T0, 47.0, 10.0)])
    assert all(v == (None, None) for v in got.values())


def test_weather_near_pole(spark):
    stops = [("R", "a", 1, 89.9, 0.0, T0)]
    got = _matches(spark, stops, [_wx("P", T0, 89.9, 180.0)])  # across the pole, about 22 km
    assert got["a"][0] == "P"
    assert abs(got["a"][1] - 22.239) < 0.01


def _tr(rid, lat, lon, hour, dow):
    return (rid, "SEG", lat, lon, "urban", hour, dow, 0, 0, 50.0, 40.0, 0.2, "low", 0, 10.0, None)


def _traffic(spark, stops, readings):
    s = spark.createDataFrame(stops, STOP_SCHEMA)
    t = spark.createDataFrame(readings, TRAFFIC_SCHEMA)
    return {r["stop_id"]: (r["reading_id"], r["used_fallback"]) for r in E.join_nearest_traffic(s, t).collect()}


def test_traffic_slot_does_not_wrap_midnight(spark):
    midnight = dt.datetime(2025, 4, 7, 0, 30, 0)  # Monday 00:30
    stops = [("R", "a", 1, 47.0, 10.0, midnight)]
    readings = [_tr("T23", 47.0, 10.0, 23, 0), _tr("T01", 47.1, 10.0, 1, 0)]
    assert _traffic(spark, stops, readings)["a"] == ("T01", False)


def test_traffic_fallback_only_for_empty_slots(spark):
    stops = [("R", "a", 1, 47.0, 10.0, T0)]  # Monday 12:00
    # Slot holds a reading, but it is too far: no fallback, no match.
    readings = [_tr("FAR", 48.0, 10.0, 12, 0), _tr("OTHER_DAY", 47.0, 10.0, 12, 3)]
    assert _traffic(spark, stops, readings)["a"] == (None, False)
    # Empty slot: every reading is a candidate.
    readings = [_tr("OTHER_DAY", 47.0, 10.0, 12, 3)]
    assert _traffic(spark, stops, readings)["a"] == ("OTHER_DAY", True)


def test_traffic_planar_distance_has_no_cosine(spark):
    # 0.2 degrees of longitude: 22.24 km planar (about 15.2 km on the sphere at 47 N).
    stops = [("R", "a", 1, 47.0, 10.0, T0)]
    assert _traffic(spark, stops, [_tr("T", 47.0, 10.2, 12, 0)])["a"] == ("T", False)
    assert _traffic(spark, stops, [_tr("T", 47.0, 10.3, 12, 0)])["a"] == (None, False)


def test_hot_cells_are_salted_without_changing_matches(spark, sf_small, monkeypatch):
    """With a tiny hot-cell threshold every busy cell is split; matches must not change."""
    from helpers import same_rows, job

    before_w = [tuple(r) for r in job("join_nearest_weather")(spark, sf_small).collect()]
    before_t = [tuple(r) for r in job("join_nearest_traffic")(spark, sf_small).collect()]
    monkeypatch.setattr(E, "HOT_CELL_KEYS", 3)
    after_w = [tuple(r) for r in job("join_nearest_weather")(spark, sf_small).collect()]
    after_t = [tuple(r) for r in job("join_nearest_traffic")(spark, sf_small).collect()]
    assert same_rows(after_w, before_w)
    assert same_rows(after_t, before_t)


def _clustered(rng, n):
    """Points of which most lie close together, some exactly alike, and a few across longitude 180 or near a pole."""
    spread = [rng.choice([0.001, 0.02, 0.3]) for _ in range(n)]
    points = [(round(47 + rng.gauss(0, s), 4), round(10 + rng.gauss(0, s), 4)) for s in spread]
    return points + points[:5] + [(64.7, 179.99), (64.7, -179.98), (89.9, 10.0), (89.95, -170.0), (-0.01, 0.0), (0.01, 0.0)]


def test_dense_readings_give_the_same_matches_as_comparing_everything(spark, monkeypatch):
    from math import asin, cos, hypot, radians, sin, sqrt

    monkeypatch.setattr(E, "DENSE_CELL_READINGS", 3)
    rng = random.Random(8)
    hours = [dt.timedelta(hours=h) for h in range(6)]
    stops = [("R", f"S{i}", i, lat, lon, T0 + rng.choice(hours)) for i, (lat, lon) in enumerate(_clustered(rng, 150))]
    weather = [_wx(f"W{i:03}", T0 + rng.choice(hours), lat, lon) for i, (lat, lon) in enumerate(_clustered(rng, 400))]
    traffic = [_tr(f"T{i:03}", lat, lon, 12 + rng.randrange(6), 0) for i, (lat, lon) in enumerate(_clustered(rng, 400))]

    def sphere(a, b, c, d):
        a, b, c, d = map(radians, (a, b, c, d))
        return 2 * 6371 * asin(min(1, sqrt(sin((c - a) / 2) ** 2 + cos(a) * cos(c) * sin((d - b) / 2) ** 2)))

    def check(found, near):
        """The nearest reading, and the first of those at its place; distances to other places may agree in their first 9 digits."""
        least = min((round(d, 9) for d, _, _ in near), default=None)
        first = {place: i for d, i, place in sorted(near, reverse=True) if round(d, 9) == least}
        assert found in first.values() or not first and found is None

    got = _matches(spark, stops, weather)
    for _, stop, _, lat, lon, at in stops:
        near = [(sphere(lat, lon, w[2], w[3]), w[0], w[2:4]) for w in weather if abs(w[1] - at) <= dt.timedelta(hours=2)]
        check(got[stop][0], [x for x in near if x[0] <= 50])
    got = _traffic(spark, stops, traffic)
    for _, stop, _, lat, lon, at in stops:
        near = [(6371 * hypot(radians(lat) - radians(t[2]), radians(lon) - radians(t[3])), t[0], t[2:4])
                for t in traffic if abs(t[5] - at.hour) <= 1]
        assert got[stop][1] is False
        check(got[stop][0], [x for x in near if x[0] <= 30])


def test_pairs_do_not_grow_with_the_density_of_readings(spark, monkeypatch):
    rng, join, pairs = random.Random(9), E._candidate_join, []
    monkeypatch.setattr(E, "_candidate_join", lambda *a: pairs.append(join(*a).count()) or join(*a))
    stops = [("R", f"S{i}", i, 47 + rng.random() / 5, 10 + rng.random() / 5, T0) for i in range(100)]
    made = []
    for n in (1000, 8000):
        _matches(spark, stops, [_wx(f"W{i:05}", T0, 47 + rng.random() / 5, 10 + rng.random() / 5) for i in range(n)])
        made.append(sum(pairs))
        pairs.clear()
    assert made[1] < 2 * made[0] < 2 * 100 * 200


def test_both_kinds_of_readings_are_searched_at_once(spark, monkeypatch):
    both = threading.Barrier(2, timeout=30)

    def beside_the_other(search):
        def run(*args):
            both.wait()  # fails unless the other search has begun too
            return search(*args)

        return run

    for name in ("weather_matches", "traffic_matches"):
        monkeypatch.setattr(E, name, beside_the_other(getattr(E, name)))
    stops = spark.createDataFrame([("r", "s", 1, 40.0, 9.0, T0)], STOP_SCHEMA)
    weather = spark.createDataFrame([_wx("w", T0, 40.0, 9.0)], WEATHER_SCHEMA)
    traffic = spark.createDataFrame([("t", "g", 40.0, 9.0, "urban", 12, 0, 0, 0, 60.0, 30.0, 0.5, "heavy", 0, 7.0, T0)], TRAFFIC_SCHEMA)
    row = E.enrich_stops(stops, None, weather, traffic).first()
    assert (row["w_temperature_c"], row["t_congestion_ratio"]) == (10.0, 0.5)
