"""Delay statistics on rows computed by hand, and departure advice against the re-sequencing report."""

import datetime as dt

import pytest

from fleetlens.plans import history_jobs as H
from fleetlens.plans import routing_jobs

STOP = "route_id string, stop_id string, road_type string, traffic_level string, weather_condition string, time_bucket string, delay_at_stop_min double, missed_time_window int"
STATS = ("road_type string, traffic_level string, weather_condition string, time_bucket string, sample_count int, mean_delay_min double, "
         "median_delay_min double, p90_delay_min double, p95_delay_min double, std_delay_min double, on_time_rate double, delay_probability double")
GROUP = ("urban", "high", "rain", "midday")


def test_delay_stats(spark):
    delays = [(-1.0, 0), (0.0, 1), (4.0, None), (9.0, 0)]
    rows = [("r", f"s{i}", *GROUP, d, m) for i, (d, m) in enumerate(delays)]
    rows += [("r", "alone", "rural", *GROUP[1:], 2.0, None), ("r", "no delay", *GROUP, None, 0), ("r", "no road", None, *GROUP[1:], 5.0, 0)]
    got = {r.road_type: r for r in H.delay_stats(spark.createDataFrame(rows, STOP)).collect()}
    assert set(got) == {"urban", "rural"}
    assert got["urban"][4:] == (4, 3.0, 2.0, pytest.approx(7.5), pytest.approx(8.25), pytest.approx((62 / 3) ** 0.5), pytest.approx(2 / 3), 0.5)
    assert got["rural"][4:] == (1, 2.0, 2.0, 2.0, 2.0, None, None, 1.0)


def test_delay_history_takes_one_row_of_each_group(spark):
    stops = spark.createDataFrame([("r", "a", *GROUP, 1.0, 0), ("r", "a", *GROUP, 1.0, 0), ("r", "b", None, *GROUP[1:], 1.0, 0)], STOP)
    stats = spark.createDataFrame([(*GROUP, 5, 9.0, *[1.0] * 6), (*GROUP, 7, None, *[2.0] * 6), (*GROUP, 7, 3.0, None, *[3.0] * 5),
                                   (None, *GROUP[1:], 8, *[4.0] * 7)], STATS)
    got = sorted(H.delay_history(stops, stats).collect(), key=lambda r: r.stop_id)
    assert [(r.stop_id, r.h_sample_count, r.h_mean_delay_min, r.h_median_delay_min, r.h_p90_delay_min) for r in got] == [
        ("a", 7, 3.0, None, 3.0), ("a", 7, 3.0, None, 3.0), ("b", None, None, None, None)]


def test_latest_departure(spark):
    at = lambda hour, minute=0: dt.datetime(2025, 4, 1, hour, minute)
    schedule = spark.createDataFrame(
        [("r", 1, "a", at(9), at(10)), ("r", 2, "b", at(9, 30), at(9, 40)), ("r", 3, "c", at(10), at(10, 10)), ("open", 1, "d", at(9), None)],
        "route_id string, position int, stop_id string, finish_at timestamp_ntz, time_window_close timestamp_ntz")
    departures = spark.createDataFrame([("r", at(8), "route"), ("open", at(8), "route")], "route_id string, departure timestamp_ntz, source string")
    got = {r.route_id: tuple(r)[2:] for r in routing_jobs.latest_departures(schedule, departures).collect()}
    assert got == {"r": (at(8, 10), 10.0, "b"), "open": (None, None, None)}


def test_advice_agrees_with_missed_windows(spark, sf_small):
    missed = {r.route_id: r.optimized_missed_windows > 0 for r in routing_jobs.optimize_routes(spark, sf_small).collect()}
    advice = routing_jobs.departure_advice(spark, sf_small).collect()
    assert {r.route_id: r.latest_departure is not None and r.latest_departure < r.departure for r in advice} == missed
    assert any(missed.values()) and not all(missed.values())
