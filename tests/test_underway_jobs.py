"""Routes under way against trying every order of their open stops."""

import datetime as dt
from itertools import permutations

from fleetlens.plans import routing_jobs, underway_jobs


def test_open_stops_get_the_cheapest_order(spark, sf_small):
    ri = routing_jobs.routing_inputs(spark, sf_small)
    minutes = {(r.route_id, r.src_stop_id, r.dst_stop_id): round(r.minutes * 6e7) for r in ri.matrix.collect()}
    departure = {r.route_id: r.departure for r in ri.departures.collect()}
    routes = {}
    for r in ri.rstops.collect():
        routes.setdefault(r.route_id, []).append(r)
    got = {r.route_id: r for r in underway_jobs.reoptimize_underway_routes(spark, sf_small).collect()}
    checked = set()
    for route, stops in routes.items():
        check = departure[route] + dt.timedelta(hours=1)
        done = [s for s in stops if s.actual_arrival and s.actual_arrival <= check]
        left = sorted((s for s in stops if s not in done), key=lambda s: s.stop_sequence)
        if not done or len(left) < 2:
            assert route not in got
            continue
        r = got[route]
        last = max(done, key=lambda s: (s.actual_arrival, s.stop_sequence))
        leaves = max(check, last.actual_arrival + dt.timedelta(microseconds=round(last.planned_service_min * 6e7)))
        assert (r.check_time, r.done_stops, r.last_stop_id, r.leaves_at) == (check, len(done), last.stop_id, leaves)
        assert sorted(r.optimized_stop_ids) == sorted(s.stop_id for s in left) and r.optimized_cost <= r.original_cost

        def cost(order):
            clock, at, missed = 0, last, 0
            for s in order:
                clock += minutes[route, at.stop_id, s.stop_id] + round(s.planned_service_min * 6e7) + round(s.delay_probability * 15 * 6e7)
                missed += bool(s.time_window_close and leaves + dt.timedelta(microseconds=clock) > s.time_window_close)
                at = s
            return clock + missed * 30 * 60_000_000, missed

        assert abs(cost(left)[0] / 6e7 - r.original_cost) < 0.0051 and cost(left)[1] == r.original_missed_windows
        if len(left) <= 6:
            best = min(permutations(left), key=lambda order: cost(order)[0])
            assert [s.stop_id for s in best] == r.optimized_stop_ids
            checked.add(route)
    assert len(checked) > 5
