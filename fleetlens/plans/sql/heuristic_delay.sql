-- Model-free delay: 15 minutes x delay probability (null as 0.2), 2 decimals half to even.
SELECT route_id, stop_id, delay_probability,
       round_even(coalesce(delay_probability, 0.2) * 15 * 100, 0) / 100 AS heuristic_delay_min
FROM t_route_stops
