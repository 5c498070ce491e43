-- Fixed-formula 90% interval around each stop's heuristic delay d: s = 0.18 d + 1.5.
h AS (
    SELECT route_id, stop_id,
           round_even(coalesce(delay_probability, 0.2) * 15 * 100, 0) / 100 AS d
    FROM t_route_stops
)
SELECT route_id, stop_id, d AS predicted_delay_min,
       round_even((0.18 * d + 1.5) * 100, 0) / 100 AS std_dev,
       round_even(greatest(d - 1.645 * (0.18 * d + 1.5), 0) * 100, 0) / 100 AS lower_90,
       round_even((d + 1.645 * (0.18 * d + 1.5)) * 100, 0) / 100 AS upper_90
FROM h
