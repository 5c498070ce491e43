-- uses: routing
-- Travel minutes into each stop in current order (0 for the first) and the running total.
SELECT route_id, position, stop_id, travel_min, cum_travel_us / 60000000 AS cumulative_travel_min
FROM rs_schedule
