-- uses: routing
-- Arrival and finish time of each stop in current order, its heuristic delay and missed window.
SELECT route_id, position, stop_id,
       departure + to_microseconds(CAST(end_us - service_us - delay_us AS BIGINT)) AS arrival_at,
       departure + to_microseconds(CAST(end_us AS BIGINT)) AS finish_at,
       delay_min,
       coalesce(departure + to_microseconds(CAST(end_us AS BIGINT)) > time_window_close, false) AS missed
FROM rs_schedule
