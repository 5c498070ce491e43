-- Every distinct stop in route order (stop_sequence nulls last, then stop_id) with HH:mm
-- clock times and the delay probability in percent.
SELECT route_id,
       CAST(row_number() OVER (PARTITION BY route_id ORDER BY stop_sequence NULLS LAST, stop_id) AS INTEGER) AS position,
       stop_id, stop_sequence, latitude, longitude,
       strftime(planned_arrival, '%H:%M') AS planned_arrival_hhmm,
       strftime(time_window_open, '%H:%M') AS window_open_hhmm,
       strftime(time_window_close, '%H:%M') AS window_close_hhmm,
       planned_travel_min, planned_service_min, delay_probability * 100 AS delay_probability_pct,
       road_type, package_count
FROM (SELECT DISTINCT ON (stop_id) * FROM t_route_stops)
