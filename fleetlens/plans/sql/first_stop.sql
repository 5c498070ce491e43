-- The lowest-sequence stop of each route, ties to the smallest stop_id.
SELECT route_id, stop_id, stop_sequence, latitude, longitude, planned_arrival, road_type, planned_travel_min,
       planned_service_min, package_count, package_weight_kg, distance_from_prev_km, delay_probability
FROM (
    SELECT *, row_number() OVER (PARTITION BY route_id ORDER BY stop_sequence, stop_id) AS k
    FROM t_route_stops WHERE stop_sequence IS NOT NULL
) WHERE k = 1
