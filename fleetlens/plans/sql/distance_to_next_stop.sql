-- Haversine distance (4 decimals, half to even) from each stop row to the next row of its
-- route, ordered by stop_sequence (nulls last) then stop_id.
SELECT route_id, stop_id, stop_sequence,
       round_even(2 * 6371 * asin(least(sqrt(
           pow(sin((radians(nlat) - radians(latitude)) / 2), 2)
           + cos(radians(latitude)) * cos(radians(nlat)) * pow(sin((radians(nlon) - radians(longitude)) / 2), 2)),
           1)) * 10000, 0) / 10000 AS distance_to_next_stop
FROM (
    SELECT *,
           lead(latitude) OVER w AS nlat,
           lead(longitude) OVER w AS nlon
    FROM t_route_stops
    WINDOW w AS (PARTITION BY route_id ORDER BY stop_sequence NULLS LAST, stop_id)
)
