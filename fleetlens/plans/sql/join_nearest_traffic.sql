-- Nearest traffic reading of every stop row by brute force. Slot readings share the
-- stop's weekday (Monday 0) and have an hour within one of the stop's, clamped to
-- 0..23; when the slot holds no reading at all, every reading is a candidate. Distance
-- is 6371 x Euclidean distance of (lat, lon) in radians; nearest within 30 km, ties to
-- the smallest reading_id.
stops AS (
    SELECT row_number() OVER () AS rid, *,
           isodow(planned_arrival) - 1 AS wd, hour(planned_arrival) AS hr
    FROM t_route_stops
),
readings AS (
    SELECT * FROM t_traffic_segments WHERE center_lat IS NOT NULL AND center_lon IS NOT NULL
),
keyed AS (
    SELECT s.*,
           EXISTS (SELECT 1 FROM readings r WHERE r.day_of_week = s.wd
                   AND r.hour_of_day BETWEEN greatest(0, s.hr - 1) AND least(23, s.hr + 1)) AS covered
    FROM stops s
    WHERE s.planned_arrival IS NOT NULL AND s.latitude IS NOT NULL AND s.longitude IS NOT NULL
),
cand AS (
    SELECT k.rid, r.reading_id,
           6371 * sqrt(pow(radians(k.latitude) - radians(r.center_lat), 2)
                       + pow(radians(k.longitude) - radians(r.center_lon), 2)) AS d
    FROM keyed k JOIN readings r
      ON NOT k.covered
         OR (r.day_of_week = k.wd AND r.hour_of_day BETWEEN greatest(0, k.hr - 1) AND least(23, k.hr + 1))
),
best AS (
    SELECT rid, reading_id, d FROM (
        SELECT *, row_number() OVER (PARTITION BY rid ORDER BY d, reading_id) AS k FROM cand WHERE d <= 30
    ) WHERE k = 1
)
SELECT s.route_id, s.stop_id, b.reading_id, b.d AS distance_km, NOT k.covered AS used_fallback,
       r.free_flow_speed_kmh AS t_free_flow_speed_kmh, r.current_speed_kmh AS t_current_speed_kmh,
       r.congestion_ratio AS t_congestion_ratio, r.traffic_level AS t_traffic_level,
       r.incident_reported AS t_incident_reported, r.avg_vehicle_count_per_min AS t_avg_vehicle_count_per_min
FROM stops s
LEFT JOIN keyed k ON k.rid = s.rid
LEFT JOIN best b ON b.rid = s.rid
LEFT JOIN readings r ON r.reading_id = b.reading_id
