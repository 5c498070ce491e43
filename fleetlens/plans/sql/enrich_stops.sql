-- Every stop row with its route attributes and the brute-force nearest weather and
-- traffic readings (the same formulations as the two join queries), one row per stop row.
stops AS (
    SELECT row_number() OVER () AS rid, *,
           isodow(planned_arrival) - 1 AS wd, hour(planned_arrival) AS hr
    FROM t_route_stops
),
w_readings AS (
    SELECT DISTINCT * FROM t_weather_observations
    WHERE timestamp IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
),
w_cand AS (
    SELECT s.rid, r.obs_id,
           2 * 6371 * asin(least(sqrt(
               pow(sin((radians(r.latitude) - radians(s.latitude)) / 2), 2)
               + cos(radians(s.latitude)) * cos(radians(r.latitude))
                 * pow(sin((radians(r.longitude) - radians(s.longitude)) / 2), 2)), 1)) AS d
    FROM stops s JOIN w_readings r
      ON abs(epoch_us(r.timestamp) - epoch_us(s.planned_arrival)) <= 7200000000
    WHERE s.latitude BETWEEN -90 AND 90 AND s.longitude BETWEEN -180 AND 180
),
w_best AS (
    SELECT rid, obs_id, d FROM (
        SELECT *, row_number() OVER (PARTITION BY rid ORDER BY d, obs_id) AS k FROM w_cand WHERE d <= 50
    ) WHERE k = 1
),
t_readings AS (
    SELECT * FROM t_traffic_segments WHERE center_lat IS NOT NULL AND center_lon IS NOT NULL
),
t_keyed AS (
    SELECT s.*,
           EXISTS (SELECT 1 FROM t_readings r WHERE r.day_of_week = s.wd
                   AND r.hour_of_day BETWEEN greatest(0, s.hr - 1) AND least(23, s.hr + 1)) AS covered
    FROM stops s
    WHERE s.planned_arrival IS NOT NULL AND s.latitude IS NOT NULL AND s.longitude IS NOT NULL
),
t_cand AS (
    SELECT k.rid, r.reading_id,
           6371 * sqrt(pow(radians(k.latitude) - radians(r.center_lat), 2)
                       + pow(radians(k.longitude) - radians(r.center_lon), 2)) AS d
    FROM t_keyed k JOIN t_readings r
      ON NOT k.covered
         OR (r.day_of_week = k.wd AND r.hour_of_day BETWEEN greatest(0, k.hr - 1) AND least(23, k.hr + 1))
),
t_best AS (
    SELECT rid, reading_id, d FROM (
        SELECT *, row_number() OVER (PARTITION BY rid ORDER BY d, reading_id) AS k FROM t_cand WHERE d <= 30
    ) WHERE k = 1
)
SELECT s.route_id, s.stop_sequence, s.stop_id, s.latitude, s.longitude, s.distance_from_prev_km, s.road_type,
       s.planned_arrival, s.actual_arrival, s.time_window_open, s.time_window_close, s.planned_service_min,
       s.actual_service_min, s.planned_travel_min, s.actual_travel_min, s.delay_at_stop_min, s.missed_time_window,
       s.delay_probability, s.package_count, s.package_weight_kg,
       m.vehicle_type, m.weather_condition, m.traffic_level, m.road_incident, m.incident_severity,
       m.temperature_c, m.precipitation_mm, m.wind_speed_kmh, m.humidity_pct, m.visibility_km,
       w.weather_condition AS w_weather_condition, w.temperature_c AS w_temperature_c,
       w.feels_like_c AS w_feels_like_c, w.precipitation_mm AS w_precipitation_mm,
       w.precipitation_type AS w_precipitation_type, w.wind_speed_kmh AS w_wind_speed_kmh,
       w.wind_direction_deg AS w_wind_direction_deg, w.humidity_pct AS w_humidity_pct,
       w.pressure_hpa AS w_pressure_hpa, w.visibility_km AS w_visibility_km,
       w.cloud_cover_pct AS w_cloud_cover_pct, w.uv_index AS w_uv_index,
       w.road_surface_condition AS w_road_surface_condition, w.delay_risk_score AS w_delay_risk_score,
       r.free_flow_speed_kmh AS t_free_flow_speed_kmh, r.current_speed_kmh AS t_current_speed_kmh,
       r.congestion_ratio AS t_congestion_ratio, r.traffic_level AS t_traffic_level,
       r.incident_reported AS t_incident_reported, r.avg_vehicle_count_per_min AS t_avg_vehicle_count_per_min
FROM stops s
LEFT JOIN (SELECT DISTINCT ON (route_id) * FROM t_routes) m ON m.route_id = s.route_id
LEFT JOIN w_best wb ON wb.rid = s.rid
LEFT JOIN (SELECT DISTINCT ON (obs_id) * FROM t_weather_observations) w ON w.obs_id = wb.obs_id
LEFT JOIN t_best tb ON tb.rid = s.rid
LEFT JOIN t_readings r ON r.reading_id = tb.reading_id
