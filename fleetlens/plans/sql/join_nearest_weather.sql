-- Nearest weather reading of every stop row by brute force: all readings within 2 h
-- (inclusive) and 50 km haversine, nearest first, ties to the smallest obs_id.
stops AS (
    SELECT row_number() OVER () AS rid, * FROM t_route_stops
),
readings AS (
    SELECT DISTINCT * FROM t_weather_observations
    WHERE timestamp IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
),
cand AS (
    SELECT s.rid, r.obs_id,
           2 * 6371 * asin(least(sqrt(
               pow(sin((radians(r.latitude) - radians(s.latitude)) / 2), 2)
               + cos(radians(s.latitude)) * cos(radians(r.latitude))
                 * pow(sin((radians(r.longitude) - radians(s.longitude)) / 2), 2)), 1)) AS d
    FROM stops s JOIN readings r
      ON abs(epoch_us(r.timestamp) - epoch_us(s.planned_arrival)) <= 7200000000
    WHERE s.latitude BETWEEN -90 AND 90 AND s.longitude BETWEEN -180 AND 180
),
best AS (
    SELECT rid, obs_id, d FROM (
        SELECT *, row_number() OVER (PARTITION BY rid ORDER BY d, obs_id) AS k FROM cand WHERE d <= 50
    ) WHERE k = 1
)
SELECT s.route_id, s.stop_id, b.obs_id, b.d AS distance_km,
       r.weather_condition AS w_weather_condition, r.temperature_c AS w_temperature_c,
       r.feels_like_c AS w_feels_like_c, r.precipitation_mm AS w_precipitation_mm,
       r.precipitation_type AS w_precipitation_type, r.wind_speed_kmh AS w_wind_speed_kmh,
       r.wind_direction_deg AS w_wind_direction_deg, r.humidity_pct AS w_humidity_pct,
       r.pressure_hpa AS w_pressure_hpa, r.visibility_km AS w_visibility_km,
       r.cloud_cover_pct AS w_cloud_cover_pct, r.uv_index AS w_uv_index,
       r.road_surface_condition AS w_road_surface_condition, r.delay_risk_score AS w_delay_risk_score
FROM stops s
LEFT JOIN best b ON b.rid = s.rid
LEFT JOIN (SELECT DISTINCT ON (obs_id) * FROM t_weather_observations) r ON r.obs_id = b.obs_id
