-- uses: decoded payloads
-- The 25 serving features of every valid scoring request from its defaulted fields and
-- the latest snapshot stored at exactly its coordinates (default snapshot otherwise).
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY latitude, longitude ORDER BY fetched_at DESC, payload_id DESC) AS k
        FROM decoded
    ) WHERE k = 1
),
req AS (
    SELECT request_id, received_at, latitude, longitude, planned_arrival,
           lower(coalesce(road_type, 'highway')) AS road_type,
           coalesce(delay_probability, 0.2) AS p,
           hour(try_strptime(substr(planned_arrival, 1, 10) || ' ' || substr(planned_arrival, 12, 8),
                             '%Y-%m-%d %H:%M:%S')) AS hr,
           coalesce(planned_travel_min, 20) AS tr, coalesce(planned_service_min, 10) AS sv,
           coalesce(package_count, 5) AS pc, coalesce(package_weight_kg, 10) AS pw,
           coalesce(distance_from_prev_km, 10) AS dp,
           coalesce(vehicle_type, 'van') AS vehicle_type,
           isodow(try_strptime(substr(planned_arrival, 1, 10) || ' ' || substr(planned_arrival, 12, 8),
                               '%Y-%m-%d %H:%M:%S')) - 1 AS dow,
           month(try_strptime(substr(planned_arrival, 1, 10) || ' ' || substr(planned_arrival, 12, 8),
                              '%Y-%m-%d %H:%M:%S')) AS mon
    FROM (SELECT DISTINCT ON (request_id) * FROM delay_requests)
),
valid AS (
    SELECT * FROM req
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
      AND regexp_full_match(planned_arrival,
          '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
      AND hr IS NOT NULL
      AND p BETWEEN 0 AND 1 AND tr >= 0 AND sv >= 0 AND pc >= 0 AND pw >= 0 AND dp >= 0
      AND road_type IN ('highway', 'urban', 'rural', 'mountain', 'residential')
),
scored AS (
    SELECT v.*, l.payload_id AS snap, l.weather_condition, l.temperature_c, l.feels_like_c, l.precipitation_mm,
           l.precipitation_type, l.wind_speed_kmh, l.wind_direction_deg, l.humidity_pct, l.pressure_hpa,
           l.visibility_km, l.cloud_cover_pct, l.uv_index, l.road_surface_condition, l.delay_risk_score,
           l.weather_severity_index, l.is_mock, l.mock_reason,
           round_even(greatest(v.p * 15.0, 0) * 100, 0) / 100 AS d
    FROM valid v LEFT JOIN latest l ON l.latitude = v.latitude AND l.longitude = v.longitude
)
SELECT request_id, hr AS hour_of_day, dow AS day_of_week, mon AS month,
       CASE WHEN dow >= 5 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN hr BETWEEN 6 AND 9 OR hr BETWEEN 16 AND 19 THEN 1 ELSE 0 END AS is_rush_hour,
       CASE WHEN hr < 6 THEN 'night' WHEN hr < 9 THEN 'morning_rush' WHEN hr < 16 THEN 'midday'
            WHEN hr < 19 THEN 'afternoon_rush' WHEN hr < 22 THEN 'evening' ELSE 'late_night' END AS time_of_day_category,
       road_type, vehicle_type, tr AS planned_travel_min, sv AS planned_service_min, dp AS distance_from_prev_km,
       p AS delay_probability, pc AS package_count, pw AS package_weight_kg,
       CASE WHEN pc > 0 THEN pw / pc ELSE 0.0 END AS weight_per_package,
       coalesce(temperature_c, 20.0) AS w_temperature_c, coalesce(precipitation_mm, 0.0) AS w_precipitation_mm,
       coalesce(wind_speed_kmh, 10.0) AS w_wind_speed_kmh, coalesce(visibility_km, 20.0) AS w_visibility_km,
       coalesce(humidity_pct, 55.0) AS w_humidity_pct, coalesce(delay_risk_score, 0.1908) AS w_delay_risk_score,
       coalesce(road_surface_condition, 'dry') AS w_road_surface_condition,
       coalesce(weather_condition, 'clear') AS w_weather_condition,
       coalesce(weather_severity_index, 0.1908) AS weather_severity_index,
       coalesce(visibility_km, 20.0) AS effective_visibility
FROM scored
