-- uses: decoded payloads
-- Heuristic scoring of every valid request: delay = max(0, 15 x probability) to 2 decimals,
-- the fixed-formula interval, the feature summary and the attached snapshot.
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
           coalesce(distance_from_prev_km, 10) AS dp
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
SELECT request_id, received_at, d AS predicted_delay_min,
       round_even((d * 0.18 + 1.5) * 100, 0) / 100 AS std_dev,
       round_even(greatest(d - 1.645 * (d * 0.18 + 1.5), 0) * 100, 0) / 100 AS lower_90,
       round_even((d + 1.645 * (d * 0.18 + 1.5)) * 100, 0) / 100 AS upper_90,
       CASE WHEN hr < 6 THEN 'night' WHEN hr < 9 THEN 'morning_rush' WHEN hr < 16 THEN 'midday'
            WHEN hr < 19 THEN 'afternoon_rush' WHEN hr < 22 THEN 'evening' ELSE 'late_night' END AS time_of_day,
       coalesce(weather_severity_index, 0.1908) AS weather_risk,
       hr BETWEEN 6 AND 9 OR hr BETWEEN 16 AND 19 AS is_rush_hour,
       road_type, 'ok' AS status,
       coalesce(weather_condition, 'clear') AS weather_condition,
       coalesce(temperature_c, 20.0) AS temperature_c, coalesce(feels_like_c, 19.0) AS feels_like_c,
       coalesce(precipitation_mm, 0.0) AS precipitation_mm, coalesce(precipitation_type, 'none') AS precipitation_type,
       coalesce(wind_speed_kmh, 10.0) AS wind_speed_kmh, coalesce(wind_direction_deg, 180) AS wind_direction_deg,
       coalesce(humidity_pct, 55.0) AS humidity_pct, coalesce(pressure_hpa, 1013.0) AS pressure_hpa,
       coalesce(visibility_km, 20.0) AS visibility_km, coalesce(cloud_cover_pct, 10.0) AS cloud_cover_pct,
       coalesce(uv_index, 3.0) AS uv_index, coalesce(road_surface_condition, 'dry') AS road_surface_condition,
       coalesce(delay_risk_score, 0.1908) AS delay_risk_score,
       coalesce(weather_severity_index, 0.1908) AS weather_severity_index,
       coalesce(is_mock, true) AS is_mock,
       CASE WHEN snap IS NULL THEN 'no_snapshot' ELSE mock_reason END AS mock_reason
FROM scored
