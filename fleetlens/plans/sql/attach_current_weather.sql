-- uses: decoded payloads
-- Each valid scoring request with the latest snapshot stored at exactly its coordinates,
-- else the default snapshot marked 'no_snapshot'.
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY latitude, longitude ORDER BY fetched_at DESC, payload_id DESC) AS k
        FROM decoded
    ) WHERE k = 1
),
req AS (
    SELECT DISTINCT ON (request_id) request_id, latitude, longitude, planned_arrival, road_type, delay_probability,
           planned_travel_min, planned_service_min, package_count, package_weight_kg, distance_from_prev_km
    FROM delay_requests
),
valid AS (
    SELECT * FROM req
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
      AND regexp_full_match(planned_arrival,
          '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
      AND try_strptime(substr(planned_arrival, 1, 10) || ' ' || substr(planned_arrival, 12, 8), '%Y-%m-%d %H:%M:%S') IS NOT NULL
      AND coalesce(delay_probability, 0.2) BETWEEN 0 AND 1
      AND coalesce(planned_travel_min, 20) >= 0 AND coalesce(planned_service_min, 10) >= 0
      AND coalesce(package_count, 5) >= 0 AND coalesce(package_weight_kg, 10) >= 0
      AND coalesce(distance_from_prev_km, 10) >= 0
      AND lower(coalesce(road_type, 'highway')) IN ('highway', 'urban', 'rural', 'mountain', 'residential')
)
SELECT v.request_id, v.latitude, v.longitude, l.payload_id AS snapshot_payload_id,
       coalesce(l.weather_condition, 'clear') AS weather_condition,
       coalesce(l.temperature_c, 20.0) AS temperature_c, coalesce(l.feels_like_c, 19.0) AS feels_like_c,
       coalesce(l.precipitation_mm, 0.0) AS precipitation_mm, coalesce(l.precipitation_type, 'none') AS precipitation_type,
       coalesce(l.wind_speed_kmh, 10.0) AS wind_speed_kmh, coalesce(l.wind_direction_deg, 180) AS wind_direction_deg,
       coalesce(l.humidity_pct, 55.0) AS humidity_pct, coalesce(l.pressure_hpa, 1013.0) AS pressure_hpa,
       coalesce(l.visibility_km, 20.0) AS visibility_km, coalesce(l.cloud_cover_pct, 10.0) AS cloud_cover_pct,
       coalesce(l.uv_index, 3.0) AS uv_index, coalesce(l.road_surface_condition, 'dry') AS road_surface_condition,
       coalesce(l.delay_risk_score, 0.1908) AS delay_risk_score,
       coalesce(l.weather_severity_index, 0.1908) AS weather_severity_index,
       coalesce(l.is_mock, true) AS is_mock,
       CASE WHEN l.payload_id IS NULL THEN 'no_snapshot' ELSE l.mock_reason END AS mock_reason
FROM valid v LEFT JOIN latest l ON l.latitude = v.latitude AND l.longitude = v.longitude
