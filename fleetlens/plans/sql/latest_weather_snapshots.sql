-- uses: decoded payloads
-- The latest decoded snapshot per exact (latitude, longitude); ties on fetched_at go to
-- the larger payload_id; a failed latest payload stays as its default snapshot.
SELECT latitude, longitude, payload_id, fetched_at, weather_condition, temperature_c, feels_like_c,
       precipitation_mm, precipitation_type, wind_speed_kmh, wind_direction_deg, humidity_pct, pressure_hpa,
       visibility_km, cloud_cover_pct, uv_index, road_surface_condition, delay_risk_score, weather_severity_index,
       is_mock, mock_reason
FROM (
    SELECT *, row_number() OVER (PARTITION BY latitude, longitude ORDER BY fetched_at DESC, payload_id DESC) AS k
    FROM decoded
) WHERE k = 1
