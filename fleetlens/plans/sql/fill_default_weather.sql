-- uses: decoded payloads
-- The stored responses that cannot be used, with the reason and the default snapshot.
SELECT d.payload_id, w.status_code, d.weather_condition, d.temperature_c, d.feels_like_c, d.precipitation_mm,
       d.precipitation_type, d.wind_speed_kmh, d.wind_direction_deg, d.humidity_pct, d.pressure_hpa,
       d.visibility_km, d.cloud_cover_pct, d.uv_index, d.road_surface_condition, d.delay_risk_score,
       d.weather_severity_index, d.is_mock, d.mock_reason
FROM decoded d JOIN weather_payloads w ON w.payload_id = d.payload_id
WHERE d.is_mock
