-- uses query: join_nearest_weather as weather
-- Severity index, adverse flag, effective visibility and precipitation class of every
-- stop row from its brute-force nearest weather reading.
s AS (
    SELECT *,
           round_even((0.35 * least(greatest(coalesce(w_precipitation_mm, 0), 0), 50) / 50
             + 0.25 * least(greatest(coalesce(w_wind_speed_kmh, 0), 0), 100) / 100
             + 0.25 * (1 - least(greatest(coalesce(w_visibility_km, 30), 0), 30) / 30)
             + 0.15 * least(greatest(coalesce(w_humidity_pct, 50), 0), 100) / 100) * 10000, 0) / 10000 AS sev,
           coalesce(w_precipitation_mm, 0) AS p
    FROM weather
)
SELECT route_id, stop_id, sev AS weather_severity_index,
       CASE WHEN sev > 0.4 THEN 1 ELSE 0 END AS is_adverse_weather,
       w_visibility_km AS effective_visibility,
       CASE WHEN p > -1 AND p <= 0 THEN 'none' WHEN p > 0 AND p <= 2 THEN 'light'
            WHEN p > 2 AND p <= 10 THEN 'moderate' WHEN p > 10 AND p <= 50 THEN 'heavy'
            WHEN p > 50 AND p <= 9999 THEN 'extreme' END AS precip_intensity_cat
FROM s
