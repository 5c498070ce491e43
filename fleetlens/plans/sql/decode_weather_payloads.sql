-- Stored current-weather responses decoded into snapshots; unusable ones carry the
-- default snapshot (severity recomputed: 0.1908) and a reason.
j AS (
    SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN body END AS doc FROM weather_payloads
),
p AS (
    SELECT *,
           doc IS NOT NULL AND json_type(doc) = 'OBJECT' AS is_object,
           json_extract_string(doc, '$.weather[0].main') AS w_main,
           json_extract_string(doc, '$.weather[0].id') AS s_id,
           json_extract_string(doc, '$.main.temp') AS s_temp,
           json_extract_string(doc, '$.main.feels_like') AS s_feels,
           json_extract_string(doc, '$.main.humidity') AS s_hum,
           json_extract_string(doc, '$.main.pressure') AS s_pres,
           json_extract_string(doc, '$.wind.speed') AS s_wind,
           json_extract_string(doc, '$.wind.deg') AS s_deg,
           json_extract_string(doc, '$.visibility') AS s_vis,
           json_extract_string(doc, '$.clouds.all') AS s_clouds,
           json_extract_string(doc, '$.rain."1h"') AS s_r1,
           json_extract_string(doc, '$.rain."3h"') AS s_r3,
           json_extract_string(doc, '$.snow."1h"') AS s_s1,
           json_extract_string(doc, '$.snow."3h"') AS s_s3
    FROM j
),
n AS (
    SELECT *,
           coalesce(TRY_CAST(s_id AS DOUBLE), 800) AS v_id,
           coalesce(TRY_CAST(s_temp AS DOUBLE), 20) AS v_temp,
           TRY_CAST(s_feels AS DOUBLE) AS v_feels,
           coalesce(TRY_CAST(s_hum AS DOUBLE), 55) AS v_hum,
           coalesce(TRY_CAST(s_pres AS DOUBLE), 1013) AS v_pres,
           round_even(coalesce(TRY_CAST(s_wind AS DOUBLE), 2.78) * 3.6 * 100, 0) / 100 AS v_wind,
           coalesce(TRY_CAST(s_deg AS DOUBLE), 180) AS v_deg,
           round_even(least(coalesce(TRY_CAST(s_vis AS DOUBLE), 10000) / 1000, 20) * 100, 0) / 100 AS v_vis,
           coalesce(TRY_CAST(s_clouds AS DOUBLE), 0) AS v_clouds,
           coalesce(TRY_CAST(s_r1 AS DOUBLE), TRY_CAST(s_r3 AS DOUBLE), 0) AS v_rain,
           coalesce(TRY_CAST(s_s1 AS DOUBLE), TRY_CAST(s_s3 AS DOUBLE), 0) AS v_snow,
           (s_id IS NOT NULL AND TRY_CAST(s_id AS DOUBLE) IS NULL)
           OR (s_temp IS NOT NULL AND TRY_CAST(s_temp AS DOUBLE) IS NULL)
           OR (s_feels IS NOT NULL AND TRY_CAST(s_feels AS DOUBLE) IS NULL)
           OR (s_hum IS NOT NULL AND TRY_CAST(s_hum AS DOUBLE) IS NULL)
           OR (s_pres IS NOT NULL AND TRY_CAST(s_pres AS DOUBLE) IS NULL)
           OR (s_wind IS NOT NULL AND TRY_CAST(s_wind AS DOUBLE) IS NULL)
           OR (s_deg IS NOT NULL AND TRY_CAST(s_deg AS DOUBLE) IS NULL)
           OR (s_vis IS NOT NULL AND TRY_CAST(s_vis AS DOUBLE) IS NULL)
           OR (s_clouds IS NOT NULL AND TRY_CAST(s_clouds AS DOUBLE) IS NULL)
           OR (s_r1 IS NOT NULL AND TRY_CAST(s_r1 AS DOUBLE) IS NULL)
           OR (s_r3 IS NOT NULL AND TRY_CAST(s_r3 AS DOUBLE) IS NULL)
           OR (s_s1 IS NOT NULL AND TRY_CAST(s_s1 AS DOUBLE) IS NULL)
           OR (s_s3 IS NOT NULL AND TRY_CAST(s_s3 AS DOUBLE) IS NULL) AS bad_field
    FROM p
),
r AS (
    SELECT *,
           CASE WHEN status_code IN (401, 429) THEN 'rate_limit'
                WHEN status_code <> 200 THEN 'network'
                WHEN NOT coalesce(is_object, false) OR bad_field THEN 'parse' END AS reason,
           round_even(least(greatest(
               0.35 * least(v_rain + v_snow, 50) / 50 + 0.25 * least(v_wind, 100) / 100
               + 0.25 * (1 - least(v_vis, 30) / 30) + 0.15 * least(v_hum, 100) / 100, 0), 1) * 10000, 0) / 10000 AS sev
    FROM n
)
SELECT payload_id, latitude, longitude, fetched_at,
       CASE WHEN reason IS NULL THEN
           CASE coalesce(w_main, 'Clear')
               WHEN 'Clear' THEN 'clear' WHEN 'Clouds' THEN 'cloudy' WHEN 'Rain' THEN 'rainy'
               WHEN 'Drizzle' THEN 'rainy' WHEN 'Thunderstorm' THEN 'stormy' WHEN 'Snow' THEN 'snowy'
               WHEN 'Mist' THEN 'foggy' WHEN 'Fog' THEN 'foggy' WHEN 'Haze' THEN 'hazy' WHEN 'Smoke' THEN 'hazy'
               WHEN 'Dust' THEN 'hazy' WHEN 'Sand' THEN 'hazy' WHEN 'Ash' THEN 'hazy' WHEN 'Squall' THEN 'stormy'
               WHEN 'Tornado' THEN 'stormy' ELSE 'cloudy' END
           ELSE 'clear' END AS weather_condition,
       CASE WHEN reason IS NULL THEN round_even(v_temp * 10, 0) / 10 ELSE 20.0 END AS temperature_c,
       CASE WHEN reason IS NULL THEN round_even(coalesce(v_feels, v_temp) * 10, 0) / 10 ELSE 19.0 END AS feels_like_c,
       CASE WHEN reason IS NULL THEN round_even((v_rain + v_snow) * 100, 0) / 100 ELSE 0.0 END AS precipitation_mm,
       CASE WHEN reason IS NULL THEN (CASE WHEN v_snow > 0 THEN 'snow' WHEN v_rain > 0 THEN 'rain' ELSE 'none' END)
            ELSE 'none' END AS precipitation_type,
       CASE WHEN reason IS NULL THEN v_wind ELSE 10.0 END AS wind_speed_kmh,
       CASE WHEN reason IS NULL THEN CAST(trunc(v_deg) AS INTEGER) ELSE 180 END AS wind_direction_deg,
       CASE WHEN reason IS NULL THEN v_hum ELSE 55.0 END AS humidity_pct,
       CASE WHEN reason IS NULL THEN v_pres ELSE 1013.0 END AS pressure_hpa,
       CASE WHEN reason IS NULL THEN v_vis ELSE 20.0 END AS visibility_km,
       CASE WHEN reason IS NULL THEN v_clouds ELSE 10.0 END AS cloud_cover_pct,
       CASE WHEN reason IS NULL THEN 0.0 ELSE 3.0 END AS uv_index,
       CASE WHEN reason IS NULL THEN
           (CASE WHEN floor(v_id / 100) = 6 THEN 'icy'
                 WHEN floor(v_id / 100) IN (2, 3, 5) OR v_rain + v_snow > 0 THEN 'wet' ELSE 'dry' END)
            ELSE 'dry' END AS road_surface_condition,
       CASE WHEN reason IS NULL THEN sev ELSE 0.1908 END AS delay_risk_score,
       CASE WHEN reason IS NULL THEN sev ELSE 0.1908 END AS weather_severity_index,
       reason IS NOT NULL AS is_mock,
       reason AS mock_reason
FROM r
