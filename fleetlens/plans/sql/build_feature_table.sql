-- uses query: enrich_stops as enriched
-- The training features of every enriched stop row: calendar, weather, traffic, package
-- and next-stop features.
f AS (
    SELECT *,
           hour(planned_arrival) AS hr,
           round_even((0.35 * least(greatest(coalesce(w_precipitation_mm, 0), 0), 50) / 50
             + 0.25 * least(greatest(coalesce(w_wind_speed_kmh, 0), 0), 100) / 100
             + 0.25 * (1 - least(greatest(coalesce(w_visibility_km, 30), 0), 30) / 30)
             + 0.15 * least(greatest(coalesce(w_humidity_pct, 50), 0), 100) / 100) * 10000, 0) / 10000 AS sev,
           coalesce(w_precipitation_mm, 0) AS p,
           lead(latitude) OVER w AS nlat, lead(longitude) OVER w AS nlon
    FROM enriched
    WINDOW w AS (PARTITION BY route_id ORDER BY stop_sequence NULLS LAST, stop_id)
)
SELECT route_id, stop_sequence, stop_id,
       hr AS hour_of_day, isodow(planned_arrival) - 1 AS day_of_week, month(planned_arrival) AS month,
       day(planned_arrival) AS day_of_month,
       CASE WHEN isodow(planned_arrival) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN hr IS NULL THEN 'unknown' WHEN hr < 6 THEN 'night' WHEN hr < 9 THEN 'morning_rush'
            WHEN hr < 16 THEN 'midday' WHEN hr < 19 THEN 'afternoon_rush' WHEN hr < 22 THEN 'evening'
            ELSE 'late_night' END AS time_of_day_category,
       CASE WHEN hr BETWEEN 6 AND 8 OR hr BETWEEN 16 AND 18 THEN 1 ELSE 0 END AS is_rush_hour,
       sev AS weather_severity_index,
       CASE WHEN sev > 0.4 THEN 1 ELSE 0 END AS is_adverse_weather,
       w_visibility_km AS effective_visibility,
       CASE WHEN p > -1 AND p <= 0 THEN 'none' WHEN p > 0 AND p <= 2 THEN 'light'
            WHEN p > 2 AND p <= 10 THEN 'moderate' WHEN p > 10 AND p <= 50 THEN 'heavy'
            WHEN p > 50 AND p <= 9999 THEN 'extreme' END AS precip_intensity_cat,
       CASE WHEN t_free_flow_speed_kmh <> 0 AND t_current_speed_kmh IS NOT NULL
            THEN round_even(least(greatest(t_current_speed_kmh / t_free_flow_speed_kmh, 0), 1) * 10000, 0) / 10000
       END AS speed_ratio,
       t_congestion_ratio AS congestion_ratio_eff,
       CASE WHEN t_congestion_ratio > -0.01 AND t_congestion_ratio <= 0.1 THEN 'free_flow'
            WHEN t_congestion_ratio > 0.1 AND t_congestion_ratio <= 0.3 THEN 'low'
            WHEN t_congestion_ratio > 0.3 AND t_congestion_ratio <= 0.6 THEN 'moderate'
            WHEN t_congestion_ratio > 0.6 AND t_congestion_ratio <= 1.01 THEN 'heavy' END AS congestion_category,
       round_even((1 + coalesce(t_congestion_ratio, 0)) * 10000, 0) / 10000 AS congestion_delay_factor,
       CASE WHEN package_count <> 0
            THEN round_even(package_weight_kg / package_count * 10000, 0) / 10000 END AS weight_per_package,
       round_even(2 * 6371 * asin(least(sqrt(
           pow(sin((radians(nlat) - radians(latitude)) / 2), 2)
           + cos(radians(latitude)) * cos(radians(nlat)) * pow(sin((radians(nlon) - radians(longitude)) / 2), 2)),
           1)) * 10000, 0) / 10000 AS distance_to_next_stop
FROM f
