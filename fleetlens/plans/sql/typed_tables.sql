-- The five text exports typed tolerantly: plain decimals, integral numbers, exact
-- yyyy-MM-dd HH:mm:ss times naming real calendar times, trimmed lower-case categories.
-- Each oracle query continues this WITH list.
WITH t_routes AS (
    SELECT
        route_id AS route_id,
        vehicle_id AS vehicle_id,
        lower(regexp_replace(vehicle_type, '^\s+|\s+$', '', 'g')) AS vehicle_type,
        driver_id AS driver_id,
        CASE WHEN (CASE WHEN regexp_full_match(trim(num_stops), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(num_stops) AS DOUBLE) END) = floor(CASE WHEN regexp_full_match(trim(num_stops), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(num_stops) AS DOUBLE) END) THEN TRY_CAST(CASE WHEN regexp_full_match(trim(num_stops), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(num_stops) AS DOUBLE) END AS INTEGER) END AS num_stops,
        CASE WHEN regexp_full_match(departure_planned, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(departure_planned, '%Y-%m-%d %H:%M:%S') END AS departure_planned,
        CASE WHEN regexp_full_match(departure_actual, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(departure_actual, '%Y-%m-%d %H:%M:%S') END AS departure_actual,
        CASE WHEN regexp_full_match(trim(total_distance_km), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(total_distance_km) AS DOUBLE) END AS total_distance_km,
        CASE WHEN regexp_full_match(trim(planned_duration_min), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(planned_duration_min) AS DOUBLE) END AS planned_duration_min,
        CASE WHEN regexp_full_match(trim(actual_duration_min), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(actual_duration_min) AS DOUBLE) END AS actual_duration_min,
        CASE WHEN regexp_full_match(trim(total_delay_min), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(total_delay_min) AS DOUBLE) END AS total_delay_min,
        CASE WHEN regexp_full_match(trim(on_time_delivery_rate), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(on_time_delivery_rate) AS DOUBLE) END AS on_time_delivery_rate,
        lower(regexp_replace(weather_condition, '^\s+|\s+$', '', 'g')) AS weather_condition,
        CASE WHEN regexp_full_match(trim(temperature_c), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(temperature_c) AS DOUBLE) END AS temperature_c,
        CASE WHEN regexp_full_match(trim(precipitation_mm), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(precipitation_mm) AS DOUBLE) END AS precipitation_mm,
        CASE WHEN regexp_full_match(trim(wind_speed_kmh), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(wind_speed_kmh) AS DOUBLE) END AS wind_speed_kmh,
        CASE WHEN regexp_full_match(trim(humidity_pct), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(humidity_pct) AS DOUBLE) END AS humidity_pct,
        CASE WHEN regexp_full_match(trim(visibility_km), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(visibility_km) AS DOUBLE) END AS visibility_km,
        lower(regexp_replace(traffic_level, '^\s+|\s+$', '', 'g')) AS traffic_level,
        CASE WHEN (CASE WHEN regexp_full_match(trim(road_incident), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(road_incident) AS DOUBLE) END) = floor(CASE WHEN regexp_full_match(trim(road_incident), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(road_incident) AS DOUBLE) END) THEN TRY_CAST(CASE WHEN regexp_full_match(trim(road_incident), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(road_incident) AS DOUBLE) END AS TINYINT) END AS road_incident,
        CASE WHEN regexp_full_match(trim(incident_severity), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(incident_severity) AS DOUBLE) END AS incident_severity,
        CASE WHEN regexp_full_match(trim(overall_delay_factor), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(overall_delay_factor) AS DOUBLE) END AS overall_delay_factor
    FROM routes
),
t_route_stops AS (
    SELECT
        route_id AS route_id,
        CASE WHEN (CASE WHEN regexp_full_match(trim(stop_sequence), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(stop_sequence) AS DOUBLE) END) = floor(CASE WHEN regexp_full_match(trim(stop_sequence), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(stop_sequence) AS DOUBLE) END) THEN TRY_CAST(CASE WHEN regexp_full_match(trim(stop_sequence), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(stop_sequence) AS DOUBLE) END AS INTEGER) END AS stop_sequence,
        stop_id AS stop_id,
        CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(latitude) AS DOUBLE) END AS latitude,
        CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(longitude) AS DOUBLE) END AS longitude,
        CASE WHEN regexp_full_match(trim(distance_from_prev_km), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(distance_from_prev_km) AS DOUBLE) END AS distance_from_prev_km,
        lower(regexp_replace(road_type, '^\s+|\s+$', '', 'g')) AS road_type,
        CASE WHEN regexp_full_match(planned_arrival, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(planned_arrival, '%Y-%m-%d %H:%M:%S') END AS planned_arrival,
        CASE WHEN regexp_full_match(actual_arrival, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(actual_arrival, '%Y-%m-%d %H:%M:%S') END AS actual_arrival,
        CASE WHEN regexp_full_match(time_window_open, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(time_window_open, '%Y-%m-%d %H:%M:%S') END AS time_window_open,
        CASE WHEN regexp_full_match(time_window_close, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(time_window_close, '%Y-%m-%d %H:%M:%S') END AS time_window_close,
        CASE WHEN regexp_full_match(trim(planned_service_min), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(planned_service_min) AS DOUBLE) END AS planned_service_min,
        CASE WHEN regexp_full_match(trim(actual_service_min), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(actual_service_min) AS DOUBLE) END AS actual_service_min,
        CASE WHEN regexp_full_match(trim(planned_travel_min), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(planned_travel_min) AS DOUBLE) END AS planned_travel_min,
        CASE WHEN regexp_full_match(trim(actual_travel_min), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(actual_travel_min) AS DOUBLE) END AS actual_travel_min,
        CASE WHEN regexp_full_match(trim(delay_at_stop_min), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(delay_at_stop_min) AS DOUBLE) END AS delay_at_stop_min,
        CASE WHEN (CASE WHEN regexp_full_match(trim(missed_time_window), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(missed_time_window) AS DOUBLE) END) = floor(CASE WHEN regexp_full_match(trim(missed_time_window), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(missed_time_window) AS DOUBLE) END) THEN TRY_CAST(CASE WHEN regexp_full_match(trim(missed_time_window), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(missed_time_window) AS DOUBLE) END AS TINYINT) END AS missed_time_window,
        CASE WHEN regexp_full_match(trim(delay_probability), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(delay_probability) AS DOUBLE) END AS delay_probability,
        CASE WHEN (CASE WHEN regexp_full_match(trim(package_count), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(package_count) AS DOUBLE) END) = floor(CASE WHEN regexp_full_match(trim(package_count), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(package_count) AS DOUBLE) END) THEN TRY_CAST(CASE WHEN regexp_full_match(trim(package_count), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(package_count) AS DOUBLE) END AS INTEGER) END AS package_count,
        CASE WHEN regexp_full_match(trim(package_weight_kg), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(package_weight_kg) AS DOUBLE) END AS package_weight_kg
    FROM route_stops
),
t_traffic_segments AS (
    SELECT
        reading_id AS reading_id,
        segment_id AS segment_id,
        CASE WHEN regexp_full_match(trim(center_lat), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(center_lat) AS DOUBLE) END AS center_lat,
        CASE WHEN regexp_full_match(trim(center_lon), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(center_lon) AS DOUBLE) END AS center_lon,
        lower(regexp_replace(road_type, '^\s+|\s+$', '', 'g')) AS road_type,
        CASE WHEN (CASE WHEN regexp_full_match(trim(hour_of_day), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(hour_of_day) AS DOUBLE) END) = floor(CASE WHEN regexp_full_match(trim(hour_of_day), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(hour_of_day) AS DOUBLE) END) THEN TRY_CAST(CASE WHEN regexp_full_match(trim(hour_of_day), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(hour_of_day) AS DOUBLE) END AS INTEGER) END AS hour_of_day,
        CASE WHEN (CASE WHEN regexp_full_match(trim(day_of_week), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(day_of_week) AS DOUBLE) END) = floor(CASE WHEN regexp_full_match(trim(day_of_week), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(day_of_week) AS DOUBLE) END) THEN TRY_CAST(CASE WHEN regexp_full_match(trim(day_of_week), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(day_of_week) AS DOUBLE) END AS INTEGER) END AS day_of_week,
        CASE WHEN (CASE WHEN regexp_full_match(trim(is_rush_hour), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(is_rush_hour) AS DOUBLE) END) = floor(CASE WHEN regexp_full_match(trim(is_rush_hour), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(is_rush_hour) AS DOUBLE) END) THEN TRY_CAST(CASE WHEN regexp_full_match(trim(is_rush_hour), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(is_rush_hour) AS DOUBLE) END AS TINYINT) END AS is_rush_hour,
        CASE WHEN (CASE WHEN regexp_full_match(trim(is_weekend), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(is_weekend) AS DOUBLE) END) = floor(CASE WHEN regexp_full_match(trim(is_weekend), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(is_weekend) AS DOUBLE) END) THEN TRY_CAST(CASE WHEN regexp_full_match(trim(is_weekend), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(is_weekend) AS DOUBLE) END AS TINYINT) END AS is_weekend,
        CASE WHEN regexp_full_match(trim(free_flow_speed_kmh), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(free_flow_speed_kmh) AS DOUBLE) END AS free_flow_speed_kmh,
        CASE WHEN regexp_full_match(trim(current_speed_kmh), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(current_speed_kmh) AS DOUBLE) END AS current_speed_kmh,
        CASE WHEN regexp_full_match(trim(congestion_ratio), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(congestion_ratio) AS DOUBLE) END AS congestion_ratio,
        lower(regexp_replace(traffic_level, '^\s+|\s+$', '', 'g')) AS traffic_level,
        CASE WHEN (CASE WHEN regexp_full_match(trim(incident_reported), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(incident_reported) AS DOUBLE) END) = floor(CASE WHEN regexp_full_match(trim(incident_reported), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(incident_reported) AS DOUBLE) END) THEN TRY_CAST(CASE WHEN regexp_full_match(trim(incident_reported), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(incident_reported) AS DOUBLE) END AS TINYINT) END AS incident_reported,
        CASE WHEN regexp_full_match(trim(avg_vehicle_count_per_min), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(avg_vehicle_count_per_min) AS DOUBLE) END AS avg_vehicle_count_per_min,
        CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS timestamp
    FROM traffic_segments
),
t_weather_observations AS (
    SELECT
        obs_id AS obs_id,
        CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS timestamp,
        CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(latitude) AS DOUBLE) END AS latitude,
        CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(longitude) AS DOUBLE) END AS longitude,
        lower(regexp_replace(weather_condition, '^\s+|\s+$', '', 'g')) AS weather_condition,
        CASE WHEN regexp_full_match(trim(temperature_c), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(temperature_c) AS DOUBLE) END AS temperature_c,
        CASE WHEN regexp_full_match(trim(feels_like_c), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(feels_like_c) AS DOUBLE) END AS feels_like_c,
        CASE WHEN regexp_full_match(trim(precipitation_mm), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(precipitation_mm) AS DOUBLE) END AS precipitation_mm,
        lower(regexp_replace(precipitation_type, '^\s+|\s+$', '', 'g')) AS precipitation_type,
        CASE WHEN regexp_full_match(trim(wind_speed_kmh), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(wind_speed_kmh) AS DOUBLE) END AS wind_speed_kmh,
        CASE WHEN regexp_full_match(trim(wind_direction_deg), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(wind_direction_deg) AS DOUBLE) END AS wind_direction_deg,
        CASE WHEN regexp_full_match(trim(humidity_pct), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(humidity_pct) AS DOUBLE) END AS humidity_pct,
        CASE WHEN regexp_full_match(trim(pressure_hpa), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(pressure_hpa) AS DOUBLE) END AS pressure_hpa,
        CASE WHEN regexp_full_match(trim(visibility_km), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(visibility_km) AS DOUBLE) END AS visibility_km,
        CASE WHEN regexp_full_match(trim(cloud_cover_pct), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(cloud_cover_pct) AS DOUBLE) END AS cloud_cover_pct,
        CASE WHEN regexp_full_match(trim(uv_index), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(uv_index) AS DOUBLE) END AS uv_index,
        lower(regexp_replace(road_surface_condition, '^\s+|\s+$', '', 'g')) AS road_surface_condition,
        CASE WHEN regexp_full_match(trim(delay_risk_score), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(delay_risk_score) AS DOUBLE) END AS delay_risk_score
    FROM weather_observations
),
t_historical_delay_stats AS (
    SELECT
        lower(regexp_replace(road_type, '^\s+|\s+$', '', 'g')) AS road_type,
        lower(regexp_replace(traffic_level, '^\s+|\s+$', '', 'g')) AS traffic_level,
        lower(regexp_replace(weather_condition, '^\s+|\s+$', '', 'g')) AS weather_condition,
        lower(regexp_replace(time_bucket, '^\s+|\s+$', '', 'g')) AS time_bucket,
        CASE WHEN (CASE WHEN regexp_full_match(trim(sample_count), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(sample_count) AS DOUBLE) END) = floor(CASE WHEN regexp_full_match(trim(sample_count), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(sample_count) AS DOUBLE) END) THEN TRY_CAST(CASE WHEN regexp_full_match(trim(sample_count), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(sample_count) AS DOUBLE) END AS INTEGER) END AS sample_count,
        CASE WHEN regexp_full_match(trim(mean_delay_min), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(mean_delay_min) AS DOUBLE) END AS mean_delay_min,
        CASE WHEN regexp_full_match(trim(median_delay_min), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(median_delay_min) AS DOUBLE) END AS median_delay_min,
        CASE WHEN regexp_full_match(trim(p90_delay_min), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(p90_delay_min) AS DOUBLE) END AS p90_delay_min,
        CASE WHEN regexp_full_match(trim(p95_delay_min), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(p95_delay_min) AS DOUBLE) END AS p95_delay_min,
        CASE WHEN regexp_full_match(trim(std_delay_min), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(std_delay_min) AS DOUBLE) END AS std_delay_min,
        CASE WHEN regexp_full_match(trim(on_time_rate), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(on_time_rate) AS DOUBLE) END AS on_time_rate,
        CASE WHEN regexp_full_match(trim(delay_probability), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(delay_probability) AS DOUBLE) END AS delay_probability
    FROM historical_delay_stats
)
