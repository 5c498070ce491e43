-- Valid route requests flattened to one row per stop in stop_sequence order, with
-- defaults for absent fields and ISO 8601 times parsed as written.
req AS (SELECT DISTINCT ON (request_id) * FROM route_requests),
ok AS (
    SELECT r.* FROM req r
    WHERE r.route_id IS NOT NULL AND len(coalesce(r.stops, [])) >= 2
      AND len(list_filter(r.stops, lambda s: s.stop_id IS NULL OR s.stop_sequence IS NULL OR s.latitude IS NULL
                                             OR s.longitude IS NULL OR s.stop_sequence < 1
                                             OR coalesce(s.latitude NOT BETWEEN -90 AND 90, false)
                                             OR coalesce(s.longitude NOT BETWEEN -180 AND 180, false)
                                             OR coalesce(s.delay_probability NOT BETWEEN 0 AND 1, false)
                                             OR coalesce(s.planned_service_min < 0, false)
                                             OR coalesce(s.planned_travel_min < 0, false)
                                             OR coalesce(s.distance_from_prev_km < 0, false)
                                             OR coalesce(s.package_count < 0, false)
                                             OR coalesce(s.package_weight_kg < 0, false))) = 0
      AND len(list_distinct(list_transform(r.stops, lambda s: s.stop_sequence))) = len(r.stops)
      AND len(list_filter(list_concat([r.departure_time],
                   list_concat(list_transform(r.stops, lambda s: s.planned_arrival),
                   list_concat(list_transform(r.stops, lambda s: s.time_window_open),
                               list_transform(r.stops, lambda s: s.time_window_close)))),
               lambda x: x IS NOT NULL AND NOT coalesce(
                   regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
                   AND try_strptime(substr(x, 1, 10) || ' ' || substr(x, 12, 8), '%Y-%m-%d %H:%M:%S') IS NOT NULL,
                   false))) = 0
      AND len(list_filter(coalesce(r.fixed_positions, []), lambda p: p IS NULL OR p < 0 OR p > len(r.stops) - 1)) = 0
),
flat AS (SELECT request_id, route_id, unnest(stops) AS s FROM ok)
SELECT request_id, route_id,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY s.stop_sequence) AS INTEGER) AS position,
       s.stop_id, s.stop_sequence, s.latitude, s.longitude,
       CASE WHEN regexp_full_match(s.planned_arrival, '.{19}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
            THEN try_strptime(substr(s.planned_arrival, 1, 10) || ' ' || substr(s.planned_arrival, 12, 8), '%Y-%m-%d %H:%M:%S')
                 + to_microseconds(CAST(coalesce(round(CAST('0' || nullif(regexp_extract(s.planned_arrival,
                       '^.{19}([.][0-9]+)', 1), '') AS DECIMAL(18, 9)) * 1000000), 0) AS BIGINT)) END AS planned_arrival,
       CASE WHEN regexp_full_match(s.time_window_open, '.{19}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
            THEN try_strptime(substr(s.time_window_open, 1, 10) || ' ' || substr(s.time_window_open, 12, 8), '%Y-%m-%d %H:%M:%S')
                 + to_microseconds(CAST(coalesce(round(CAST('0' || nullif(regexp_extract(s.time_window_open,
                       '^.{19}([.][0-9]+)', 1), '') AS DECIMAL(18, 9)) * 1000000), 0) AS BIGINT)) END AS time_window_open,
       CASE WHEN regexp_full_match(s.time_window_close, '.{19}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
            THEN try_strptime(substr(s.time_window_close, 1, 10) || ' ' || substr(s.time_window_close, 12, 8), '%Y-%m-%d %H:%M:%S')
                 + to_microseconds(CAST(coalesce(round(CAST('0' || nullif(regexp_extract(s.time_window_close,
                       '^.{19}([.][0-9]+)', 1), '') AS DECIMAL(18, 9)) * 1000000), 0) AS BIGINT)) END AS time_window_close,
       coalesce(s.planned_service_min, 10.0) AS planned_service_min,
       coalesce(s.planned_travel_min, 20.0) AS planned_travel_min,
       coalesce(s.distance_from_prev_km, 0.0) AS distance_from_prev_km,
       coalesce(s.delay_probability, 0.2) AS delay_probability,
       coalesce(s.road_type, 'highway') AS road_type,
       CAST(coalesce(s.package_count, 5) AS INTEGER) AS package_count,
       coalesce(s.package_weight_kg, 10.0) AS package_weight_kg
FROM flat
