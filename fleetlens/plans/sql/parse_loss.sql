-- Per timestamp column of the text tables: non-empty cells (white space alone is empty)
-- and those that are not an exact yyyy-MM-dd HH:mm:ss naming a real calendar time.
counts AS (
SELECT 'routes' AS table_name, 'departure_planned' AS column_name,
       count(*) FILTER (WHERE departure_planned IS NOT NULL AND trim(regexp_replace(departure_planned, '\s', ' ', 'g')) <> '') AS nonempty,
       count(*) FILTER (WHERE departure_planned IS NOT NULL AND trim(regexp_replace(departure_planned, '\s', ' ', 'g')) <> '' AND NOT coalesce(regexp_full_match(departure_planned, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(departure_planned, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)) AS failed
FROM routes
UNION ALL
SELECT 'routes' AS table_name, 'departure_actual' AS column_name,
       count(*) FILTER (WHERE departure_actual IS NOT NULL AND trim(regexp_replace(departure_actual, '\s', ' ', 'g')) <> '') AS nonempty,
       count(*) FILTER (WHERE departure_actual IS NOT NULL AND trim(regexp_replace(departure_actual, '\s', ' ', 'g')) <> '' AND NOT coalesce(regexp_full_match(departure_actual, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(departure_actual, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)) AS failed
FROM routes
UNION ALL
SELECT 'route_stops' AS table_name, 'planned_arrival' AS column_name,
       count(*) FILTER (WHERE planned_arrival IS NOT NULL AND trim(regexp_replace(planned_arrival, '\s', ' ', 'g')) <> '') AS nonempty,
       count(*) FILTER (WHERE planned_arrival IS NOT NULL AND trim(regexp_replace(planned_arrival, '\s', ' ', 'g')) <> '' AND NOT coalesce(regexp_full_match(planned_arrival, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(planned_arrival, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)) AS failed
FROM route_stops
UNION ALL
SELECT 'route_stops' AS table_name, 'actual_arrival' AS column_name,
       count(*) FILTER (WHERE actual_arrival IS NOT NULL AND trim(regexp_replace(actual_arrival, '\s', ' ', 'g')) <> '') AS nonempty,
       count(*) FILTER (WHERE actual_arrival IS NOT NULL AND trim(regexp_replace(actual_arrival, '\s', ' ', 'g')) <> '' AND NOT coalesce(regexp_full_match(actual_arrival, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(actual_arrival, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)) AS failed
FROM route_stops
UNION ALL
SELECT 'route_stops' AS table_name, 'time_window_open' AS column_name,
       count(*) FILTER (WHERE time_window_open IS NOT NULL AND trim(regexp_replace(time_window_open, '\s', ' ', 'g')) <> '') AS nonempty,
       count(*) FILTER (WHERE time_window_open IS NOT NULL AND trim(regexp_replace(time_window_open, '\s', ' ', 'g')) <> '' AND NOT coalesce(regexp_full_match(time_window_open, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(time_window_open, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)) AS failed
FROM route_stops
UNION ALL
SELECT 'route_stops' AS table_name, 'time_window_close' AS column_name,
       count(*) FILTER (WHERE time_window_close IS NOT NULL AND trim(regexp_replace(time_window_close, '\s', ' ', 'g')) <> '') AS nonempty,
       count(*) FILTER (WHERE time_window_close IS NOT NULL AND trim(regexp_replace(time_window_close, '\s', ' ', 'g')) <> '' AND NOT coalesce(regexp_full_match(time_window_close, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(time_window_close, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)) AS failed
FROM route_stops
UNION ALL
SELECT 'traffic_segments' AS table_name, 'timestamp' AS column_name,
       count(*) FILTER (WHERE timestamp IS NOT NULL AND trim(regexp_replace(timestamp, '\s', ' ', 'g')) <> '') AS nonempty,
       count(*) FILTER (WHERE timestamp IS NOT NULL AND trim(regexp_replace(timestamp, '\s', ' ', 'g')) <> '' AND NOT coalesce(regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)) AS failed
FROM traffic_segments
UNION ALL
SELECT 'weather_observations' AS table_name, 'timestamp' AS column_name,
       count(*) FILTER (WHERE timestamp IS NOT NULL AND trim(regexp_replace(timestamp, '\s', ' ', 'g')) <> '') AS nonempty,
       count(*) FILTER (WHERE timestamp IS NOT NULL AND trim(regexp_replace(timestamp, '\s', ' ', 'g')) <> '' AND NOT coalesce(regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)) AS failed
FROM weather_observations
)
SELECT table_name, column_name, nonempty, failed,
       CASE WHEN nonempty > 0 THEN failed / nonempty END AS share_failed
FROM counts
