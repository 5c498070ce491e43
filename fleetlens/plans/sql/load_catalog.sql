-- Presence, row count (repeats included) and column count of each of the five text tables.
SELECT 'routes' AS table_name, true AS present, (SELECT count(*) FROM routes) AS rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'routes') AS INTEGER) AS columns
UNION ALL
SELECT 'route_stops' AS table_name, true AS present, (SELECT count(*) FROM route_stops) AS rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'route_stops') AS INTEGER) AS columns
UNION ALL
SELECT 'traffic_segments' AS table_name, true AS present, (SELECT count(*) FROM traffic_segments) AS rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'traffic_segments') AS INTEGER) AS columns
UNION ALL
SELECT 'weather_observations' AS table_name, true AS present, (SELECT count(*) FROM weather_observations) AS rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'weather_observations') AS INTEGER) AS columns
UNION ALL
SELECT 'historical_delay_stats' AS table_name, true AS present, (SELECT count(*) FROM historical_delay_stats) AS rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'historical_delay_stats') AS INTEGER) AS columns
