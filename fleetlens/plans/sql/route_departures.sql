-- Departure of each route of the stops table: its planned departure, else 2025-06-01 00:00:00.
d AS (SELECT route_id, min(departure_planned) AS dep FROM t_routes GROUP BY route_id)
SELECT s.route_id, coalesce(d.dep, TIMESTAMP '2025-06-01 00:00:00') AS departure,
       CASE WHEN d.dep IS NOT NULL THEN 'route' ELSE 'as_of' END AS source
FROM (SELECT DISTINCT route_id FROM t_route_stops) s LEFT JOIN d ON d.route_id = s.route_id
