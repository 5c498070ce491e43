-- Every stop row with ten route attributes of the route whose route_id equals its own.
SELECT s.*, r.vehicle_type, r.weather_condition, r.traffic_level, r.road_incident, r.incident_severity,
       r.temperature_c, r.precipitation_mm, r.wind_speed_kmh, r.humidity_pct, r.visibility_km
FROM t_route_stops s
LEFT JOIN (SELECT DISTINCT ON (route_id) * FROM t_routes) r ON r.route_id = s.route_id
