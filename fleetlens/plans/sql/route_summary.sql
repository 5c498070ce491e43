-- Dispatcher summary of every route over all of its stop rows.
SELECT route_id, count(*) AS stops, sum(planned_travel_min) AS total_planned_travel_min,
       sum(package_count) AS total_packages, avg(delay_probability) AS mean_delay_probability,
       avg(latitude) AS centroid_lat, avg(longitude) AS centroid_lon
FROM t_route_stops
GROUP BY route_id
