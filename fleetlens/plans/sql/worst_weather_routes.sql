-- The ten routes with the highest mean stop weather severity (unmatched stops at 0.075),
-- from a brute-force nearest-reading match; ties by route_id.
stops AS (SELECT row_number() OVER () AS rid, * FROM t_route_stops),
readings AS (
    SELECT DISTINCT * FROM t_weather_observations
    WHERE timestamp IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
),
cand AS (
    SELECT s.rid, r.obs_id,
           2 * 6371 * asin(least(sqrt(
               pow(sin((radians(r.latitude) - radians(s.latitude)) / 2), 2)
               + cos(radians(s.latitude)) * cos(radians(r.latitude))
                 * pow(sin((radians(r.longitude) - radians(s.longitude)) / 2), 2)), 1)) AS d
    FROM stops s JOIN readings r
      ON abs(epoch_us(r.timestamp) - epoch_us(s.planned_arrival)) <= 7200000000
    WHERE s.latitude BETWEEN -90 AND 90 AND s.longitude BETWEEN -180 AND 180
),
best AS (
    SELECT rid, obs_id FROM (
        SELECT *, row_number() OVER (PARTITION BY rid ORDER BY d, obs_id) AS k FROM cand WHERE d <= 50
    ) WHERE k = 1
),
matched AS (
    SELECT s.route_id, b.obs_id,
           round_even((0.35 * least(greatest(coalesce(w.precipitation_mm, 0), 0), 50) / 50
             + 0.25 * least(greatest(coalesce(w.wind_speed_kmh, 0), 0), 100) / 100
             + 0.25 * (1 - least(greatest(coalesce(w.visibility_km, 30), 0), 30) / 30)
             + 0.15 * least(greatest(coalesce(w.humidity_pct, 50), 0), 100) / 100) * 10000, 0) / 10000 AS sev
    FROM stops s
    LEFT JOIN best b ON b.rid = s.rid
    LEFT JOIN (SELECT DISTINCT ON (obs_id) * FROM t_weather_observations) w ON w.obs_id = b.obs_id
),
per_route AS (
    SELECT route_id, count(*) AS stops, count(obs_id) AS matched_stops,
           count(*) FILTER (WHERE sev > 0.4) AS adverse_stops, avg(sev) AS mean_severity
    FROM matched GROUP BY route_id
)
SELECT CAST(row_number() OVER (ORDER BY mean_severity DESC, route_id) AS INTEGER) AS rank,
       route_id, stops, matched_stops, adverse_stops, mean_severity
FROM per_route
ORDER BY mean_severity DESC, route_id
LIMIT 10
