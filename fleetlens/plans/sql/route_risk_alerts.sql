-- uses query: first_stop as first
-- Weather risk at each route's first stop from its brute-force nearest reading: severity,
-- adverse flag, band, alert and the heuristic delay.
readings AS (
    SELECT DISTINCT * FROM t_weather_observations
    WHERE timestamp IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
),
cand AS (
    SELECT f.route_id, r.obs_id,
           2 * 6371 * asin(least(sqrt(
               pow(sin((radians(r.latitude) - radians(f.latitude)) / 2), 2)
               + cos(radians(f.latitude)) * cos(radians(r.latitude))
                 * pow(sin((radians(r.longitude) - radians(f.longitude)) / 2), 2)), 1)) AS d
    FROM first f JOIN readings r
      ON abs(epoch_us(r.timestamp) - epoch_us(f.planned_arrival)) <= 7200000000
    WHERE f.latitude BETWEEN -90 AND 90 AND f.longitude BETWEEN -180 AND 180
),
best AS (
    SELECT route_id, obs_id FROM (
        SELECT *, row_number() OVER (PARTITION BY route_id ORDER BY d, obs_id) AS k FROM cand WHERE d <= 50
    ) WHERE k = 1
),
s AS (
    SELECT f.route_id, f.stop_id, f.delay_probability,
           round_even((0.35 * least(greatest(coalesce(w.precipitation_mm, 0), 0), 50) / 50
             + 0.25 * least(greatest(coalesce(w.wind_speed_kmh, 0), 0), 100) / 100
             + 0.25 * (1 - least(greatest(coalesce(w.visibility_km, 30), 0), 30) / 30)
             + 0.15 * least(greatest(coalesce(w.humidity_pct, 50), 0), 100) / 100) * 10000, 0) / 10000 AS sev
    FROM first f
    LEFT JOIN best b ON b.route_id = f.route_id
    LEFT JOIN (SELECT DISTINCT ON (obs_id) * FROM t_weather_observations) w ON w.obs_id = b.obs_id
)
SELECT route_id, stop_id, sev AS weather_severity_index,
       CASE WHEN sev > 0.4 THEN 1 ELSE 0 END AS is_adverse_weather,
       CASE WHEN sev < 0.2 THEN 'low' WHEN sev < 0.4 THEN 'medium' WHEN sev < 0.6 THEN 'high' ELSE 'critical' END
           AS risk_band,
       CASE WHEN sev > 0.5 THEN 'high' WHEN sev > 0.3 THEN 'medium' ELSE 'none' END AS alert_level,
       round_even(coalesce(delay_probability, 0.2) * 15 * 100, 0) / 100 AS expected_delay_min
FROM s
