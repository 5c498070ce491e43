-- uses query: stop_weather_features as sev
-- Severity band and dashboard alert level of every stop row.
SELECT route_id, stop_id, weather_severity_index,
       CASE WHEN weather_severity_index < 0.2 THEN 'low' WHEN weather_severity_index < 0.4 THEN 'medium'
            WHEN weather_severity_index < 0.6 THEN 'high' ELSE 'critical' END AS risk_band,
       CASE WHEN weather_severity_index > 0.5 THEN 'high' WHEN weather_severity_index > 0.3 THEN 'medium'
            ELSE 'none' END AS alert_level
FROM sev
