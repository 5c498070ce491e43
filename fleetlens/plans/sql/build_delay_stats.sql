-- uses query: join_route_meta as with_meta
-- Delay statistics of distinct stops per road type, traffic level, weather and time of day.
s AS (
    SELECT DISTINCT ON (route_id, stop_id) *,
           CASE WHEN hour(planned_arrival) < 6 THEN 'early_morning' WHEN hour(planned_arrival) < 9 THEN 'morning_rush'
                WHEN hour(planned_arrival) < 16 THEN 'midday' WHEN hour(planned_arrival) < 19 THEN 'evening_rush'
                WHEN hour(planned_arrival) < 24 THEN 'night' END AS time_bucket
    FROM with_meta
)
SELECT road_type, traffic_level, weather_condition, time_bucket, count(*) AS sample_count,
       avg(delay_at_stop_min) AS mean_delay_min, quantile_cont(delay_at_stop_min, 0.5) AS median_delay_min,
       quantile_cont(delay_at_stop_min, 0.9) AS p90_delay_min, quantile_cont(delay_at_stop_min, 0.95) AS p95_delay_min,
       stddev_samp(delay_at_stop_min) AS std_delay_min,
       avg(CASE WHEN missed_time_window IS NOT NULL THEN CAST(missed_time_window = 0 AS INT) END) AS on_time_rate,
       avg(CAST(delay_at_stop_min > 0 AS INT)) AS delay_probability
FROM s
WHERE delay_at_stop_min IS NOT NULL AND road_type IS NOT NULL AND traffic_level IS NOT NULL
    AND weather_condition IS NOT NULL AND time_bucket IS NOT NULL
GROUP BY ALL
