-- uses query: join_route_meta as with_meta
-- Each stop with the statistics row of its four categories that has most samples, then the highest figures in column order.
best AS (
    SELECT * FROM t_historical_delay_stats
    QUALIFY row_number() OVER (
        PARTITION BY road_type, traffic_level, weather_condition, time_bucket
        ORDER BY sample_count DESC NULLS LAST, mean_delay_min DESC NULLS LAST, median_delay_min DESC NULLS LAST,
                 p90_delay_min DESC NULLS LAST, p95_delay_min DESC NULLS LAST, std_delay_min DESC NULLS LAST,
                 on_time_rate DESC NULLS LAST, delay_probability DESC NULLS LAST) = 1
),
s AS (
    SELECT *, CASE WHEN hour(planned_arrival) < 6 THEN 'early_morning' WHEN hour(planned_arrival) < 9 THEN 'morning_rush'
                   WHEN hour(planned_arrival) < 16 THEN 'midday' WHEN hour(planned_arrival) < 19 THEN 'evening_rush'
                   WHEN hour(planned_arrival) < 24 THEN 'night' END AS bucket
    FROM with_meta
)
SELECT s.route_id, s.stop_id, s.road_type, s.traffic_level, s.weather_condition, s.bucket AS time_bucket, s.delay_at_stop_min,
       b.sample_count AS h_sample_count, b.mean_delay_min AS h_mean_delay_min, b.median_delay_min AS h_median_delay_min,
       b.p90_delay_min AS h_p90_delay_min, b.p95_delay_min AS h_p95_delay_min, b.std_delay_min AS h_std_delay_min,
       b.on_time_rate AS h_on_time_rate, b.delay_probability AS h_delay_probability
FROM s LEFT JOIN best b ON s.road_type = b.road_type AND s.traffic_level = b.traffic_level
    AND s.weather_condition = b.weather_condition AND s.bucket = b.time_bucket
