-- uses query: join_nearest_traffic as traffic
-- Speed ratio, effective congestion, congestion class and delay factor of every stop row
-- from its brute-force nearest traffic reading.
SELECT route_id, stop_id,
       CASE WHEN t_free_flow_speed_kmh <> 0 AND t_current_speed_kmh IS NOT NULL
            THEN round_even(least(greatest(t_current_speed_kmh / t_free_flow_speed_kmh, 0), 1) * 10000, 0) / 10000
       END AS speed_ratio,
       t_congestion_ratio AS congestion_ratio_eff,
       CASE WHEN t_congestion_ratio > -0.01 AND t_congestion_ratio <= 0.1 THEN 'free_flow'
            WHEN t_congestion_ratio > 0.1 AND t_congestion_ratio <= 0.3 THEN 'low'
            WHEN t_congestion_ratio > 0.3 AND t_congestion_ratio <= 0.6 THEN 'moderate'
            WHEN t_congestion_ratio > 0.6 AND t_congestion_ratio <= 1.01 THEN 'heavy' END AS congestion_category,
       round_even((1 + coalesce(t_congestion_ratio, 0)) * 10000, 0) / 10000 AS congestion_delay_factor
FROM traffic
