-- Count, share, minimum, mean, maximum and sample deviation of the delay label.
SELECT count(*) AS total_rows, count(delay_at_stop_min) AS labelled_rows,
       count(delay_at_stop_min) / count(*) AS labelled_share,
       min(delay_at_stop_min) AS min_delay, avg(delay_at_stop_min) AS mean_delay,
       max(delay_at_stop_min) AS max_delay, stddev_samp(delay_at_stop_min) AS std_delay
FROM t_route_stops
