-- Calendar features of each stop row from its planned arrival.
SELECT route_id, stop_id,
       hour(planned_arrival) AS hour_of_day,
       isodow(planned_arrival) - 1 AS day_of_week,
       month(planned_arrival) AS month,
       day(planned_arrival) AS day_of_month,
       CASE WHEN isodow(planned_arrival) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN planned_arrival IS NULL THEN 'unknown'
            WHEN hour(planned_arrival) < 6 THEN 'night'
            WHEN hour(planned_arrival) < 9 THEN 'morning_rush'
            WHEN hour(planned_arrival) < 16 THEN 'midday'
            WHEN hour(planned_arrival) < 19 THEN 'afternoon_rush'
            WHEN hour(planned_arrival) < 22 THEN 'evening'
            ELSE 'late_night' END AS time_of_day_category,
       CASE WHEN hour(planned_arrival) BETWEEN 6 AND 8 OR hour(planned_arrival) BETWEEN 16 AND 18 THEN 1
            ELSE 0 END AS is_rush_hour
FROM t_route_stops
