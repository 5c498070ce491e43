-- Route requests, one per request_id, with the sorted reasons for rejection.
r AS (
    SELECT request_id, route_id, departure_time, coalesce(fixed_positions, []) AS pins,
           coalesce(stops, []) AS st, len(coalesce(stops, [])) AS n
    FROM (SELECT DISTINCT ON (request_id) * FROM route_requests)
),
flags AS (
    SELECT *,
           len(list_filter(st, lambda s: s.stop_id IS NULL OR s.stop_sequence IS NULL OR s.latitude IS NULL
                                         OR s.longitude IS NULL)) > 0 AS missing,
           len(list_filter(st, lambda s: s.stop_sequence < 1)) > 0 AS bad_seq,
           len(list_distinct(list_filter(list_transform(st, lambda s: s.stop_sequence), lambda x: x IS NOT NULL)))
             < len(list_filter(list_transform(st, lambda s: s.stop_sequence), lambda x: x IS NOT NULL)) AS dup_seq,
           len(list_filter(st, lambda s: coalesce(s.latitude NOT BETWEEN -90 AND 90, false)
                                         OR coalesce(s.longitude NOT BETWEEN -180 AND 180, false)
                                         OR coalesce(s.delay_probability NOT BETWEEN 0 AND 1, false)
                                         OR coalesce(s.planned_service_min < 0, false)
                                         OR coalesce(s.planned_travel_min < 0, false)
                                         OR coalesce(s.distance_from_prev_km < 0, false)
                                         OR coalesce(s.package_count < 0, false)
                                         OR coalesce(s.package_weight_kg < 0, false))) > 0 AS out_of_range,
           len(list_filter(list_concat([departure_time],
                   list_concat(list_transform(st, lambda s: s.planned_arrival),
                   list_concat(list_transform(st, lambda s: s.time_window_open),
                               list_transform(st, lambda s: s.time_window_close)))),
               lambda x: x IS NOT NULL AND NOT coalesce(
                   regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
                   AND try_strptime(substr(x, 1, 10) || ' ' || substr(x, 12, 8), '%Y-%m-%d %H:%M:%S') IS NOT NULL,
                   false))) > 0 AS bad_time,
           len(list_filter(pins, lambda p: p IS NULL OR p < 0 OR p > n - 1)) > 0 AS bad_pin
    FROM r
),
v AS (
    SELECT request_id, route_id, n,
           list_sort(list_filter([
               CASE WHEN route_id IS NULL THEN 'missing_route_id' END,
               CASE WHEN n < 2 THEN 'too_few_stops' END,
               CASE WHEN missing THEN 'missing_field' END,
               CASE WHEN bad_seq THEN 'bad_sequence' END,
               CASE WHEN dup_seq THEN 'duplicate_sequence' END,
               CASE WHEN out_of_range THEN 'out_of_range' END,
               CASE WHEN bad_time THEN 'bad_time' END,
               CASE WHEN bad_pin THEN 'bad_pin' END], lambda x: x IS NOT NULL)) AS reasons
    FROM flags
)
SELECT request_id, route_id, CAST(n AS INTEGER) AS n_stops, len(reasons) = 0 AS valid, reasons FROM v
