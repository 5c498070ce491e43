-- Routing stops: distinct stops of valid routes with defaults (service 10, probability 0.2,
-- previous distance 0) and 1-based positions by stop_sequence; per-route tortuosity;
-- the road matrix (km = round4(haversine x tortuosity), minutes = round2(km / 50 x 60));
-- and departures. Continues the typed WITH list.
rs_distinct AS (SELECT DISTINCT ON (stop_id) * FROM t_route_stops),
rs_valid AS (
    SELECT route_id FROM rs_distinct GROUP BY route_id
    HAVING count(*) >= 2 AND count(stop_sequence) = count(DISTINCT stop_sequence) AND count(*) = count(stop_sequence)
       AND NOT bool_or(latitude IS NULL OR longitude IS NULL OR latitude NOT BETWEEN -90 AND 90
                       OR longitude NOT BETWEEN -180 AND 180 OR stop_sequence < 1)
),
rs AS (
    SELECT s.route_id, s.stop_id, s.stop_sequence, s.latitude, s.longitude, s.time_window_close,
           coalesce(s.planned_service_min, 10.0) AS planned_service_min,
           coalesce(s.delay_probability, 0.2) AS delay_probability,
           coalesce(s.distance_from_prev_km, 0.0) AS distance_from_prev_km,
           CAST(row_number() OVER (PARTITION BY s.route_id ORDER BY s.stop_sequence) AS INTEGER) AS position
    FROM rs_distinct s WHERE s.route_id IN (SELECT route_id FROM rs_valid)
),
rs_legs AS (
    SELECT route_id, distance_from_prev_km AS rep,
           2 * 6371 * asin(least(sqrt(
               pow(sin((radians(latitude) - radians(plat)) / 2), 2)
               + cos(radians(plat)) * cos(radians(latitude)) * pow(sin((radians(longitude) - radians(plon)) / 2), 2)),
               1)) AS hav
    FROM (SELECT *, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon FROM rs_distinct
          WINDOW w AS (PARTITION BY route_id ORDER BY stop_sequence NULLS LAST, stop_id))
),
rs_tort AS (
    SELECT route_id,
           coalesce(least(greatest(avg(rep / hav) FILTER (WHERE hav > 0.1 AND rep > 0), 0.9), 4.0), 1.3) AS tortuosity
    FROM rs_legs GROUP BY route_id
),
rs_matrix AS (
    SELECT a.route_id, a.stop_id AS src_stop_id, b.stop_id AS dst_stop_id, a.position AS src_position,
           b.position AS dst_position,
           round_even(2 * 6371 * asin(least(sqrt(
               pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)), 1)) * t.tortuosity * 10000, 0)
               / 10000 AS km
    FROM rs a JOIN rs b ON a.route_id = b.route_id AND a.position <> b.position
    JOIN rs_tort t ON t.route_id = a.route_id
),
rs_departure AS (
    SELECT s.route_id, coalesce(d.dep, TIMESTAMP '2025-06-01 00:00:00') AS departure
    FROM (SELECT DISTINCT route_id FROM rs) s
    LEFT JOIN (SELECT route_id, min(departure_planned) AS dep FROM t_routes GROUP BY route_id) d
      ON d.route_id = s.route_id
),
rs_steps AS (
    SELECT s.route_id, s.position, s.stop_id, s.time_window_close, d.departure,
           coalesce(round_even(m.km / 50 * 60 * 100, 0) / 100, 0.0) AS travel_min,
           CAST(round_even(coalesce(round_even(m.km / 50 * 60 * 100, 0) / 100, 0.0) * 60000000, 0) AS BIGINT) AS travel_us,
           CAST(round_even(s.planned_service_min * 60000000, 0) AS BIGINT) AS service_us,
           s.delay_probability * 15 AS delay_min,
           CAST(round_even(s.delay_probability * 15 * 60000000, 0) AS BIGINT) AS delay_us
    FROM rs s
    LEFT JOIN rs_matrix m ON m.route_id = s.route_id AND m.dst_position = s.position AND m.src_position = s.position - 1
    JOIN rs_departure d ON d.route_id = s.route_id
),
rs_schedule AS (
    SELECT *,
           sum(travel_us + service_us + delay_us) OVER w AS end_us,
           sum(travel_us) OVER w AS cum_travel_us
    FROM rs_steps
    WINDOW w AS (PARTITION BY route_id ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
