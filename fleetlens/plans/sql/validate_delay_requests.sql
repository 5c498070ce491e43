-- Scoring requests, one per request_id, with defaults for absent fields, the ISO 8601
-- arrival parsed as written (fraction kept, suffix ignored) and the sorted reasons.
r AS (
    SELECT *,
           regexp_full_match(planned_arrival,
               '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?') AS iso
    FROM (SELECT DISTINCT ON (request_id) * FROM delay_requests)
),
d AS (
    SELECT request_id, received_at, latitude, longitude, planned_arrival AS pa_text,
           CASE WHEN iso THEN try_strptime(substr(planned_arrival, 1, 10) || ' ' || substr(planned_arrival, 12, 8),
                                           '%Y-%m-%d %H:%M:%S')
                + to_microseconds(CAST(coalesce(round(CAST('0' || nullif(regexp_extract(planned_arrival,
                      '^.{19}([.][0-9]+)', 1), '') AS DECIMAL(18, 9)) * 1000000), 0) AS BIGINT)) END AS planned_arrival,
           lower(coalesce(road_type, 'highway')) AS road_type,
           coalesce(vehicle_type, 'van') AS vehicle_type,
           coalesce(planned_travel_min, 20.0) AS planned_travel_min,
           coalesce(planned_service_min, 10.0) AS planned_service_min,
           CAST(coalesce(package_count, 5) AS BIGINT) AS package_count,
           coalesce(package_weight_kg, 10.0) AS package_weight_kg,
           coalesce(distance_from_prev_km, 10.0) AS distance_from_prev_km,
           coalesce(delay_probability, 0.2) AS delay_probability
    FROM r
),
v AS (
    SELECT *,
           list_sort(list_filter([
               CASE WHEN latitude IS NULL OR longitude IS NULL OR pa_text IS NULL THEN 'missing_field' END,
               CASE WHEN pa_text IS NOT NULL AND planned_arrival IS NULL THEN 'bad_time' END,
               CASE WHEN coalesce(latitude NOT BETWEEN -90 AND 90, false)
                         OR coalesce(longitude NOT BETWEEN -180 AND 180, false)
                         OR delay_probability NOT BETWEEN 0 AND 1 OR planned_travel_min < 0
                         OR planned_service_min < 0 OR package_count < 0 OR package_weight_kg < 0
                         OR distance_from_prev_km < 0 THEN 'out_of_range' END,
               CASE WHEN road_type NOT IN ('highway', 'urban', 'rural', 'mountain', 'residential')
                    THEN 'bad_road_type' END], lambda x: x IS NOT NULL)) AS reasons
    FROM d
)
SELECT request_id, received_at, len(reasons) = 0 AS valid, reasons, latitude, longitude, planned_arrival,
       road_type, vehicle_type, planned_travel_min, planned_service_min, package_count, package_weight_kg,
       distance_from_prev_km, delay_probability
FROM v
