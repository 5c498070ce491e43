-- Which routes can be re-sequenced: distinct stops per route and the sorted reasons against.
s AS (SELECT DISTINCT ON (stop_id) * FROM t_route_stops),
g AS (
    SELECT route_id, count(*) AS n, count(stop_sequence) AS n_seq, count(DISTINCT stop_sequence) AS n_dseq,
           bool_or(stop_sequence IS NULL OR latitude IS NULL OR longitude IS NULL
                   OR latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180) AS missing,
           coalesce(bool_or(stop_sequence < 1), false) AS bad_seq
    FROM s GROUP BY route_id
),
r AS (
    SELECT route_id, n,
           list_sort(list_filter([
               CASE WHEN n < 2 THEN 'too_few_stops' END,
               CASE WHEN n_seq > n_dseq THEN 'duplicate_sequence' END,
               CASE WHEN missing THEN 'missing_field' END,
               CASE WHEN bad_seq THEN 'bad_sequence' END], lambda x: x IS NOT NULL)) AS reasons
    FROM g
)
SELECT route_id, CAST(n AS INTEGER) AS n_stops, len(reasons) = 0 AS valid, reasons FROM r
