-- uses: routing
-- Road km and minutes between every ordered pair of different stops of each valid route.
SELECT route_id, src_stop_id, dst_stop_id, km, round_even(km / 50 * 60 * 100, 0) / 100 AS minutes
FROM rs_matrix
