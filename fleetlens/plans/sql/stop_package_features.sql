-- Weight per package (4 decimals, half to even); null for a zero or missing count.
SELECT route_id, stop_id,
       CASE WHEN package_count <> 0
            THEN round_even(package_weight_kg / package_count * 10000, 0) / 10000 END AS weight_per_package
FROM t_route_stops
