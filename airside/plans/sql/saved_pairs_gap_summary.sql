SELECT airline_id, dest_airport_id = origin_airport_id AS same_airport, count(*) AS pair_count,
    count(DISTINCT tail_num) AS aircraft_count, min(gap) AS min_gap_hours,
    avg(gap) AS mean_gap_hours, max(gap) AS max_gap_hours
FROM (SELECT *, crs_dep_time_f::DOUBLE - crs_arr_time_f::DOUBLE AS gap FROM flight_pairs)
GROUP BY airline_id, same_airport
