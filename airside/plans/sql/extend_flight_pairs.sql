WITH everything AS (
    SELECT *, false AS is_new FROM timed_flights
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM timed_delivered
)
SELECT a.airline_id, a.fl_num, a.tail_num, a.dest_airport_id, a.crs_arr_time_f,
    b.origin_airport_id, b.crs_dep_time_f,
    CASE WHEN NOT b.is_new THEN 'arrival' WHEN NOT a.is_new THEN 'departure' ELSE 'both' END
        AS new_side
FROM everything a JOIN everything b USING (day_of_week, airline_id, tail_num, fl_num)
WHERE a.crs_arr_time_f < b.crs_dep_time_f AND (a.is_new OR b.is_new)
