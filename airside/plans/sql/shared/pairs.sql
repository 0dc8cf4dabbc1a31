SELECT a.airline_id, a.fl_num, a.tail_num, a.dest_airport_id, a.crs_arr_time_f,
    b.origin_airport_id, b.crs_dep_time_f
FROM $source a JOIN $source b USING (day_of_week, airline_id, tail_num, fl_num)
WHERE a.crs_arr_time_f < b.crs_dep_time_f
