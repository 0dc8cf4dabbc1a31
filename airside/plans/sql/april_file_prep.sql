SELECT quarter, month, day_of_week, fl_date, airline_id, carrier, tail_num, fl_num,
    origin_airport_id, origin, dest_airport_id, dest, crs_dep_time, dep_time, taxi_out,
    wheels_off, wheels_on, taxi_in, crs_arr_time, arr_time, distance,
    crs_dep_time_f, dep_time_f, crs_arr_time_f, arr_time_f, crs_total_time, actual_total_time,
    late, longer_tt
FROM timed_delivered
WHERE starts_with(file_name, '2024-04')
