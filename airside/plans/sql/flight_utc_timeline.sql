SELECT
    fl_date, airline_id, fl_num, origin_airport_id,
    to_timestamp(starts * 60) AS sched_dep,
    to_timestamp(ends * 60) AS sched_arr,
    to_timestamp((starts + dep_delay) * 60) AS actual_dep,
    to_timestamp((ends + arr_delay) * 60) AS actual_arr,
    (ends - starts)::INT AS sched_minutes,
    (ends + arr_delay - starts - dep_delay)::INT AS actual_minutes
FROM utc_flights
