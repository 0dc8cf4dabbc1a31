SELECT fl_date, airline_id, fl_num, origin_airport_id, dep_delay, arr_delay,
    (arr_delay > 0)::INT AS arrived_late, (arr_delay > dep_delay)::INT AS took_longer
FROM timed_flights
