SELECT fl_date, airline_id, fl_num, origin_airport_id, crs_dep_time,
    crs_dep_time_f AS published_hours,
    CASE WHEN crs_dep_time = 100 THEN 1::FLOAT ELSE crs_dep_time_f END AS corrected_hours
FROM timed_flights
