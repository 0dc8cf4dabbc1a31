SELECT * EXCLUDE (copies), (sum(copies) OVER flight)::BIGINT AS report_count,
    count(*) OVER flight AS version_count
FROM (SELECT *, count(*) AS copies FROM flights GROUP BY ALL)
WINDOW flight AS (PARTITION BY fl_date, airline_id, fl_num, origin_airport_id)
QUALIFY row_number() OVER (
    flight ORDER BY
        list_count([
            quarter::TEXT, month::TEXT, day_of_week::TEXT, carrier, tail_num, origin,
            dest_airport_id::TEXT, dest, crs_dep_time::TEXT, dep_time::TEXT, taxi_out::TEXT,
            wheels_off::TEXT, wheels_on::TEXT, taxi_in::TEXT, crs_arr_time::TEXT,
            arr_time::TEXT, distance::TEXT
        ]) DESC,
        quarter DESC, month DESC, day_of_week DESC, carrier DESC, tail_num DESC, origin DESC,
        dest_airport_id DESC, dest DESC, crs_dep_time DESC, dep_time DESC, taxi_out DESC,
        wheels_off DESC, wheels_on DESC, taxi_in DESC, crs_arr_time DESC, arr_time DESC,
        distance DESC
) = 1
