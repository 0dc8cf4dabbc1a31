-- The different legs of each aircraft and day, each with the leg before it.
SELECT
    *,
    row_number() OVER day AS leg_no,
    lag(dest_airport_id) OVER day = origin_airport_id AS continues,
    lag(arr_delay) OVER day AS inbound_delay
FROM (
    SELECT DISTINCT tail_num, fl_date, crs_dep_time, airline_id, fl_num, origin_airport_id,
        dest_airport_id, dep_delay, arr_delay
    FROM $source
    WHERE tail_num IS NOT NULL AND dep_delay IS NOT NULL AND arr_delay IS NOT NULL
)
WINDOW day AS (
    PARTITION BY tail_num, fl_date
    ORDER BY crs_dep_time, airline_id, fl_num, origin_airport_id, dest_airport_id, dep_delay,
        arr_delay
)
