WITH cancelled AS (
    SELECT row_number() OVER () AS id, *
    FROM timed_flights
    WHERE dep_time IS NULL AND departs IS NOT NULL
)
SELECT a.fl_date, a.airline_id, a.fl_num, a.origin_airport_id, a.dest_airport_id,
    b.airline_id AS next_airline_id, b.fl_num AS next_fl_num, b.departs - a.departs AS wait_minutes
FROM cancelled a
LEFT JOIN (FROM timed_flights WHERE dep_time IS NOT NULL AND arr_time IS NOT NULL) b
    ON b.origin_airport_id = a.origin_airport_id AND b.dest_airport_id = a.dest_airport_id
    AND b.departs > a.departs
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY b.departs, b.airline_id, b.fl_num) = 1
