WITH legs AS (
    SELECT *, row_number() OVER day AS leg_no,
        lag(dest_airport_id) OVER day = origin_airport_id AS continues
    FROM (
        SELECT DISTINCT tail_num, fl_date, crs_dep_time, origin_airport_id, dest_airport_id
        FROM timed_flights
        WHERE tail_num IS NOT NULL AND dep_time IS NOT NULL AND crs_dep_minute IS NOT NULL
    )
    WINDOW day AS (
        PARTITION BY tail_num, fl_date ORDER BY crs_dep_time, origin_airport_id, dest_airport_id
    )
)
SELECT
    tail_num,
    fl_date,
    string_agg(
        CASE WHEN continues THEN '' ELSE origin_airport_id || '>' END || dest_airport_id,
        '>' ORDER BY leg_no
    ) AS itinerary,
    count(*)::INT AS leg_count,
    (count(*) FILTER (NOT continues))::INT AS break_count,
    arg_max(dest_airport_id, leg_no) = arg_min(origin_airport_id, leg_no) AS round_trip
FROM legs
GROUP BY tail_num, fl_date
