WITH legs AS (
    SELECT *, row_number() OVER (ORDER BY starts, ends, airline_id, fl_num) AS position
    FROM (
        SELECT DISTINCT tail_num, starts, ends, airline_id, fl_num
        FROM utc_flights
        WHERE dep_time IS NOT NULL AND ends IS NOT NULL
    )
)
SELECT
    tail_num,
    a.airline_id AS first_airline_id,
    a.fl_num AS first_fl_num,
    to_timestamp(a.starts * 60) AS first_start,
    b.airline_id AS second_airline_id,
    b.fl_num AS second_fl_num,
    to_timestamp(b.starts * 60) AS second_start,
    (least(a.ends, b.ends) - greatest(a.starts, b.starts))::INT AS overlap_minutes
FROM legs a JOIN legs b USING (tail_num)
WHERE a.position < b.position AND overlap_minutes >= 1
