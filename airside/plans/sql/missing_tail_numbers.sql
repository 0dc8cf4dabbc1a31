WITH departed AS (
    SELECT *, crs_dep_minute + crs_span AS lands
    FROM timed_flights
    WHERE dep_time IS NOT NULL AND crs_dep_minute IS NOT NULL
), nameless AS (
    SELECT DISTINCT fl_date, airline_id, fl_num, origin_airport_id, dest_airport_id, crs_dep_time,
        crs_dep_minute, lands
    FROM departed
    WHERE coalesce(tail_num, '') = ''
), legs AS (
    SELECT DISTINCT tail_num, airline_id, fl_date, origin_airport_id, dest_airport_id,
        crs_dep_minute, lands
    FROM departed
    WHERE tail_num <> ''
), gaps AS (
    SELECT tail_num, airline_id, fl_date, row_number() OVER day AS leg_no,
        lag(dest_airport_id) OVER day AS landed_at, origin_airport_id AS left_from,
        lag(lands) OVER day AS opens, crs_dep_minute AS closes
    FROM legs
    WINDOW day AS (
        PARTITION BY tail_num, airline_id, fl_date
        ORDER BY crs_dep_minute, origin_airport_id, dest_airport_id, lands NULLS FIRST
    )
)
SELECT fl_date, airline_id, fl_num, origin_airport_id, dest_airport_id, crs_dep_time, tail_num
FROM nameless JOIN gaps USING (fl_date, airline_id)
WHERE landed_at <> left_from AND origin_airport_id = landed_at AND dest_airport_id = left_from
    AND opens <= crs_dep_minute AND lands <= closes
QUALIFY count(*) OVER (PARTITION BY nameless) = 1
    AND count(*) OVER (PARTITION BY tail_num, airline_id, fl_date, leg_no) = 1
