WITH checked AS (
    SELECT airline_id, count(*) OVER (PARTITION BY airline_id) AS airline_rows, [
        CASE WHEN flight_date IS NULL THEN 'bad_date' END,
        CASE WHEN flight_date IS NOT NULL AND (
            quarter IS DISTINCT FROM quarter(flight_date)
            OR month IS DISTINCT FROM month(flight_date)
            OR day_of_week IS DISTINCT FROM isodow(flight_date)
        ) THEN 'calendar_mismatch' END,
        CASE WHEN list_bool_or([
            reading < 0 OR reading > 2400 OR reading % 100 > 59
            FOR reading IN [crs_dep_time, dep_time, wheels_off, wheels_on, crs_arr_time, arr_time]
        ]) THEN 'bad_time' END,
        CASE WHEN crs_dep_time IS NULL OR crs_arr_time IS NULL THEN 'missing_schedule' END,
        CASE WHEN dep_time IS NOT NULL AND coalesce(tail_num, '') = '' THEN 'missing_tail' END,
        CASE WHEN taxi_out < 0 OR taxi_in < 0 THEN 'bad_taxi' END,
        CASE WHEN (distance > 0 AND isfinite(distance)) IS NOT TRUE THEN 'bad_distance' END,
        CASE WHEN origin_airport_id = dest_airport_id THEN 'same_airport' END
    ] AS rules
    FROM timed_flights
)
SELECT airline_id, rule_name, count(*) AS bad_rows, count(*) / airline_rows AS bad_share
FROM (SELECT airline_id, airline_rows, unnest(rules) AS rule_name FROM checked)
WHERE rule_name IS NOT NULL
GROUP BY airline_id, rule_name, airline_rows
