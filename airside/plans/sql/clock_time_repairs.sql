WITH readings AS (
    SELECT fl_date, airline_id, fl_num, origin_airport_id,
        unnest(['dep_time', 'wheels_off', 'wheels_on', 'arr_time']) AS column_name,
        unnest([dep_time, wheels_off, wheels_on, arr_time]) AS reported_time,
        unnest([dep_minute, off_minute, on_minute, arr_minute]) AS own_minute,
        unnest([off_minute, dep_minute, arr_minute, on_minute]) AS other_minute,
        unnest([taxi_out, taxi_out, taxi_in, taxi_in]) AS taxi,
        unnest([-1, 1, -1, 1]) AS direction
    FROM timed_flights
), implied AS (
    SELECT *, (other_minute + direction * round(taxi)::INT + 1440) % 1440 AS implied_minute
    FROM readings
    WHERE own_minute IS NULL AND other_minute IS NOT NULL AND taxi BETWEEN 1 AND 300
)
SELECT fl_date, airline_id, fl_num, origin_airport_id, column_name, reported_time,
    implied_minute // 60 * 100 + implied_minute % 60 AS repaired_time
FROM implied
