SELECT airline_id, factor, count(*) AS value_count,
    CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT arr_delay) > 1
        THEN corr(value, arr_delay) END AS correlation
FROM (
    SELECT
        airline_id,
        arr_delay,
        unnest(['dep_delay', 'taxi_out', 'taxi_in', 'distance']) AS factor,
        unnest([dep_delay, taxi_out, taxi_in, distance]) AS value
    FROM timed_flights
)
WHERE arr_delay IS NOT NULL AND isfinite(value)
GROUP BY airline_id, factor
