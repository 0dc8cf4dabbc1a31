SELECT
    airline_id, origin_airport_id, dest_airport_id,
    count(*) AS flight_count,
    count(*) FILTER (overrun > 0) AS longer_count,
    avg(overrun) AS mean_overrun,
    list(overrun ORDER BY overrun)[(count(*) + 1) // 2] AS median_overrun,
    list(overrun ORDER BY overrun)[(9 * count(*) + 9) // 10] AS p90_overrun
FROM (SELECT *, arr_delay - dep_delay AS overrun FROM timed_flights)
WHERE overrun IS NOT NULL
GROUP BY airline_id, origin_airport_id, dest_airport_id
