SELECT
    airline_id,
    origin_airport_id,
    count(*) AS flight_count,
    list_sort(list(arr_delay))[(50 * count(*) + 99) // 100] AS p50,
    list_sort(list(arr_delay))[(90 * count(*) + 99) // 100] AS p90,
    list_sort(list(arr_delay))[(99 * count(*) + 99) // 100] AS p99
FROM timed_flights
WHERE arr_delay IS NOT NULL
GROUP BY GROUPING SETS ((airline_id, origin_airport_id), (airline_id))
