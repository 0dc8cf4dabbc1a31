SELECT
    airport_id,
    direction,
    count(*) AS value_count,
    avg(minutes) AS mean_minutes,
    list(minutes ORDER BY minutes)[(50 * count(*) + 99) // 100] AS p50,
    list(minutes ORDER BY minutes)[(90 * count(*) + 99) // 100] AS p90,
    list(minutes ORDER BY minutes)[(99 * count(*) + 99) // 100] AS p99
FROM (
    SELECT origin_airport_id AS airport_id, 'out' AS direction, taxi_out AS minutes FROM flights
    UNION ALL
    SELECT dest_airport_id, 'in', taxi_in FROM flights
)
WHERE minutes >= 0 AND isfinite(minutes)
GROUP BY airport_id, direction
