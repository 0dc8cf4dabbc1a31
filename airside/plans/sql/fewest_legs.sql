WITH RECURSIVE routes AS (
    SELECT DISTINCT airline_id, origin_airport_id, dest_airport_id
    FROM flights
    WHERE dep_time IS NOT NULL
), searches(airline_id, from_airport_id, leg_count, reached, seen) AS (
    SELECT DISTINCT airline_id, origin_airport_id, 0, [origin_airport_id], [origin_airport_id]
    FROM routes
    UNION ALL
    SELECT airline_id, from_airport_id, leg_count + 1, list(DISTINCT dest_airport_id),
        seen || list(DISTINCT dest_airport_id)
    FROM searches JOIN routes USING (airline_id)
    WHERE list_contains(reached, origin_airport_id) AND NOT list_contains(seen, dest_airport_id)
    GROUP BY airline_id, from_airport_id, leg_count, seen
)
SELECT airline_id, from_airport_id, unnest(reached) AS to_airport_id, leg_count
FROM searches
WHERE leg_count > 0
