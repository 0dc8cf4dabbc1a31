SELECT
    a.airline_id,
    a.dest_airport_id AS airport_id,
    count(*) AS connection_count,
    count(*) FILTER (a.arr_delay IS NULL OR b.departs - a.arrives - a.arr_delay < 30)
        AS broken_count,
    broken_count / connection_count AS broken_share
FROM timed_flights a
JOIN timed_flights b ON b.airline_id = a.airline_id AND b.origin_airport_id = a.dest_airport_id
WHERE b.dest_airport_id <> a.origin_airport_id AND b.arrives IS NOT NULL
    AND b.departs - a.arrives BETWEEN 30 AND 180
GROUP BY a.airline_id, a.dest_airport_id
