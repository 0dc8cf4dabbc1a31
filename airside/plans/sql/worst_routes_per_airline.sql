SELECT
    airline_id,
    row_number() OVER (
        PARTITION BY airline_id
        ORDER BY sum(late) / count(late) DESC, count(late) DESC, origin_airport_id, dest_airport_id
    )::INT AS route_rank,
    origin_airport_id,
    dest_airport_id,
    count(late) AS judged_count,
    count(*) FILTER (late = 1) AS late_count,
    avg(late) AS late_rate
FROM timed_flights
GROUP BY airline_id, origin_airport_id, dest_airport_id
HAVING count(late) >= 10
QUALIFY route_rank <= 5
