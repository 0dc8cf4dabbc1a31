SELECT
    airline_id,
    flight_month,
    count(*) AS flight_count,
    count(*) FILTER (dep_time IS NULL) AS cancelled_count,
    count(dep_time) FILTER (arr_time IS NULL) AS diverted_count,
    (flight_count - cancelled_count - diverted_count) / flight_count AS completion_rate
FROM timed_flights
GROUP BY airline_id, flight_month
