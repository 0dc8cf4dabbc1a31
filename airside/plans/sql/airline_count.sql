SELECT airline_id, count(*) AS flight_count FROM flights GROUP BY airline_id
