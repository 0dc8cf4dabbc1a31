SELECT origin_airport_id, dest_airport_id, count(*) AS flight_estimate
FROM flights
GROUP BY origin_airport_id, dest_airport_id
HAVING count(*) * 500 >= (SELECT count(*) FROM flights)
