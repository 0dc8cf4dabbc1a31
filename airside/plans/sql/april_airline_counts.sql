SELECT airline_id, count(*) AS flight_count
FROM delivered
WHERE starts_with(file_name, '2024-04')
GROUP BY airline_id
