SELECT flight_month, source, count(*) AS flight_count, count(dep_time) AS flown_count
FROM (
    SELECT flight_month, 'history' AS source, dep_time FROM timed_flights
    UNION ALL
    SELECT flight_month, file_name, dep_time FROM timed_delivered
)
GROUP BY flight_month, source
