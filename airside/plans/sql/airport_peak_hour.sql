SELECT
    origin_airport_id,
    opens::DATE AS local_date,
    first(opens ORDER BY in_hour DESC, opens) AS peak_start,
    max(in_hour) AS peak_count,
    count(*) AS day_count
FROM (
    SELECT origin_airport_id, TIMESTAMP '1970-01-01' + to_minutes(departs) AS opens, count(*) OVER (
        PARTITION BY origin_airport_id ORDER BY departs RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING
    ) AS in_hour
    FROM timed_flights
    WHERE departs IS NOT NULL
)
GROUP BY origin_airport_id, local_date
