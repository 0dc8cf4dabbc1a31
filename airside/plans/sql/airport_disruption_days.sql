WITH daily AS (
    SELECT origin_airport_id, flight_date, count(*) AS flight_count,
        count(*) FILTER (dep_time IS NULL OR late = 1) AS disrupted_count
    FROM timed_flights
    WHERE flight_date IS NOT NULL
    GROUP BY origin_airport_id, flight_date
), overall AS (
    SELECT origin_airport_id, sum(flight_count) AS flown, sum(disrupted_count) AS disrupted
    FROM daily
    GROUP BY origin_airport_id
)
SELECT
    origin_airport_id,
    row_number() OVER (
        PARTITION BY origin_airport_id
        ORDER BY disrupted_count * flown - flight_count * disrupted DESC, flight_date
    )::INT AS day_rank,
    flight_date,
    flight_count,
    disrupted_count,
    flight_count * disrupted / flown AS expected_count
FROM daily JOIN overall USING (origin_airport_id)
WHERE disrupted_count * flown > flight_count * disrupted
QUALIFY day_rank <= 3
