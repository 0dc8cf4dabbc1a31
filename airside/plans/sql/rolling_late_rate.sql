WITH daily AS (
    SELECT origin_airport_id, flight_date, count(*) AS judged_count,
        count(*) FILTER (late = 1) AS late_count
    FROM timed_flights
    WHERE late IS NOT NULL AND flight_date IS NOT NULL
    GROUP BY origin_airport_id, flight_date
)
SELECT this.*, sum(week.judged_count)::BIGINT AS judged_7d, sum(week.late_count)::BIGINT AS late_7d,
    sum(week.late_count) / sum(week.judged_count) AS late_rate_7d
FROM daily this
JOIN daily week ON week.origin_airport_id = this.origin_airport_id
    AND week.flight_date BETWEEN this.flight_date - 6 AND this.flight_date
GROUP BY ALL
