WITH days AS (
    SELECT airline_id, count(*) AS judged, sum(late) AS late_count
    FROM timed_flights
    WHERE late IS NOT NULL AND flight_date IS NOT NULL
    GROUP BY airline_id, flight_date
), rates AS (
    SELECT airline_id, count(*) AS day_count, sum(judged)::BIGINT AS judged_count,
        sum(late_count) / sum(judged) AS late_rate
    FROM days
    GROUP BY ALL
)
SELECT airline_id, day_count, judged_count, late_rate,
    1.96 * sqrt(sum((late_count - late_rate * judged) ** 2) * day_count / nullif(day_count - 1, 0))
        / judged_count AS margin,
    1.96 * sqrt(late_rate * (1 - late_rate) / judged_count) AS naive_margin
FROM days JOIN rates USING (airline_id)
GROUP BY airline_id, day_count, judged_count, late_rate
