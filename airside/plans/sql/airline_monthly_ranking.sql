WITH ranked AS (
    SELECT flight_month, airline_id, count(*) AS judged_count, sum(late) / count(*) AS late_rate,
        rank() OVER (PARTITION BY flight_month ORDER BY sum(late) / count(*))::INT AS month_rank
    FROM timed_flights
    WHERE late IS NOT NULL AND flight_date IS NOT NULL
    GROUP BY flight_month, airline_id
)
SELECT this.*, previous.late_rate AS previous_rate, previous.month_rank AS previous_rank
FROM ranked this
LEFT JOIN ranked previous ON previous.airline_id = this.airline_id
    AND (previous.flight_month || '-01')::DATE + INTERVAL 1 MONTH
        = (this.flight_month || '-01')::DATE
