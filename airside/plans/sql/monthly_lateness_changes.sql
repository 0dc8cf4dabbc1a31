WITH routes AS (
    SELECT airline_id, origin_airport_id, dest_airport_id, flight_month,
        avg(late) AS route_rate,
        count(*) / sum(count(*)) OVER airline_month AS weight,
        sum(sum(late)) OVER airline_month / sum(count(*)) OVER airline_month AS late_rate,
        strftime(min(flight_date) + INTERVAL 1 MONTH, '%Y-%m') AS next_month
    FROM timed_flights
    WHERE late IS NOT NULL AND flight_date IS NOT NULL
    GROUP BY airline_id, origin_airport_id, dest_airport_id, flight_month
    WINDOW airline_month AS (PARTITION BY airline_id, flight_month)
)
SELECT later.airline_id, later.flight_month, later.late_rate, earlier.late_rate AS previous_rate,
    coalesce(
        sum((later.route_rate - earlier.route_rate) * (later.weight + earlier.weight) / 2) FILTER (
            later.origin_airport_id = earlier.origin_airport_id
            AND later.dest_airport_id = earlier.dest_airport_id
        ),
        0
    ) AS performance_effect,
    later.late_rate - earlier.late_rate - performance_effect AS mix_effect
FROM routes later
JOIN routes earlier
    ON earlier.airline_id = later.airline_id AND earlier.next_month = later.flight_month
GROUP BY later.airline_id, later.flight_month, later.late_rate, earlier.late_rate
